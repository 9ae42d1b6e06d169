"""Counting, the count changelog and its compaction to current values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import payload
from geopulse.functions.text import decode_utf8, strict_long


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; null is a group of its own. Partial counts are taken
    before the shuffle, which also absorbs hot keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def parse_state_records(records: DataFrame) -> DataFrame:
    """State topic records to ``state, country`` (null for malformed records)."""
    st = payload.parse_state(decode_utf8("value"))
    return records.select("partition", "offset", st["state"].alias("state"),
                          st["country"].alias("country"))


def encode_counts(counts: DataFrame, key: str = "state") -> DataFrame:
    """Changelog form: the key, and the count as decimal text."""
    return counts.select(F.col(key).alias("key"), F.col("count").cast("string").alias("value"))


def decode_counts(records: DataFrame) -> DataFrame:
    """Changelog records to ``state`` (UTF-8 key) and ``count`` (strict integer,
    null for junk). Never fails."""
    return records.select("partition", "offset", "ts",
                          decode_utf8("key").alias("state"),
                          strict_long(decode_utf8("value")).alias("count"))


def latest_per_key(changelog: DataFrame, key: str = "key") -> DataFrame:
    """The latest record per key: the greatest offset within a partition, then
    across partitions the greatest ``ts``, then the greatest partition.

    Latest, not largest: a smaller later total replaces a larger one. Both
    steps are maxima over structs, so partial aggregation runs before each
    shuffle and a hot key is reduced map-side. Returns ``key`` and the other
    columns of the chosen record.
    """
    others = [c for c in changelog.columns if c not in (key, "partition", "offset", "ts")]
    per_partition = (changelog
                     .groupBy(key, "partition")
                     .agg(F.max(F.struct("offset", "ts", *others)).alias("r"))
                     .select(key, "partition", "r.*"))
    latest = (per_partition
              .groupBy(key)
              .agg(F.max(F.struct("ts", "partition", "offset", *others)).alias("r")))
    return latest.select(key, "r.*")
