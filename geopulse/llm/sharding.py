"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, with no
table of ring positions to keep. Appending a shard moves one row in
``shards + 1`` to the new shard and leaves all others where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import mix, read

MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, for all keys at once."""
    state = mix(keys.astype(np.int64).view(np.uint64))
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        shard[active] = jump[active]
        state[active] = state[active] * MULTIPLIER + np.uint64(1)
        scale = float(1 << 31) / ((state[active] >> np.uint64(33)).astype(np.float64) + 1)
        jump[active] = ((shard[active] + 1) * scale).astype(np.int64)
        active = active[jump[active] < shards]
    return shard


def assign_shards(df: DataFrame, key: str, shards: int, out: str = "shard") -> DataFrame:
    """Add ``out``, an int from 0 to ``shards - 1`` decided by ``key`` and ``shards``.

    ``key`` is an integer column; a null key counts as 0. Equal keys share a shard.
    """
    @F.pandas_udf("int")
    def shard_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return df.withColumn(out, shard_of(F.coalesce(F.col(key).cast("long"), F.lit(0))))


def number_slots(df: DataFrame, shard: str, key: str, out: str = "slot", blocks: int = 4096) -> DataFrame:
    """Add ``out``, a gapless number from 0 within each shard.

    Rows are numbered within ``blocks`` hash blocks of each shard, and each
    block starts where the ones before it end, so no task holds a whole shard.
    Only rows equal in every column may trade numbers between runs.
    """
    order = [c for c, kind in df.dtypes if "map" not in kind and "variant" not in kind]
    blocked = df.withColumn("_slot_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    counts = blocked.groupBy(shard, "_slot_block").agg(F.count(F.lit(1)).alias("_slot_rows"))
    before = Window.partitionBy(shard).orderBy("_slot_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_slot_block",
                           F.coalesce(F.sum("_slot_rows").over(before), F.lit(0)).alias("_slot_start"))
    within = Window.partitionBy(shard, "_slot_block").orderBy(key, *[c for c in order if c != key])
    return (blocked.withColumn("_slot_row", F.row_number().over(within) - 1)
            .join(starts, [shard, "_slot_block"])
            .withColumn(out, F.col("_slot_start") + F.col("_slot_row"))
            .drop("_slot_block", "_slot_row", "_slot_start"))


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard, its place in the shard, and its shard once one more is added.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the id; a null
    text has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(assign_shards(docs, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    return number_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
