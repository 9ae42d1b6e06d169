"""Topic records: one record per (partition, offset), decoded payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopulse.functions.text import decode_utf8

RECORD_ID = ["partition", "offset"]

# How long after a record a verbatim repeat of it may still arrive in a stream.
# The de-duplication state covers this span of broker time and no more.
DEFAULT_REPEAT_DELAY = "1 hour"


def distinct_records(df: DataFrame, repeat_delay: str = DEFAULT_REPEAT_DELAY) -> DataFrame:
    """Keep one row per (partition, offset).

    An export or a replay repeats a record verbatim, so in a batch whole-row
    ``distinct`` gives one row per record: a hash aggregation whose partial
    step runs before the shuffle, so a record repeated many times is collapsed
    where it lies, with no sort. In a stream the state is bounded by a
    watermark on broker time: records arriving behind the watermark are still
    kept, and only a repeat arriving more than ``repeat_delay`` after its
    first copy could be counted twice.
    """
    if df.isStreaming:
        return df.withWatermark("ts", repeat_delay).dropDuplicatesWithinWatermark(RECORD_ID)
    return df.distinct()


def decode_values(records: DataFrame) -> DataFrame:
    """Payload bytes to text, dropping the other record columns."""
    return records.select("partition", "offset", decode_utf8("value").alias("value"))


def with_text(records: DataFrame, column: str = "text") -> DataFrame:
    """Add the decoded payload as a text column."""
    return records.withColumn(column, decode_utf8("value"))
