"""Order-dependent steps within groups, split so no group lands whole in one task.

A window over a whole group sends all of that group's rows to one task; one
author or one changelog key can hold a large share of all rows. These helpers
window over (group, bucket) instead, where the bucket is a coarse slice of the
ordering column (a day, a block of offsets), and carry what crosses a bucket
edge through a small per-bucket table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, group: list[str], order: str, value: str, bucket: Column,
                   out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in ``order`` within ``group``
    (null for the first row). ``order`` must be unique within a group."""
    b = df.withColumn("_ov_bucket", bucket)
    w = Window.partitionBy(*group, "_ov_bucket").orderBy(order)
    b = b.withColumn("_ov_prev", F.lag(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).over(w))
    last = (b.groupBy(*group, "_ov_bucket")
            .agg(F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_ov_last")))
    carry = (last.withColumn("_ov_carry", F.lag("_ov_last").over(Window.partitionBy(*group).orderBy("_ov_bucket")))
             .select(*group, "_ov_bucket", "_ov_carry"))
    joined = b.join(carry, [*group, "_ov_bucket"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_ov_prev"), F.col("_ov_carry"))["v"])
            .drop("_ov_prev", "_ov_carry", "_ov_bucket"))


def last_marked(df: DataFrame, group: list[str], order: str, marker: str, value: str,
                bucket: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the latest row at or before each row (in
    ``order`` within ``group``) whose ``marker`` is true."""
    b = df.withColumn("_ov_bucket", bucket)
    marked = F.when(F.col(marker), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    w = (Window.partitionBy(*group, "_ov_bucket").orderBy(order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_ov_here", F.max(marked).over(w))
    last = b.groupBy(*group, "_ov_bucket").agg(F.max(marked).alias("_ov_last"))
    wb = Window.partitionBy(*group).orderBy("_ov_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_ov_carry", F.max("_ov_last").over(wb)).select(*group, "_ov_bucket", "_ov_carry")
    joined = b.join(carry, [*group, "_ov_bucket"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_ov_here"), F.col("_ov_carry"))["v"])
            .drop("_ov_here", "_ov_carry", "_ov_bucket"))


def sessions(df: DataFrame, group: str, ts: str, gap_seconds: int, bucket: Column) -> DataFrame:
    """Activity sessions: maximal runs where each event is less than
    ``gap_seconds`` after the previous one. Returns ``group, session_start,
    session_end`` (last event plus the gap) and ``events``."""
    with_prev = previous_value(df, [group], ts, ts, bucket, "_prev_ts")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts"))
    starts = with_prev.withColumn("_start", F.col("_prev_ts").isNull() | (gap >= gap_seconds * 1_000_000))
    tagged = last_marked(starts, [group], ts, "_start", ts, bucket, "session_start")
    return (tagged.groupBy(group, "session_start")
            .agg(F.max(ts).alias("_ov_last"), F.count(F.lit(1)).alias("events"))
            .select(group, "session_start",
                    (F.col("_ov_last") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                    "events"))
