"""Join helpers that keep broadcasts to sides of a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows and bytes a side may hold and still be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20


def _width(name: str, kind: str) -> Column:
    if kind in ("string", "binary"):
        return F.octet_length(F.col(name))
    if kind.startswith(("array", "struct", "map")):
        return F.octet_length(F.to_json(F.struct(F.col(name))))
    return F.lit(8)


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows and
    about ``max_bytes`` bytes.

    The check adds up one partial count and size per task. A larger side is
    returned unmarked, and Spark plans a shuffle join for it (with adaptive
    execution splitting skewed partitions), so the result is the same either way.
    """
    rows, size = broadcast_size(df).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def broadcast_size(df: DataFrame) -> DataFrame:
    """``rows, bytes`` of ``df`` in one row."""
    widths = [F.coalesce(_width(f"`{name}`", kind), F.lit(0)).cast("bigint") for name, kind in df.dtypes]
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(sum(widths, F.lit(0))).alias("bytes"))
