"""Bounded-memory summaries that merge across tasks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.session import ship_package


def _misra_gries(batches: Iterator[pd.DataFrame], counters: int, column: str) -> Iterator[pd.DataFrame]:
    summary: Counter = Counter()
    seen = 0
    for pdf in batches:
        values = pdf[column]
        seen += len(values)
        summary.update(values.value_counts(dropna=False).to_dict())
        if len(summary) > counters:
            cut = sorted(summary.values(), reverse=True)[counters]
            summary = Counter({k: c - cut for k, c in summary.items() if c > cut})
    rows = [(k if not (isinstance(k, float) and pd.isna(k)) else None, int(c), 0) for k, c in summary.items()]
    rows.append((None, 0, seen))
    yield pd.DataFrame(rows, columns=["item", "estimate", "seen"])


def frequent_items(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Items making up at least ``support`` of the rows, found in one pass with
    ``1/error`` counters per task (Misra-Gries summaries, merged by adding).

    Each estimate is below the true count by at most ``error`` times the row
    count, so every item at ``support`` is reported and none below
    ``support - error``. Returns ``item``, ``estimate`` and the row count ``n``.
    """
    ship_package(df.sparkSession)
    counters = int(2 / error)
    partial = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        lambda it: _misra_gries(it, counters, column), "item string, estimate bigint, seen bigint")
    merged = partial.groupBy("item", F.col("seen") > 0).agg(
        F.sum("estimate").alias("estimate"), F.sum("seen").alias("seen"))
    totals = merged.where(F.col("seen") > 0).agg(F.sum("seen").alias("n"))
    items = merged.where(F.col("seen") == 0).select("item", "estimate")
    n = totals.first()["n"] or 0
    threshold = (support - error / 2) * n
    return items.where(F.col("estimate") >= F.lit(threshold)).withColumn("n", F.lit(n).cast("bigint"))
