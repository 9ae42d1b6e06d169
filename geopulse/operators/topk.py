"""Top-k rows per group, exact and without sorting a hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt: Column | None = None, buckets: int = DEFAULT_SALT_BUCKETS,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must break all
    ties), numbered from 1 in ``rank_col``.

    First each (group, salt bucket) keeps its own top ``k``, so a group holding
    a large share of all rows is sorted by many tasks; then each group ranks at
    most ``k * buckets`` survivors. The result is the same as one window.
    """
    salt = salt if salt is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    salted = df.withColumn("_tk_salt", salt)
    w1 = Window.partitionBy(*group, "_tk_salt").orderBy(*order)
    survivors = salted.withColumn("_tk_row", F.row_number().over(w1)).where(F.col("_tk_row") <= k).drop("_tk_row", "_tk_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def ranked_share(counted: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """The top ``n`` rows of ``counted`` by ``measure`` (descending), ties by
    ``key``, with ``rank`` from 1 and ``share`` of the measure's total.

    The total is one scalar aggregate; the top-n step keeps at most ``n`` rows
    per task before they meet, and the numbering window sees only those rows.
    """
    total = counted.agg(F.sum(measure)).first()[0] or 0
    top = counted.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, measure,
                      (F.col(measure) / F.lit(total)).alias("share"))
