"""Influence of accounts in a graph of mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.session import shared_root


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, steps: int = 4,
              max_rounds: int = 60) -> DataFrame:
    """``account, mentioned_by, score`` for every account on ``edges(source, target)``.

    Edges must be distinct and join different accounts. An account passes
    ``damping`` of its score on, in equal parts, to those it mentions, or to
    everyone if it mentions nobody. Scores sum to 1.

    What accounts without mentions spread evenly changes all scores by one
    factor, so it is left out until the final division by the sum. A round
    runs ``steps`` passes over the edges and is checkpointed; rounds end when
    no score changes by more than ``tolerance`` of itself.
    """
    shared_root(edges.sparkSession)
    out = edges.groupBy("source").agg(F.count(F.lit(1)).alias("out"))
    links = edges.join(out, "source").select("source", "target", (damping / F.col("out")).alias("part")).checkpoint()
    # Accounts that nobody mentions keep the value 1 and need no row.
    scores = links.groupBy(F.col("target").alias("source")).agg(F.lit(1.0).alias("score"))
    for _ in range(max_rounds):
        before = scores.withColumnRenamed("score", "before")
        for _ in range(steps):
            scores = (links.join(scores, "source", "left").groupBy(F.col("target").alias("source"))
                      .agg((1 + F.sum(F.col("part") * F.coalesce("score", F.lit(1.0)))).alias("score")))
        scores = scores.checkpoint()
        change = scores.join(before, "source").agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        if change is None or change <= tolerance:
            break
    mentioned = links.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    accounts = (links.select(F.explode(F.array("source", "target")).alias("account")).distinct()
                .join(mentioned, "account", "left").join(scores.withColumnRenamed("source", "account"), "account", "left")
                .select("account", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
                        F.coalesce("score", F.lit(1.0)).alias("score")))
    total = accounts.agg(F.sum("score")).first()[0]
    return accounts.withColumn("score", F.col("score") / F.lit(total))
