"""Home states of accounts through the accounts they exchange mentions with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.session import new_work_dir


def spread_states(edges: DataFrame, held: DataFrame) -> DataFrame:
    """``user_id, state, round, support, votes`` of accounts that gain a state.

    ``edges(source, target)`` make neighbours in both directions; ``held(user_id,
    state)`` are known from the start. Round by round an account without a state
    takes the one that most of its neighbours hold, ties to the smallest text.

    An account joins in the round after its first neighbour did, so only the
    states gained in the last round can vote in the next, and each edge is used
    once. Votes are counted per state before they meet, which spreads an account
    with very many neighbours.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "home-states")
    both = edges.select(F.col("source").alias("user_id"), F.col("target").alias("other"))
    both.union(edges.select("target", "source")).distinct().write.parquet(f"{work}/neighbours")
    neighbours = spark.read.parquet(f"{work}/neighbours")
    kind = "user_id string, state string, round int, support bigint, votes bigint"
    held.select("user_id", "state", F.lit(0).alias("round"), F.lit(0).cast("bigint").alias("support"),
                F.lit(0).cast("bigint").alias("votes")).write.parquet(f"{work}/states/step=0")
    step = 0
    while True:
        known = spark.read.schema(kind).parquet(*[f"{work}/states/step={i}" for i in range(step + 1)])
        last = known.where(F.col("round") == step).select(F.col("user_id").alias("other"), "state")
        if last.isEmpty():
            return known.where(F.col("round") > 0)
        counted = neighbours.join(last, "other").groupBy("user_id", "state").agg(F.count(F.lit(1)).alias("support"))
        ranked = Window.partitionBy("user_id")
        gained = (counted.join(known.select("user_id"), "user_id", "left_anti")
                  .withColumn("votes", F.sum("support").over(ranked))
                  .withColumn("place", F.row_number().over(ranked.orderBy(F.desc("support"), "state")))
                  .where(F.col("place") == 1))
        step += 1
        gained.select("user_id", "state", F.lit(step).alias("round"), "support", "votes").write.parquet(f"{work}/states/step={step}")


def ties(edges: DataFrame, held: DataFrame) -> DataFrame:
    """``from_state, to_state, ties, strength`` of the edges between accounts with a state.

    ``strength`` compares the edges with what the sizes of both states alone
    would give: above 1 they mention each other more than that.
    """
    states = held.select("user_id", "state")
    counted = (edges.join(states.toDF("source", "from_state"), "source").join(states.toDF("target", "to_state"), "target")
               .groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("ties")))
    # The windows see one row per pair of states.
    leaving, reaching = (F.sum("ties").over(Window.partitionBy(c)) for c in ("from_state", "to_state"))
    return counted.withColumn("strength", F.col("ties") * F.sum("ties").over(Window.partitionBy()) / (leaving * reaching))
