"""The bucketed and salted helpers give what a single window over each group
gives, on made-up rows where one group holds most of the data."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from geopulse.operators import ordered, topk


def skewed_rows(n=4000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rnd.random() < 0.6 else f"g{rnd.randrange(30)}"
        rows.append((group, i * 7 + rnd.randrange(5), rnd.choice([None, rnd.randrange(100)]), rnd.random() < 0.2))
    return rows


def frame(spark):
    return spark.createDataFrame(skewed_rows(), "g string, t bigint, v int, mark boolean")


def test_previous_value_matches_lag(spark):
    df = frame(spark)
    got = ordered.previous_value(df, ["g"], "t", "v", F.floor(F.col("t") / 500), "prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("g").orderBy("t")))
    assert sorted(map(tuple, got.select("g", "t", "prev").collect())) == \
        sorted(map(tuple, want.select("g", "t", "prev").collect()))


def test_last_marked_matches_running_max(spark):
    df = frame(spark)
    got = ordered.last_marked(df, ["g"], "t", "mark", "v", F.floor(F.col("t") / 500), "last")
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = F.when(F.col("mark"), F.struct("t", "v"))
    want = df.withColumn("last", F.max(marked).over(w)["v"])
    assert sorted(map(tuple, got.select("g", "t", "last").collect())) == \
        sorted(map(tuple, want.select("g", "t", "last").collect()))


def test_salted_top_k_matches_window(spark):
    df = frame(spark)
    order = [F.col("v").desc_nulls_last(), F.col("t")]
    got = topk.top_k_per_group(df, ["g"], order, 5, buckets=16)
    want = (df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .where("rank <= 5"))
    assert sorted(map(tuple, got.select("g", "t", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "t", "rank").collect()))


def test_sessions_match_a_sequential_pass(spark):
    rows = skewed_rows()
    df = spark.createDataFrame([(g, t) for g, t, _, _ in rows], "g string, t bigint") \
        .withColumn("ts", F.timestamp_seconds("t"))
    got = ordered.sessions(df, "g", "ts", 10, F.floor(F.col("t") / 300))
    by_group = {}
    for g, t, _, _ in rows:
        by_group.setdefault(g, []).append(t)
    want = set()
    for g, ts in by_group.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last < 10:
                last, n = t, n + 1
            else:
                want.add((g, start, last + 10, n))
                start = last = t
                n = 1
        want.add((g, start, last + 10, n))
    got_set = {(r["g"], r["s"], r["e"], r["events"]) for r in got.select(
        "g", F.unix_seconds("session_start").alias("s"), F.unix_seconds("session_end").alias("e"), "events").collect()}
    assert got_set == want
