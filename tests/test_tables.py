"""Keyed tables and file outputs: idempotent upserts and the single CSV report."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.operators import profiles, stored
from geopulse.sources.tables import read_table
from geopulse.streaming.upsert import KeyedTable


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_current_posts_upsert_is_idempotent(spark, sf01):
    raw = read_table(spark, sf01, "stored_tweets")
    current = stored.current_posts(raw)
    again = stored.upsert_current(current.unionByName(stored.current_posts(raw)))
    assert rows(again.select(*current.columns)) == rows(current)


def test_older_snapshots_never_win(spark, sf01):
    snaps = read_table(spark, sf01, "profiles")
    latest = profiles.latest_profiles(snaps)
    older = snaps.withColumn("observed_at", F.col("observed_at") - F.expr("INTERVAL 1 DAY")) \
                 .withColumn("location", F.lit("somewhere older"))
    merged = profiles.latest_profiles(latest.select(*snaps.columns).unionByName(older))
    assert rows(merged) == rows(latest)


def keyed_table(path, buckets=8):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    return KeyedTable(str(path), "k", schema, lambda rows_: rows_.groupBy("k").agg(F.max("v").alias("v")), buckets)


def test_replayed_batches_change_nothing(spark, tmp_path):
    table = keyed_table(tmp_path)
    assert table.read(spark).collect() == []
    b0 = spark.createDataFrame([("a", 1), ("b", 5), (None, 2)], table.schema)
    b1 = spark.createDataFrame([("a", 3)], table.schema)
    for batch_id, batch in [(0, b0), (1, b1), (1, b1), (0, b0), (2, b1.limit(0))]:
        table.apply(batch, batch_id)
    assert rows(table.read(spark)) == [("a", 3), ("b", 5), (None, 2)]


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    table = keyed_table(tmp_path)
    table.apply(spark.createDataFrame([(str(i), i) for i in range(100)], table.schema), 0)
    before = table.manifest(spark)
    table.apply(spark.createDataFrame([("7", 700)], table.schema), 1)
    after = table.manifest(spark)
    assert len(before) == len(after) == 8
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    assert table.read(spark).where("k = '7'").collect()[0]["v"] == 700 and table.read(spark).count() == 100


def test_table_follows_a_stream_over_restarts(spark, tmp_path):
    """Also when an attempt wrote its data but no version."""
    table, source = keyed_table(tmp_path / "table"), str(tmp_path / "source")
    for round_, batch in enumerate([[("a", 1), ("b", 2)], [("b", 1), ("c", 9)], [("a", 4)]]):
        spark.createDataFrame(batch, table.schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(table.schema).parquet(source)
        found = table.replay(stream, str(tmp_path / "checkpoint"))
        if round_ == 1:
            spark.createDataFrame([("z", 1)], table.schema).write.parquet(f"{table.path}/data/000000000002-left/_bucket=0")
    assert rows(found) == [("a", 4), ("b", 2), ("c", 9)]
