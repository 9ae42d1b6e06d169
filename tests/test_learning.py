"""Held-out quality of the learned helpers, and the shape of their output."""

from pyspark.sql import functions as F

from geopulse.operators.stored import valid_coordinates
from geopulse.plans import learning, stored


def test_language_model_quality(spark, sf01, tmp_path):
    predictions, metrics = learning.fit_lang_classifier(spark, sf01, str(tmp_path))
    assert metrics["held_out_accuracy"] >= 0.9
    labels = set(metrics["labels"])
    current = stored.current_posts(spark, sf01)
    unknown = current.where(F.col("text").isNotNull() &
                            (F.col("lang").isNull() | F.col("lang").isin(*learning.UNUSABLE_LANGS)))
    rows = predictions.collect()
    assert {r["id"] for r in rows} == {r["id"] for r in unknown.select("id").collect()}
    assert all(r["predicted_lang"] in labels for r in rows)


def test_location_model_quality(spark, sf01, tmp_path):
    suggestions, metrics = learning.fit_location_classifier(spark, sf01, str(tmp_path))
    assert metrics["held_out_accuracy"] >= 0.5
    assert metrics["held_out_accuracy"] > metrics["majority_share"]
    rows = suggestions.collect()
    assert rows and all(0.0 <= r["confidence"] <= 1.0 and r["predicted_state"] for r in rows)
    assert len({r["key"] for r in rows}) == len(rows)


def test_hotspots_cover_every_point(spark, sf01):
    clusters = learning.location_clusters(spark, sf01).collect()
    points = valid_coordinates(stored.current_posts(spark, sf01)).count()
    assert sum(r["posts"] for r in clusters) == points
    assert all(-180 <= r["center_lon"] <= 180 and -90 <= r["center_lat"] <= 90 for r in clusters)


def test_a_single_label_is_the_answer(spark, tmp_path):
    """Made-up tables in which only one language and one state can be learned."""
    posts = spark.range(300).selectExpr(
        "cast(id as string) as id", "timestamp'2020-04-01' as created_at", "'a' as author_id", "'some text' as text",
        "if(id % 3 = 0, null, 'en') as lang", "'web' as source",
        "cast(null as struct<place_id:string,coordinates:struct<type:string,coordinates:array<double>>>) as geo",
        "false as possibly_sensitive", "0L as retweet_count")
    posts.write.parquet(str(tmp_path / "stored_tweets.parquet"))
    address = "array(named_struct('key', 'state', 'value', 'S'), named_struct('key', 'country', 'value', 'C')) as address"
    spark.range(1).selectExpr("id as hit_id", "'here' as query", "1 as rank", address).write.parquet(
        str(tmp_path / "gazetteer.parquet"))
    spark.createDataFrame([(0, 1, b"here"), (0, 2, b"there")], "partition int, offset long, value binary").write.parquet(
        str(tmp_path / "location_log.parquet"))
    found, _ = learning.fit_lang_classifier(spark, str(tmp_path), str(tmp_path / "m1"))
    assert {(int(r["id"]) % 3, r["predicted_lang"]) for r in found.collect()} == {(0, "en")} and found.count() == 100
    found, _ = learning.fit_location_classifier(spark, str(tmp_path), str(tmp_path / "m2"))
    assert [tuple(r) for r in found.collect()] == [("there", "S", 1.0)]
