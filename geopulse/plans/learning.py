"""Learned helpers: post language, state from location text, posting hotspots."""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.text import location_key
from geopulse.functions.time import utc_day
from geopulse.operators import learn, records, stored
from geopulse.plans.state_counts import lookup_table
from geopulse.plans.stored import current_posts
from geopulse.session import new_work_dir, ship_package
from geopulse.sources.tables import read_table

# Language codes that mark a post's language as unknown or not a language.
UNUSABLE_LANGS = ("und", "qme", "zxx", "qht")
MIN_LABEL_POSTS = 100

# URLs, mentions and hashtags are shared across languages; they are removed
# before learning from a text.
_NOISE = "https?://\\S+|@\\w+|#\\w+"


def _write_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.text(path)


def lang_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of posts stored without a usable one.

    Labels are the languages with at least 100 posts. Posts whose id ends in
    0 are held out; held-out accuracy is written next to the saved model.
    """
    return fit_lang_classifier(spark, base_dir, new_work_dir(spark, "lang-model"))[0]


def fit_lang_classifier(spark: SparkSession, base_dir: str, work: str) -> tuple[DataFrame, dict]:
    """Train, save and evaluate the language model under ``work``; returns the
    predictions for posts without a usable language and the metrics."""
    posts = (current_posts(spark, base_dir).where(F.col("text").isNotNull())
             .select("id", "lang", F.regexp_replace("text", _NOISE, " ").alias("clean"),
                     F.col("text").startswith("RT @").alias("retweet")))
    # Training, evaluation and the retweet rule read the prepared posts several
    # times; keep them (memory, then disk) until the model is evaluated.
    posts = posts.persist(StorageLevel.MEMORY_AND_DISK)
    usable = F.col("lang").isNotNull() & ~F.col("lang").isin(*UNUSABLE_LANGS)
    sizes = posts.where(usable).groupBy("lang").count().where(F.col("count") >= MIN_LABEL_POSTS)
    labels = sizes.select("lang")
    # At most one row per language.
    labelled = posts.join(F.broadcast(labels), "lang", "left_semi")
    names = [row["lang"] for row in labels.limit(2).collect()]
    if len(names) < 2:
        # There is nothing to tell apart: a single language is the answer for every post.
        metrics = {"held_out_accuracy": None, "labels": names, "note": "fewer than two labels with enough posts"}
        _write_metrics(spark, f"{work}/metrics", metrics)
        posts.unpersist()
        only = posts.where(~usable & F.lit(bool(names)))
        return only.select("id", F.lit(names[0] if names else None).cast("string").alias("predicted_lang")), metrics
    held = F.col("id").endswith("0")
    train, test = labelled.where(~held), labelled.where(held)
    # Retweets copy another post's text but carry a label of their own, so the
    # text model learns from original posts. For retweets the job keeps the
    # text model or the most common retweet label, whichever is right more
    # often on the training retweets.
    model = learn.train_text_classifier(train.where(~F.col("retweet")), "clean", "lang")
    model.write().save(f"{work}/model")
    train_rt = learn.predict_labels(model, train.where(F.col("retweet")), "clean", "predicted_lang")
    rt_counts = train_rt.groupBy("lang").count().orderBy(F.col("count").desc(), F.col("lang")).first()
    rt_total = train_rt.count()
    model_acc = learn.accuracy(train_rt, "lang", "predicted_lang") if rt_total else 0.0
    majority = rt_counts["lang"] if rt_counts else None
    majority_acc = rt_counts["count"] / rt_total if rt_total else 0.0
    rt_label = majority if majority is not None and majority_acc > model_acc else None

    def predict(rows: DataFrame) -> DataFrame:
        scored = learn.predict_labels(model, rows, "clean", "predicted_lang")
        if rt_label is None:
            return scored
        return scored.withColumn("predicted_lang", F.when(F.col("retweet"), F.lit(rt_label))
                                 .otherwise(F.col("predicted_lang")))

    acc = learn.accuracy(predict(test), "lang", "predicted_lang")
    metrics = {"held_out_accuracy": acc, "labels": model.stages[0].labels,
               "retweet_rule": "majority" if rt_label else "text", "retweet_label": rt_label,
               "train_retweet_text_accuracy": model_acc, "train_retweet_majority_share": majority_acc}
    _write_metrics(spark, f"{work}/metrics", metrics)
    posts.unpersist()
    return predict(posts.where(~usable)).select("id", "predicted_lang"), metrics


def location_state_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggest states for location texts the geocoder cache cannot resolve.

    Trained on the resolved keys of the location topic; keys whose code-point
    sum is divisible by 10 are held out. Held-out accuracy and the share of
    the most common held-out state are written next to the saved model.
    """
    return fit_location_classifier(spark, base_dir, new_work_dir(spark, "location-model"))[0]


def fit_location_classifier(spark: SparkSession, base_dir: str, work: str) -> tuple[DataFrame, dict]:
    """Train, save and evaluate the location model under ``work``; returns the
    suggestions for unresolved keys and the metrics."""
    ship_package(spark)
    keys = (records.decode_values(records.distinct_records(read_table(spark, base_dir, "location_log")))
            .select(location_key("value").alias("key")).distinct())
    lk = lookup_table(spark, base_dir).select("key", "state")
    keyed = keys.join(lk, "key", "left").withColumn("_held", learn.code_point_sum(F.col("key")) % 10 == 0)
    resolved = keyed.where(F.col("state").isNotNull())
    names = [row["state"] for row in resolved.select("state").distinct().limit(2).collect()]
    if len(names) < 2:
        # A single state is the answer for every key; without any there is no answer.
        metrics = {"held_out_accuracy": None, "note": "fewer than two states to learn"}
        _write_metrics(spark, f"{work}/metrics", metrics)
        return keyed.where(F.col("state").isNull() & F.lit(bool(names))).select(
            "key", F.lit(names[0] if names else None).cast("string").alias("predicted_state"),
            F.lit(1.0).alias("confidence")), metrics
    # Location keys are short: words (the place and the state name or its
    # abbreviation) carry the signal, while character n-grams of place names
    # that recur across states blur it. Complement naive Bayes copes best
    # with the uneven number of keys per state; a small hashed space keeps the
    # per-state weight table small.
    model = learn.train_text_classifier(resolved.where(~F.col("_held")), "key", "state", smoothing=0.1,
                                        num_features=1 << 14, char_grams=False, model_type="complement")
    model.write().save(f"{work}/model")
    test = learn.predict_labels(model, resolved.where(F.col("_held")), "key", "predicted_state",
                                char_grams=False)
    acc = learn.accuracy(test, "state", "predicted_state")
    held_n = test.count()
    top = test.groupBy("state").count().orderBy(F.col("count").desc()).first()
    baseline = (top["count"] / held_n) if held_n else float("nan")
    metrics = {"held_out_accuracy": acc, "majority_share": baseline, "held_out_keys": held_n}
    _write_metrics(spark, f"{work}/metrics", metrics)
    unresolved = keyed.where(F.col("state").isNull()).select("key")
    return learn.predict_labels(model, unresolved, "key", "predicted_state", "confidence",
                                char_grams=False).select(
        "key", "predicted_state", "confidence"), metrics


def location_clusters(spark: SparkSession, base_dir: str, k: int = 12) -> DataFrame:
    """Posting hotspots: k-means clusters of geotagged post coordinates."""
    posts = stored.valid_coordinates(current_posts(spark, base_dir)).select("lon", "lat")
    return learn.hotspots(posts, k=k)


def post_topics(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Topics of the stored posts and each topic's share of every UTC month.

    Topics are learned from original posts and then weighed in all posts,
    retweets included. ``share`` is the mean weight of the topic in the month's
    posts, ``posts`` the number of posts in which it weighs most.
    """
    clean = F.split(F.lower(F.regexp_replace("text", _NOISE, " ")), "[^\\p{L}\\p{N}]+")
    posts = (current_posts(spark, base_dir).where(F.col("created_at").isNotNull() & F.col("text").isNotNull())
             .select(F.trunc(utc_day("created_at"), "month").alias("month"),
                     F.col("text").startswith("RT @").alias("retweet"),
                     F.filter(clean, lambda w: F.char_length(w) >= 3).alias("words"))
             .where(F.size("words") > 0))
    original = posts.where(~F.col("retweet"))
    if original.isEmpty():
        return spark.createDataFrame([], "month date, topic int, terms array<string>, posts bigint, share double")
    model = learn.train_topics(original, "words", k)
    model.write().save(f"{new_work_dir(spark, 'topic-model')}/model")
    weighed = (learn.topic_weights(model, posts)
               .select("month", F.array_position("weights", F.array_max("weights")).alias("main"),
                       F.posexplode("weights").alias("topic", "weight")))
    return (weighed.groupBy("month", "topic")
            .agg(F.count_if(F.col("main") == F.col("topic") + 1).alias("posts"), F.avg("weight").alias("share"))
            .join(F.broadcast(learn.topic_terms(model)), "topic")  # one row per topic
            .select("month", "topic", "terms", "posts", "share"))
