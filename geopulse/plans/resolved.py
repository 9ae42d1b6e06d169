"""Per-state reports over the resolved included users of the feed.

A resolved row is one (feed record, included user) whose profile location
resolves to a state, exactly the rows the state count counts. Each row
keeps its post's id, language and event time (creation time, or broker
time when the post has none) and the user's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.payload import parse_envelope
from geopulse.functions.text import decode_utf8, iso_utc_timestamp
from geopulse.functions.time import utc_day
from geopulse.operators import counts, geocode, levels, tweets, visitors
from geopulse.plans.feed import delivered_posts
from geopulse.plans.state_counts import lookup_table
from geopulse.session import new_work_dir
from geopulse.sources.tables import read_table

_POST_DDL = ("data struct<id:string,created_at:string,lang:string>, "
             "includes struct<users:array<struct<id:string,location:string>>>")


def resolved_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """``partition, offset, position, tweet_id, user_id, lang, event_time,
    state, country`` for every resolved (record, included user).

    Users are exploded and resolved (a broadcast lookup when the cache is
    small) before repeated export rows are removed, so the de-duplicating
    shuffle carries narrow rows only; repeats are verbatim, so a whole-row
    distinct removes them with a hash aggregation.
    """
    env = parse_envelope(decode_utf8("value"), _POST_DDL)
    users = (read_table(spark, base_dir, "feed_log")
             .select("partition", "offset", "ts", env.alias("e"))
             .select("partition", "offset", "ts", F.col("e.data").alias("d"),
                     F.posexplode("e.includes.users").alias("position", "u"))
             .select("partition", "offset", "position",
                     F.col("d.id").alias("tweet_id"), F.col("u.id").alias("user_id"),
                     F.col("d.lang").alias("lang"),
                     F.coalesce(iso_utc_timestamp(F.col("d.created_at")), F.col("ts")).alias("event_time"),
                     F.col("u.location").alias("location")))
    located = tweets.drop_null_locations(users)
    resolved = geocode.drop_unresolved(geocode.geocode(located, "location", lookup_table(spark, base_dir)))
    return resolved.drop("location", "hit_id").distinct()


def daily_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved users per state and UTC day of the post, late posts included."""
    rows = resolved_users(spark, base_dir)
    return rows.groupBy(utc_day("event_time").alias("day"), "state").agg(F.count(F.lit(1)).alias("count"))


def cumulative_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts with each state's running total. The running sum runs
    over the daily table, whose groups hold one row per day."""
    daily = daily_state_counts(spark, base_dir)
    w = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total", F.sum("count").over(w))


def state_rank_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """States ranked by count within each day (ties share a rank)."""
    daily = daily_state_counts(spark, base_dir)
    return daily.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("count").desc())))


def sliding_state_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day windows advanced daily (starting at UTC midnights) per state."""
    rows = resolved_users(spark, base_dir)
    win = F.window("event_time", "7 days", "1 day")
    return (rows.groupBy(win.alias("w"), "state").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "state", "count"))


def state_lang_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by state and language with every subtotal and the grand total."""
    rows = resolved_users(spark, base_dir)
    return (rows.cube("state", "lang")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.grouping("state").cast("boolean").alias("all_states"),
                 F.grouping("lang").cast("boolean").alias("all_langs"))
            .select("state", "lang", "all_states", "all_langs", "count"))


def distinct_users_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct included users and rows per state."""
    rows = resolved_users(spark, base_dir)
    return rows.groupBy("state").agg(F.countDistinct("user_id").alias("users"),
                                     F.count(F.lit(1)).alias("rows"))


def approx_distinct_users_per_state(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct users per state estimated with HyperLogLog++ sketches, which
    merge across tasks and keep a fixed size per state (as a stream would)."""
    rows = resolved_users(spark, base_dir)
    return rows.groupBy("state").agg(F.approx_count_distinct("user_id", rsd).alias("users_estimate"),
                                     F.count(F.lit(1)).alias("rows"))


def exactly_once_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-state counts where a post delivered several times counts once, by its first delivery."""
    posts = delivered_posts(spark, base_dir)
    located = tweets.drop_null_locations(posts.select(F.explode("locations").alias("location")))
    return counts.count_by(geocode.drop_unresolved(geocode.geocode(located, "location", lookup_table(spark, base_dir))), "state")


def returning_users_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users seen per state and month, and how many of them were seen there the month before.

    The feed is read once, for one small summary per state and day; the rest is
    answered from those.
    """
    path = f"{new_work_dir(spark, 'user-summaries')}/daily"
    rows = resolved_users(spark, base_dir).select(utc_day("event_time").alias("day"), "state", "user_id")
    visitors.daily_summaries(rows).write.parquet(path)
    months = visitors.united(spark.read.parquet(path), F.trunc("day", "month").alias("month"), "state")
    before = months.select(F.add_months("month", 1).alias("month"), "state", F.col("users").alias("before"))
    return months.join(before, ["month", "state"], "left").select(
        "month", "state", visitors.number("users").alias("users_estimate"),
        visitors.shared("users", "before").alias("returning_estimate"))


def state_trend_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of days in which a state's daily count kept its level."""
    return levels.level_changes(daily_state_counts(spark, base_dir))
