"""Reports over the raw feed topic: records, envelopes, control frames,
validation, deliveries, lateness, authors and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.payload import parse_envelope
from geopulse.functions.text import COVID19_PATTERN, decode_utf8, iso_utc_timestamp
from geopulse.functions.time import utc_day
from geopulse.operators import fields, influence, ordered, records, topk, tweets, validate
from geopulse.operators.joins import broadcast_if_bounded
from geopulse.schemas import FULL_ENVELOPE_DDL
from geopulse.session import new_work_dir, ship_package
from geopulse.sources.tables import read_table, stream_table
from geopulse.streaming import jobs
from geopulse.streaming.upsert import KeyedTable

TOPICS = ("feed_log", "location_log", "state_log", "count_log")


def feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records of the stored feed topic."""
    return records.distinct_records(read_table(spark, base_dir, "feed_log"))


def decode_feed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload text of every record, invalid UTF-8 repaired."""
    return records.decode_values(feed_records(spark, base_dir))


def parse_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record parsed into the flat envelope; bad payloads give nulls."""
    return tweets.parse_envelopes(feed_records(spark, base_dir))


def included_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every included user object of every record."""
    return tweets.included_users(feed_records(spark, base_dir))


def control_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control frames with their code, reason and whether they are fatal."""
    return tweets.control_frames(feed_records(spark, base_dir))


def select_tweet_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requested post, user and place fields of each post."""
    return tweets.select_tweet_fields(feed_records(spark, base_dir))


def quarantine_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """A status for every record. Bad records go, with their raw payload, to
    a quarantine table, and a count per status is written beside it."""
    checked = validate.with_status(feed_records(spark, base_dir), validate.feed_status(F.col("value")))
    checked = checked.select("partition", "offset", "ts", "value", "status")
    work = new_work_dir(spark, "feed-quarantine")
    bad = checked.where(F.col("status") != "ok")
    bad.write.parquet(f"{work}/quarantine")
    checked.groupBy("status").count().write.parquet(f"{work}/status_counts")
    return spark.read.parquet(f"{work}/quarantine").select("partition", "offset", "status").unionByName(
        checked.where(F.col("status") == "ok").select("partition", "offset", "status"))


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records that parse to a post with an id."""
    env = parse_envelope(decode_utf8("value"),
                         "data struct<id:string,text:string,author_id:string,created_at:string,lang:string>")
    return (feed_records(spark, base_dir)
            .select("partition", "offset", "ts", env.alias("e"))
            .where(F.col("e.data.id").isNotNull()))


def first_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post id: the first delivery (smallest ts, partition, offset) with its
    author and creation time, and the number of distinct records carrying it.

    A minimum over small structs, so a post delivered many times is reduced
    before the shuffle and no payload crosses it.
    """
    first = F.min(F.struct("ts", "partition", "offset",
                           F.col("e.data.author_id").alias("author_id"),
                           F.col("e.data.created_at").alias("created_at")))
    return (_posts(spark, base_dir)
            .groupBy(F.col("e.data.id").alias("tweet_id"))
            .agg(first.alias("f"), F.count(F.lit(1)).alias("deliveries"))
            .select("tweet_id", "f.*", "deliveries"))


def delivered_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post of the feed with its first delivery, as a table that the feed's stream keeps up to date.

    The stream's checkpoint holds the records seen, the table the posts, so
    neither a restart nor a repeat days later counts anything twice.
    """
    ship_package(spark)
    work = new_work_dir(spark, "delivered-posts")
    deliveries = jobs.deliveries_stream(stream_table(spark, base_dir, "feed_log"))
    table = KeyedTable(f"{work}/table", "tweet_id", deliveries.schema, jobs.first_deliveries)
    return table.replay(deliveries, f"{work}/checkpoint")


def dedup_feed_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post id: where and when it was first delivered, and how often."""
    return delivered_posts(spark, base_dir).select("tweet_id", "partition", "offset", "ts", "deliveries")


STORED_POST_DDL = ("id string, created_at timestamp, author_id string, text string, lang string, "
                   "place_id string, author_location string")
# Spark's default JSON format would cut timestamps to milliseconds.
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_post_store(spark: SparkSession, path: str) -> DataFrame:
    """The posts of a store that ``extend_post_store`` writes."""
    return spark.read.schema(STORED_POST_DDL).option("timestampFormat", _MICROS).json(path)


def extend_post_store(records: DataFrame, path: str) -> None:
    """Add the posts of distinct feed records to a store of JSON lines.

    A post is taken from its first delivery; posts that the store has already
    are left as they are, so a repeated run adds nothing. One run at a time
    may write to a store.
    """
    spark = records.sparkSession
    env = parse_envelope(decode_utf8("value"), FULL_ENVELOPE_DDL)
    author = F.get(F.filter("e.includes.users", lambda u: u["id"] == F.col("e.data.author_id")), 0)
    post = F.struct(iso_utc_timestamp(F.col("e.data.created_at")).alias("created_at"),
                    F.col("e.data.author_id").alias("author_id"), F.col("e.data.text").alias("text"),
                    F.col("e.data.lang").alias("lang"), F.col("e.data.geo.place_id").alias("place_id"),
                    author["location"].alias("author_location"))
    posts = (records.select("ts", "partition", "offset", env.alias("e")).where(F.col("e.data.id").isNotNull())
             .groupBy(F.col("e.data.id").alias("id"))
             .agg(F.min(F.struct("ts", "partition", "offset", post.alias("post")))["post"].alias("post"))
             .select("id", "post.*"))
    # Writing no rows creates the store on the first run.
    spark.createDataFrame([], STORED_POST_DDL).write.mode("append").json(path)
    new = posts.join(read_post_store(spark, path).select("id"), "id", "left_anti")
    new.write.mode("append").option("timestampFormat", _MICROS).json(path)


def post_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's posts as a store of JSON lines, the input of the language report."""
    path = f"{new_work_dir(spark, 'post-store')}/posts"
    extend_post_store(feed_records(spark, base_dir), path)
    return read_post_store(spark, path)


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts scored by who mentions them; a mention by an influential account weighs more."""
    return influence.influence(tweets.mentions(feed_records(spark, base_dir))).withColumnRenamed("account", "user_id")


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that reached the broker more than an hour after creation."""
    created = iso_utc_timestamp(F.col("e.data.created_at"))
    lag = (F.unix_micros("ts") - F.unix_micros("created_at")) / 1e6
    return (_posts(spark, base_dir)
            .select("partition", "offset", F.col("e.data.id").alias("tweet_id"),
                    created.alias("created_at"), "ts")
            .where(F.col("created_at").isNotNull())
            .withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > 3600))


def top_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most active authors by first deliveries, with their share."""
    posts = (first_deliveries(spark, base_dir).where(F.col("author_id").isNotNull())
             .groupBy("author_id").agg(F.count(F.lit(1)).alias("posts")))
    return topk.ranked_share(posts, "author_id", "posts", 100)


def author_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions per author, split by thirty quiet minutes.

    Windows run per (author, day), so a very active author is spread over
    many tasks; only session edges cross days, through a per-day table.
    """
    posts = (first_deliveries(spark, base_dir)
             .select("author_id", iso_utc_timestamp(F.col("created_at")).alias("created_at"))
             .where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull()))
    found = ordered.sessions(posts, "author_id", "created_at", 30 * 60,
                             F.to_date("created_at"))
    return found.select("author_id", "session_start", "session_end", F.col("events").alias("posts"))


def rule_match_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claimed rule matches of the #COVID19 rules against the post text."""
    rules = read_table(spark, base_dir, "feed_rules")
    covid_rules = (rules.where(F.col("value").rlike(COVID19_PATTERN)).select("rule_id"))
    env = parse_envelope(decode_utf8("value"),
                         "data struct<id:string,text:string>, matching_rules array<struct<id:bigint>>")
    posts = (feed_records(spark, base_dir)
             .select("partition", "offset", env.alias("e"))
             .where(F.col("e.data.id").isNotNull()))
    claims = (posts.select("partition", "offset", F.explode("e.matching_rules.id").alias("rule_id"))
              .join(broadcast_if_bounded(covid_rules), "rule_id", "left_semi")
              .select("partition", "offset").distinct()
              .withColumn("claimed", F.lit(True)))
    audited = (posts.join(claims, ["partition", "offset"], "left")
               .select(F.coalesce("claimed", F.lit(False)).alias("claimed"),
                       F.coalesce(F.col("e.data.text").rlike(COVID19_PATTERN), F.lit(False)).alias("actual")))
    return audited.groupBy("claimed", "actual").agg(F.count(F.lit(1)).alias("records"))


SAMPLE_SEED = 42


def sample_records(df: DataFrame, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each record with probability ``fraction``, decided by a hash of its
    (partition, offset) and the seed: repeatable whatever the file layout."""
    h = F.xxhash64("partition", "offset", F.lit(seed))
    buckets = 1 << 30
    return df.where(F.pmod(h, F.lit(buckets)) < F.lit(int(fraction * buckets)))


def sample_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable one-percent sample of feed records."""
    return records.decode_values(sample_records(feed_records(spark, base_dir), 0.01))


def topic_offsets_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing offsets, repeated
    export rows and broker-time range."""
    out = None
    for topic in TOPICS:
        per_record = (read_table(spark, base_dir, topic)
                      .groupBy("partition", "offset")
                      .agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("ts")))
        report = (per_record.groupBy("partition")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                       (F.sum("rows") - F.count(F.lit(1))).alias("repeated_rows"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
                  .select(F.lit(topic).alias("topic"), "partition", "records", "min_offset", "max_offset",
                          (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                          "repeated_rows", "first_ts", "last_ts"))
        out = report if out is None else out.unionByName(report)
    return out


def feed_field_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of the feed's payloads with its types, how often and when it occurs."""
    return fields.field_census(read_table(spark, base_dir, "feed_log").select(
        "partition", "offset", utc_day("ts").alias("day"), decode_utf8("value").alias("text")))
