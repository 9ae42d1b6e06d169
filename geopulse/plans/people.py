"""Reports joining stored posts with author profiles and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.functions.text import location_key
from geopulse.functions.time import utc_day
from geopulse.operators import (homes, ordered, places, profiles, rules, spatial, spelling, stored, topk,
                                tweets)
from geopulse.operators.joins import broadcast_if_bounded
from geopulse.plans.feed import feed_records
from geopulse.plans.state_counts import lookup_table
from geopulse.plans.stored import current_posts
from geopulse.session import new_work_dir
from geopulse.sources.tables import read_table, stream_table
from geopulse.streaming.upsert import KeyedTable


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently observed profile snapshot of each user, computed for this read."""
    return profiles.latest_profiles(read_table(spark, base_dir, "profiles"))


def latest_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile of every user, as a table that a stream of snapshots keeps up to date.

    A snapshot that arrives late never replaces a newer one.
    """
    work = new_work_dir(spark, "current-profiles")
    snapshots = stream_table(spark, base_dir, "profiles").select(*profiles.PROFILE_COLUMNS)
    table = KeyedTable(f"{work}/table", "user_id", snapshots.schema, profiles.latest_profiles)
    return table.replay(snapshots, f"{work}/checkpoint")


def profile_location_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each user's profile location."""
    return profiles.location_history(read_table(spark, base_dir, "profiles"))


def author_home_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current profile location resolved to a state and country."""
    return profiles.home_states(current_profiles(spark, base_dir), lookup_table(spark, base_dir))


def _posts_with_home(spark: SparkSession, base_dir: str) -> DataFrame:
    homes = (author_home_state(spark, base_dir).where(F.col("state").isNotNull())
             .select(F.col("user_id").alias("author_id"), "state", F.col("country").alias("home_country")))
    return current_posts(spark, base_dir).join(homes, "author_id")


def lang_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language mix of posts per author home state."""
    counted = _posts_with_home(spark, base_dir).groupBy("state", "lang").agg(F.count(F.lit(1)).alias("posts"))
    # The window sees the per-(state, language) table: one row per language.
    return counted.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("state")))


def top_hashtags_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most used hashtags of each home state's posts."""
    tags = stored.post_hashtags(_posts_with_home(spark, base_dir), keep=("id", "state"))
    counted = tags.groupBy("state", "tag").agg(F.count(F.lit(1)).alias("posts"))
    best = topk.top_k_per_group(counted, ["state"], [F.col("posts").desc(), F.col("tag")], 5)
    return best.select("state", "rank", "tag", "posts")


def _places(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "places")


def posts_per_place_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and distinct matched places per place country; posts whose place
    is unknown form the null-country row."""
    posts = current_posts(spark, base_dir).where(F.col("place_id").isNotNull())
    pl = broadcast_if_bounded(_places(spark, base_dir).select(F.col("id").alias("place_id"), "country",
                                                              F.lit(True).alias("_known")))
    joined = posts.join(pl, "place_id", "left")
    return (joined.groupBy("country")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.countDistinct(F.when(F.col("_known"), F.col("place_id"))).alias("places")))


def _posts_with_both_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    pl = broadcast_if_bounded(_places(spark, base_dir).where(F.col("country").isNotNull())
                              .select(F.col("id").alias("place_id"), F.col("country").alias("place_country")))
    return _posts_with_home(spark, base_dir).where(F.col("home_country").isNotNull()).join(pl, "place_id")


def place_vs_profile_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per (place country, author home country) and whether they agree."""
    posts = _posts_with_both_countries(spark, base_dir)
    return (posts.groupBy("place_country", "home_country").agg(F.count(F.lit(1)).alias("posts"))
            .withColumn("agree", F.col("place_country") == F.col("home_country")))


def place_country_mismatch_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors with more than half of their geotagged posts outside the home
    country of their profile, whose state counts are therefore doubtful."""
    outside = F.count_if(F.col("place_country") != F.col("home_country"))
    return (_posts_with_both_countries(spark, base_dir).groupBy("author_id", "home_country")
            .agg(F.count(F.lit(1)).alias("posts"), outside.alias("outside"))
            .where(F.col("outside") * 2 > F.col("posts")))


def expand_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each post with the author snapshot current at its creation (else the
    earliest one) and its place, rebuilding the expanded envelope.

    The as-of match interleaves snapshots and posts per author in time order
    and carries the last snapshot forward, per (author, month), so a very
    active author is spread over tasks and no post is paired with every
    snapshot of its author.
    """
    posts = current_posts(spark, base_dir).select("id", "text", "author_id", "created_at", "place_id")
    snaps = read_table(spark, base_dir, "profiles").distinct()
    snap_val = F.struct("username", "name", "location")
    events = (snaps.select(F.col("user_id").alias("author_id"), F.col("observed_at").alias("t"),
                           F.lit(0).alias("kind"), F.lit(None).cast("string").alias("id"),
                           snap_val.alias("snap"))
              .unionByName(posts.where(F.col("created_at").isNotNull())
                           .select("author_id", F.col("created_at").alias("t"), F.lit(1).alias("kind"), "id",
                                   F.lit(None).cast(snaps.select(snap_val.alias("s")).schema["s"].dataType).alias("snap"))))
    events = events.withColumn("_ord", F.struct("t", "kind", "id")).withColumn("_is_snap", F.col("kind") == 0)
    asof = ordered.last_marked(events, ["author_id"], "_ord", "_is_snap", "snap",
                               F.year("t") * 12 + F.month("t"), "asof")
    matched = asof.where(F.col("kind") == 1).select("id", "asof")
    earliest = (snaps.groupBy(F.col("user_id").alias("author_id"))
                .agg(F.min(F.struct("observed_at", snap_val.alias("snap")))["snap"].alias("earliest")))
    pl = broadcast_if_bounded(_places(spark, base_dir).select(
        F.col("id").alias("place_id"), F.col("full_name").alias("place_full_name"),
        F.col("country").alias("place_country"), "place_type"))
    full = (posts.join(matched, "id", "left").join(earliest, "author_id", "left")
            .withColumn("a", F.coalesce("asof", "earliest"))
            .join(pl, "place_id", "left"))
    return full.select("id", "text", "author_id", F.col("a.username").alias("username"),
                       F.col("a.name").alias("name"), F.col("a.location").alias("location"),
                       "place_id", "place_full_name", "place_country", "place_type")


def place_ancestors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ancestor of every place, with the shortest depth."""
    return places.ancestors(_places(spark, base_dir))


def region_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves of authors between regions per UTC month: neighbouring geotagged
    posts of one author whose places lie in different regions.

    Posts are ordered per (author, month), so a very active author is spread
    over tasks; only the last post of a month is carried to the next.
    """
    regions = broadcast_if_bounded(places.regions(_places(spark, base_dir)).withColumnRenamed("id", "place_id"))
    posts = (current_posts(spark, base_dir).where(F.col("created_at").isNotNull()).join(regions, "place_id")
             .select("author_id", "region_id", F.struct("created_at", "id").alias("at"),
                     F.trunc(utc_day("created_at"), "month").alias("month")))
    moves = ordered.previous_value(posts, ["author_id"], "at", "region_id", F.col("month"), "from_region")
    return (moves.where(F.col("from_region") != F.col("region_id"))
            .groupBy("month", "from_region", F.col("region_id").alias("to_region"))
            .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("author_id").alias("authors")))


def _geotagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored.valid_coordinates(current_posts(spark, base_dir)).select("id", "lon", "lat")


def points_in_place_bbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geotagged posts inside each place's bounding box."""
    boxes = places.with_bbox(_places(spark, base_dir)).select(
        F.col("id").alias("place_id"), "place_type", "w", "s", "e", "n")
    pairs = spatial.points_in_boxes(_geotagged(spark, base_dir), boxes)
    return pairs.groupBy("place_id", "place_type").agg(F.count(F.lit(1)).alias("posts"))


def nearest_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest city centre to each geotagged post."""
    found = spatial.nearest_sites(_geotagged(spark, base_dir), places.city_centres(_places(spark, base_dir)))
    return found.select("id", F.col("site_id").alias("place_id"), "distance_km")


def rule_counts_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per feed rule and author home state, and their share of the state's posts."""
    posts = _posts_with_home(spark, base_dir)
    found = rules.matches(posts, rules.parse_rules(read_table(spark, base_dir, "feed_rules")), keep=("state",))
    totals = posts.groupBy("state").agg(F.count(F.lit(1)).alias("all"))
    return (found.groupBy("rule_id", "state", "tag").agg(F.count(F.lit(1)).alias("posts")).join(totals, "state")
            .select("rule_id", "state", "tag", "posts", (F.col("posts") / F.col("all")).alias("share")))


def _known_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    return author_home_state(spark, base_dir).where(F.col("state").isNotNull()).select("user_id", "state")


def inferred_home_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Home states of accounts without a usable profile location, from those they exchange mentions with."""
    return homes.spread_states(tweets.mentions(feed_records(spark, base_dir)), _known_homes(spark, base_dir))


def state_mention_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly the users of each state mention those of each other."""
    return homes.ties(tweets.mentions(feed_records(spark, base_dir)), _known_homes(spark, base_dir))


def widened_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Included users per state: located by their profile, by a near spelling of it, or by their home state.

    Users are counted per location key and account first; everything after
    works on those counts.
    """
    location = F.when(F.col("location") != "null", location_key("location"))
    counted = (tweets.included_users(read_table(spark, base_dir, "feed_log"))
               .select("partition", "offset", "position", "user_id", location.alias("key")).distinct()
               .groupBy("key", "user_id").agg(F.count(F.lit(1)).alias("n")))
    known = lookup_table(spark, base_dir).select("key", "state")
    unknown = counted.where(F.col("key").isNotNull()).select("key").distinct().join(known, "key", "left_anti")
    respelt = (spelling.nearest_spellings(unknown, known.select("key"))
               .join(known.where(F.col("state").isNotNull()).withColumnRenamed("key", "known_key"), "known_key")
               .groupBy("key").agg(F.min("state").alias("respelt"), F.max("state").alias("last"))
               .where(F.col("respelt") == F.col("last")).drop("last"))
    inferred = (_known_homes(spark, base_dir).unionByName(inferred_home_states(spark, base_dir).select("user_id", "state"))
                .withColumnRenamed("state", "inferred"))
    ways = ("state", "respelt", "inferred")
    found = (counted.join(known, "key", "left").join(respelt, "key", "left").join(inferred, "user_id", "left")
             .withColumn("way", F.when(F.col("state").isNotNull(), "state").when(F.col("respelt").isNotNull(), "respelt")
                         .otherwise("inferred"))
             .select(F.coalesce(*ways).alias("state"), "way", "n").where(F.col("state").isNotNull()))
    return found.groupBy("state").agg(
        *[F.sum(F.when(F.col("way") == way, F.col("n")).otherwise(0)).alias(name)
          for way, name in zip(ways, ("located", "respelt", "inferred"))], F.sum("n").alias("total"))
