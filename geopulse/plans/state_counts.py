"""From the raw feed to per-state counts: the three stages, fused and staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.text import decode_utf8, location_key
from geopulse.operators import counts, geocode, tweets
from geopulse.session import new_work_dir
from geopulse.sources.tables import read_table, stream_table
from geopulse.sources.topics import read_topic_dir
from geopulse.streaming import jobs, runner


def lookup_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolutions of the geocoder cache, one row per normalised text."""
    return geocode.resolutions(read_table(spark, base_dir, "gazetteer"))


def state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch count of included users per resolved state over the whole feed.

    The unit is (post record, included user). Repeated export rows of one
    record count once. The plan de-duplicates narrow (record, position, key)
    rows, pre-aggregates them per location key, joins only the distinct keys
    with the geocoder cache and sums per state, so a location that dominates
    the feed never lands in one task and the join stays small.
    """
    feed = read_table(spark, base_dir, "feed_log").select("partition", "offset", "value")
    locs = tweets.drop_null_locations(tweets.explode_locations(feed))
    # Repeated export rows of a record are verbatim, so its rows agree on the
    # key too and a whole-row distinct is a hash aggregation with no sort.
    per_key = (locs.select("partition", "offset", "position", location_key("location").alias("key"))
               .distinct()
               .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    resolved = per_key.join(lookup_table(spark, base_dir), "key").where(F.col("state").isNotNull())
    return resolved.groupBy("state").agg(F.sum("n").alias("count"))


def clean_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean stage over the stored feed topic, written to a location topic folder."""
    work = new_work_dir(spark, "clean")
    feed = stream_table(spark, base_dir, "feed_log")
    q = runner.write_append(jobs.clean_stream(feed), f"{work}/locations", f"{work}/checkpoint",
                            interval=None)
    runner.finish(q)
    out = spark.read.parquet(f"{work}/locations")
    return out.select("partition", "offset", F.col("position").cast("int"),
                      decode_utf8("value").alias("value"))


def geocode_locations(spark: SparkSession, base_dir: str, starting: str = "earliest") -> DataFrame:
    """Geocode stage over the stored location topic, written to a state topic folder.

    ``starting="latest"`` skips what the topic held when the stage first
    started, as a stage subscribed at the latest offset does.
    """
    work = new_work_dir(spark, "geocode")
    locations = stream_table(spark, base_dir, "location_log", starting=starting,
                             start_marker=f"{work}/checkpoint-start")
    stream = jobs.geocode_stream(locations, lookup_table(spark, base_dir))
    q = runner.write_append(stream, f"{work}/states", f"{work}/checkpoint", interval=None)
    runner.finish(q)
    out = spark.read.parquet(f"{work}/states")
    return out.select("partition", "offset", "state", "country", decode_utf8("value").alias("value"))


def final_totals(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Compact a count changelog folder to the latest total per state."""
    latest = counts.latest_per_key(runner.read_changelog(spark, changelog_dir))
    return latest.select(decode_utf8("key").alias("state"),
                         decode_utf8("value").cast("bigint").alias("count"))


def aggregate_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count stage over the stored state topic; the result is the compacted changelog."""
    work = new_work_dir(spark, "aggregate")
    states = stream_table(spark, base_dir, "state_log")
    q = runner.write_changelog(jobs.aggregate_stream(states), f"{work}/counts",
                               f"{work}/checkpoint", interval=None)
    runner.finish(q)
    return final_totals(spark, f"{work}/counts")


def count_by_country_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count stage keyed by (country, state), so equal names in different countries stay apart."""
    work = new_work_dir(spark, "country-state")
    states = stream_table(spark, base_dir, "state_log")
    counted = jobs.aggregate_stream(states, keys=("country", "state"))
    keyed = counted.select(F.to_json(F.struct("country", "state")).alias("state"), "count")
    q = runner.write_changelog(keyed, f"{work}/counts", f"{work}/checkpoint", interval=None)
    runner.finish(q)
    pair = F.from_json(F.col("state"), "country string, state string")
    return (final_totals(spark, f"{work}/counts")
            .select(pair["country"].alias("country"), pair["state"].alias("state"), "count"))


def state_counts_fused(spark: SparkSession, base_dir: str) -> DataFrame:
    """One streaming query from the feed topic to per-state totals."""
    work = new_work_dir(spark, "fused")
    feed = stream_table(spark, base_dir, "feed_log")
    q = runner.write_changelog(jobs.fused_state_counts(feed, lookup_table(spark, base_dir)),
                               f"{work}/counts", f"{work}/checkpoint", interval=None)
    runner.finish(q)
    return final_totals(spark, f"{work}/counts")


def state_counts_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same totals through three stages linked by topic folders, each with
    its own checkpoint. The geocode stage starts at the earliest record."""
    work = new_work_dir(spark, "staged")
    feed = stream_table(spark, base_dir, "feed_log")
    runner.finish(runner.write_append(jobs.clean_stream(feed), f"{work}/locations",
                                      f"{work}/checkpoint-clean", interval=None))
    locations = read_topic_dir(spark, f"{work}/locations")
    runner.finish(runner.write_append(
        jobs.geocode_stream(locations, lookup_table(spark, base_dir), dedup=False),
        f"{work}/states", f"{work}/checkpoint-geocode", interval=None))
    states = read_topic_dir(spark, f"{work}/states")
    runner.finish(runner.write_changelog(jobs.aggregate_stream(states, dedup=False),
                                         f"{work}/counts", f"{work}/checkpoint-aggregate",
                                         interval=None))
    return final_totals(spark, f"{work}/counts")
