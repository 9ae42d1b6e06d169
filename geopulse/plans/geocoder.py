"""Reports over the geocoder cache and the location topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.geo import ADDRESS_KEYS, address_part
from geopulse.functions.text import location_key
from geopulse.operators import geocode, names, records, sketches, spelling, topk
from geopulse.operators.joins import broadcast_if_bounded
from geopulse.plans.state_counts import lookup_table
from geopulse.plans.stored import current_posts
from geopulse.sources.tables import read_table


def best_geocode_hit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best hit per normalised query text, state and country as found."""
    return geocode.best_hits(read_table(spark, base_dir, "gazetteer"))


def address_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named parts of every hit's address (first element of each key)."""
    hits = read_table(spark, base_dir, "gazetteer")
    return hits.select("hit_id", *[address_part("address", k).alias(k) for k in ADDRESS_KEYS])


def location_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct records of the location topic with decoded text."""
    return records.decode_values(records.distinct_records(read_table(spark, base_dir, "location_log")))


def geocode_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct location text with its best hit and resolution."""
    texts = location_values(spark, base_dir).select(F.col("value").alias("location")).distinct()
    return geocode.geocode(texts, "location", lookup_table(spark, base_dir)).select(
        "location", "hit_id", "state", "country")


def gazetteer_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose different raw spellings resolve differently."""
    hits = read_table(spark, base_dir, "gazetteer")
    per_spelling = (hits.groupBy("query")
                    .agg(F.min(F.struct("rank", "hit_id",
                                        address_part("address", "state").alias("state"),
                                        address_part("address", "country").alias("country"))).alias("b"))
                    .select(location_key("query").alias("key"), "query",
                            F.struct("b.state", "b.country").alias("result")))
    return (per_spelling.groupBy("key")
            .agg(F.countDistinct("query").alias("spellings"),
                 F.size(F.collect_set(F.to_json("result"))).cast("bigint").alias("results"))
            .where((F.col("spellings") >= 2) & (F.col("results") >= 2)))


def unresolved_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location keys the cache cannot resolve: records, raw variants and
    whether some hit exists for the key."""
    vals = location_values(spark, base_dir).select(location_key("value").alias("key"), "value")
    per_value = vals.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_value.groupBy("key").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("variants"))
    lk = lookup_table(spark, base_dir)
    joined = per_key.join(lk, "key", "left")
    return (joined.where(F.col("state").isNull())
            .select("key", F.col("records").cast("bigint"), "variants",
                    F.col("hit_id").isNotNull().alias("has_hit")))


def top_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent raw location texts."""
    per_text = (location_values(spark, base_dir).groupBy(F.col("value").alias("location"))
                .agg(F.count(F.lit(1)).alias("records")))
    return topk.ranked_share(per_text, "location", "records", 20).select("rank", "location", "records")


def heavy_hitter_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Location texts with at least one percent of the records, found with
    bounded memory per task (estimates within 0.1% of the records)."""
    vals = location_values(spark, base_dir)
    found = sketches.frequent_items(vals, "value", support=0.01, error=0.001)
    return found.select(F.col("item").alias("location"), F.col("estimate").alias("records_estimate"))


def misspelt_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest known spellings of location keys that the cache has never been asked about."""
    unknown = unresolved_locations(spark, base_dir).where(~F.col("has_hit")).select("key", "records")
    known = lookup_table(spark, base_dir).select("key", "state", "country")
    near = spelling.nearest_spellings(unknown.select("key"), known.select("key"))
    return (near.join(unknown, "key").join(known.withColumnRenamed("key", "known_key"), "known_key")
            .select("key", "records", "known_key", "distance", "state", "country"))


def place_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known places named inside stored posts and location texts."""
    posts = current_posts(spark, base_dir).select(F.lit("post").alias("source"), F.col("id").alias("ref"), "text")
    texts = location_values(spark, base_dir).select("value").distinct().select(
        F.lit("location").alias("source"), F.col("value").alias("ref"), F.col("value").alias("text"))
    places = (read_table(spark, base_dir, "places").select(F.col("id").alias("place_id"), location_key("name").alias("name"))
              .where(F.col("name") != ""))
    found = names.mentions(posts.unionByName(texts), places.select("name").distinct())
    return found.join(broadcast_if_bounded(places), "name").select("source", "ref", "start", "place_id", "name")
