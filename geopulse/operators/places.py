"""Places: bounding boxes, centres and the containment hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import bbox
from geopulse.operators.joins import broadcast_if_bounded
from geopulse.session import shared_root


def with_bbox(places: DataFrame) -> DataFrame:
    """Places whose geometry carries a four-number bbox, with ``w, s, e, n``."""
    return (places.withColumn("_box", bbox("geo")).where(F.col("_box").isNotNull())
            .select("*", "_box.*").drop("_box"))


def city_centres(places: DataFrame) -> DataFrame:
    """Cities with a bbox, as sites at the centre of the box."""
    cities = with_bbox(places.where(F.col("place_type") == "city"))
    return cities.select(F.col("id").alias("site_id"),
                         ((F.col("w") + F.col("e")) / 2).alias("site_lon"),
                         ((F.col("s") + F.col("n")) / 2).alias("site_lat"))


def ancestors(places: DataFrame) -> DataFrame:
    """Every (id, ancestor_id) reachable by parent links, with the shortest
    depth and the ancestor's type.

    Breadth-first: each round extends the newest pairs by one parent link and
    keeps only pairs not seen before, so cycles end and depths are shortest.
    It stops when a round finds nothing new.
    Rounds are checkpointed to cut the growing plan. The edge table (one row
    per parent link) is broadcast when its size allows.
    """
    shared_root(places.sparkSession)
    ids = places.select("id")
    edges = (places.select(F.col("id").alias("child"), F.explode("contained_within").alias("parent"))
             .where(F.col("parent").isNotNull())
             .join(ids.withColumnRenamed("id", "parent"), "parent", "left_semi")
             .distinct())
    edges_b = broadcast_if_bounded(edges)
    frontier = edges.select(F.col("child").alias("id"), F.col("parent").alias("ancestor_id"),
                            F.lit(1).alias("depth")).checkpoint(eager=True)
    found = frontier
    while True:
        step = (frontier.join(edges_b, frontier["ancestor_id"] == edges_b["child"])
                .select("id", F.col("parent").alias("ancestor_id"), (F.col("depth") + 1).alias("depth"))
                .groupBy("id", "ancestor_id").agg(F.min("depth").alias("depth")))
        new = step.join(found, ["id", "ancestor_id"], "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            break
        found = found.unionByName(new).checkpoint(eager=True)
        frontier = new
    types = places.select(F.col("id").alias("ancestor_id"), F.col("place_type").alias("ancestor_type"))
    return found.join(broadcast_if_bounded(types), "ancestor_id", "left").select(
        "id", "ancestor_id", "depth", "ancestor_type")


def regions(places: DataFrame) -> DataFrame:
    """``id, region_id``: the administrative area each place is or lies in, the
    nearest one up the hierarchy; places without one are left out."""
    own = places.where(F.col("place_type") == "admin").select("id", F.lit(0).alias("depth"), F.col("id").alias("region_id"))
    above = (ancestors(places).where(F.col("ancestor_type") == "admin")
             .select("id", "depth", F.col("ancestor_id").alias("region_id")))
    return (own.unionByName(above).groupBy("id").agg(F.min(F.struct("depth", "region_id")).alias("r"))
            .select("id", "r.region_id"))
