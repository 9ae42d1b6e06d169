"""Point-in-box and nearest-site joins, bucketed on a latitude/longitude grid.

Both are equi-joins on grid cells followed by an exact test, so the work per
point depends on the sites near it, never on the number of all sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.geo import EARTH_RADIUS_KM, haversine_km
from geopulse.operators.joins import broadcast_if_bounded
from geopulse.session import shared_root

# Cell sizes in degrees, all divisors of 360, so that columns are
# equally wide; three of the last ones span the globe.
CELL_SIZES = (1, 2, 4, 8, 24, 120)


def points_in_boxes(points: DataFrame, boxes: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Pairs of a point (``lon``, ``lat``) and a box (``w, s, e, n``) holding it.

    Each box is expanded to the grid cells it covers; points join the boxes of
    their own cell and are then tested exactly. Boxes never wrap the
    antimeridian. The expanded box table is broadcast when its size allows.
    """
    cells = (boxes
             .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("w") / cell_deg).cast("int"),
                                                     F.floor(F.col("e") / cell_deg).cast("int"))))
             .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("s") / cell_deg).cast("int"),
                                                     F.floor(F.col("n") / cell_deg).cast("int")))))
    pts = (points.withColumn("_cx", F.floor(F.col("lon") / cell_deg).cast("int"))
           .withColumn("_cy", F.floor(F.col("lat") / cell_deg).cast("int")))
    joined = pts.join(broadcast_if_bounded(cells), ["_cx", "_cy"])
    inside = (F.col("lon") >= F.col("w")) & (F.col("lon") <= F.col("e")) & \
             (F.col("lat") >= F.col("s")) & (F.col("lat") <= F.col("n"))
    return joined.where(inside).drop("_cx", "_cy")


def _edge_distance_km(lat: Column, lon: Column, size: float) -> Column:
    """A lower bound on the distance from a point to anywhere outside the 3x3
    block of ``size``-degree cells centred on the point's cell."""
    row = F.floor(lat / size)
    col = F.floor(lon / size)
    lat_lo, lat_hi = (row - 1) * size, (row + 2) * size
    lon_lo, lon_hi = (col - 1) * size, (col + 2) * size
    inf = F.lit(float("inf"))
    rad = math.pi / 180
    d_s = F.when(lat_lo > -90, (lat - lat_lo) * rad).otherwise(inf)
    d_n = F.when(lat_hi < 90, (lat_hi - lat) * rad).otherwise(inf)
    cos_lat = F.cos(lat * rad)

    def to_meridian(dlon: Column) -> Column:
        # Angle to a meridian dlon degrees away; past 90 degrees the nearest
        # point of the half-meridian is a pole.
        return F.when(dlon <= 90, F.asin(F.sin(dlon * rad) * cos_lat)).otherwise((90 - F.abs(lat)) * rad)

    wraps = F.lit(3 * size >= 360)
    d_w = F.when(wraps, inf).otherwise(to_meridian(lon - lon_lo))
    d_e = F.when(wraps, inf).otherwise(to_meridian(lon_hi - lon))
    return F.least(d_s, d_n, d_w, d_e) * EARTH_RADIUS_KM


def nearest_sites(points: DataFrame, sites: DataFrame, point_id: str = "id",
                  site_id: str = "site_id") -> DataFrame:
    """For each point (``lon``, ``lat``) the nearest site (``site_lon``,
    ``site_lat``) by great-circle distance; ties go to the smallest site id.

    Levels of ever coarser grids: a point looks at the sites in the 3x3 cells
    around it and keeps the nearest one only when it is closer than anything
    outside that block could be. Points not settled move to the next level
    with larger cells; at the last level the block spans the globe, so every
    point is settled. Each level's result is checkpointed, which keeps the plan
    short. Returns ``point_id, site_id, distance_km``.
    """
    shared_root(points.sparkSession)
    pending = points.select(point_id, "lon", "lat")
    found = None
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                        for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    for size in CELL_SIZES:
        last = size == CELL_SIZES[-1]
        columns = F.lit(360 // size)
        site_cells = sites.select(site_id, "site_lon", "site_lat",
                                  F.floor(F.col("site_lat") / size).cast("int").alias("_cy"),
                                  F.pmod(F.floor(F.col("site_lon") / size).cast("int"), columns).alias("_cx"))
        probe = (pending
                 .withColumn("_o", F.explode(offsets))
                 .withColumn("_cy", (F.floor(F.col("lat") / size) + F.col("_o.dy")).cast("int"))
                 .withColumn("_cx", F.pmod((F.floor(F.col("lon") / size) + F.col("_o.dx")).cast("int"), columns))
                 .drop("_o"))
        cand = probe.join(broadcast_if_bounded(site_cells), ["_cy", "_cx"])
        best = (cand.withColumn("_d", haversine_km(F.col("lat"), F.col("lon"),
                                                   F.col("site_lat"), F.col("site_lon")))
                .groupBy(point_id, "lon", "lat")
                .agg(F.min(F.struct("_d", site_id)).alias("_b")))
        settled = F.lit(True) if last else F.col("_b._d") <= _edge_distance_km(F.col("lat"), F.col("lon"), size)
        checked = best.withColumn("_ok", settled).checkpoint(eager=True)
        done = checked.where("_ok").select(point_id, F.col(f"_b.{site_id}").alias(site_id),
                                           F.col("_b._d").alias("distance_km"))
        found = done if found is None else found.unionByName(done)
        if last:
            return found
        pending = (pending.join(checked.where("_ok").select(point_id), point_id, "left_anti")
                   .checkpoint(eager=True))
        if pending.isEmpty():
            return found
