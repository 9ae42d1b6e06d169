"""The map dimension: state names to map codes, and drawn regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators.joins import broadcast_if_bounded
from geopulse.schemas import DEFAULT_STATE_CODES

# A country's states and territories; a code table larger than this is not a
# map dimension and is joined without a broadcast.
MAX_CODES = 10_000


def default_state_codes(spark: SparkSession) -> DataFrame:
    """The built-in ``state, code`` table (50 states, 5 territories)."""
    return spark.createDataFrame(DEFAULT_STATE_CODES, "state string, code string")


def code_lookup(df: DataFrame, codes: DataFrame, state_col: str = "state",
                out_col: str = "id") -> DataFrame:
    """Attach the code of the exactly equal state name (case and spaces
    matter); null on a miss or a null state. Country plays no part."""
    lk = broadcast_if_bounded(codes.select(F.col("state").alias("_state"), F.col("code").alias(out_col)),
                              MAX_CODES)
    return df.join(lk, F.col(state_col) == F.col("_state"), "left").drop("_state")


def state_map_table(latest: DataFrame, codes: DataFrame) -> DataFrame:
    """``state, count, id`` for coded states with a usable latest count.

    ``latest`` holds ``state`` and ``count`` (one row per state). Rows without
    a count or a code are dropped, as a map cannot draw them.
    """
    rows = latest.where(F.col("state").isNotNull()).select("state", "count")
    return code_lookup(rows, codes).dropna(subset=["count", "id"])


def attach_to_regions(regions: DataFrame, map_table: DataFrame) -> DataFrame:
    """Every drawn region with the count of its code; null (not zero) when the
    region has no data. Regions are never dropped."""
    counts = map_table.select(F.col("id").alias("region_id"), "count")
    return regions.select("region_id", "name").join(counts, "region_id", "left")
