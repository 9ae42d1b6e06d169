"""Location text to (state, country) through a table of cached geocoder answers.

The cache holds one row per hit: the text asked, the hit's rank and its
ordered address elements. A text resolves through its best hit only - the
lowest rank, then the lowest hit id - and only when that hit names both a
state and a country. A later hit never stands in for an incomplete first one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.geo import address_part
from geopulse.functions.text import location_key
from geopulse.operators.joins import broadcast_if_bounded
from geopulse.session import ship_package


def best_hits(gazetteer: DataFrame) -> DataFrame:
    """One row per normalised query text: ``key, hit_id, rank, state, country``.

    A minimum over ``(rank, hit_id, ...)`` per key: the partial aggregate runs
    before the shuffle, so a key with many spellings or hits is reduced where
    it lies.
    """
    best = F.min(F.struct("rank", "hit_id",
                          address_part("address", "state").alias("state"),
                          address_part("address", "country").alias("country")))
    return (gazetteer
            .select(location_key("query").alias("key"), "rank", "hit_id", "address")
            .groupBy("key").agg(best.alias("b"))
            .select("key", "b.hit_id", "b.rank", "b.state", "b.country"))


def resolutions(gazetteer: DataFrame) -> DataFrame:
    """Best hits as a lookup table: ``key, hit_id, state, country`` with state
    and country null unless both are present."""
    complete = F.col("state").isNotNull() & F.col("country").isNotNull()
    return best_hits(gazetteer).select(
        "key", "hit_id",
        F.when(complete, F.col("state")).alias("state"),
        F.when(complete, F.col("country")).alias("country"))


def geocode(df: DataFrame, text_col: str, lookup: DataFrame) -> DataFrame:
    """Left-join resolutions onto ``df`` by the normalised key of ``text_col``.

    Adds ``hit_id``, ``state`` and ``country`` (null when unresolved). The
    lookup is broadcast when its size is checked to be small; otherwise Spark
    shuffles both sides by key and splits hot keys at run time.
    """
    keyed = df.withColumn("_key", location_key(text_col))
    lk = broadcast_if_bounded(lookup.select(F.col("key").alias("_key"), "hit_id", "state", "country"))
    return keyed.join(lk, "_key", "left").drop("_key")


def drop_unresolved(df: DataFrame) -> DataFrame:
    return df.where(F.col("state").isNotNull() & F.col("country").isNotNull())


# --- resolver UDF -------------------------------------------------------------

GEO_STRUCT = T.StructType([T.StructField("state", T.StringType()),
                           T.StructField("country", T.StringType())])

Resolver = Callable[[str], "tuple[str | None, str | None] | None"]


def resolver_udf(resolver_factory: Callable[[], Resolver], cache_size: int = 100_000):
    """A vectorised UDF that asks an outside resolver for each text.

    ``resolver_factory`` runs once per task and returns a callable from text to
    ``(state, country)`` or ``None``. Each Arrow batch asks about its distinct
    texts once, and answers are kept in a bounded per-task cache. The result
    struct is null unless both parts are set. The UDF is nondeterministic, so
    the optimizer never calls it twice for one row.
    """

    @F.pandas_udf(GEO_STRUCT)
    def _resolve(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        resolve = resolver_factory()
        cache: dict = {}
        for texts in batches:
            answers = {}
            for text in texts.dropna().unique():
                if text not in cache:
                    if len(cache) >= cache_size:
                        cache.clear()
                    cache[text] = resolve(text)
                answers[text] = cache[text]
            pairs = texts.map(lambda t: answers.get(t) if isinstance(t, str) else None)
            state = pairs.map(lambda p: p[0] if p and p[0] is not None and p[1] is not None else None)
            country = pairs.map(lambda p: p[1] if p and p[0] is not None and p[1] is not None else None)
            yield pd.DataFrame({"state": state, "country": country})

    return _resolve.asNondeterministic()


def geocode_with_resolver(df: DataFrame, text_col: str, resolver_factory: Callable[[], Resolver],
                          cache_size: int = 100_000) -> DataFrame:
    """Add ``state`` and ``country`` from an outside resolver (null when it
    has no complete answer)."""
    ship_package(df.sparkSession)
    udf = resolver_udf(resolver_factory, cache_size)
    geo = udf(F.col(text_col))
    resolved = df.withColumn("_geo", geo)
    both = F.col("_geo.state").isNotNull() & F.col("_geo.country").isNotNull()
    return (resolved
            .withColumn("state", F.when(both, F.col("_geo.state")))
            .withColumn("country", F.when(both, F.col("_geo.country")))
            .drop("_geo"))
