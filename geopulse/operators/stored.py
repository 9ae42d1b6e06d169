"""Stored posts: one current row per post id, hashtags and text measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import collapse_whitespace, hashtags, strip_whitespace

_LOWEST = -(1 << 63)


def current_posts(stored: DataFrame) -> DataFrame:
    """One row per post id: the copy with the greatest ``retweet_count`` (null
    lowest), with ``geo`` flattened to ``place_id``, ``lon`` and ``lat``.

    A maximum over a struct led by the count: verbatim repeats and re-fetches
    collapse in the partial aggregate before the shuffle, and merging new
    copies into an existing table is the same maximum, so re-running with the
    same input changes nothing.
    """
    return upsert_current(flat_posts(stored))


def flat_posts(stored: DataFrame) -> DataFrame:
    """Stored posts with ``geo`` flattened to ``place_id``, ``lon`` and ``lat``."""
    coords = F.col("geo.coordinates.coordinates")
    return stored.select(
        "id", "created_at", "author_id", "text", "lang", "source",
        F.col("geo.place_id").alias("place_id"),
        F.get(coords, 0).alias("lon"), F.get(coords, 1).alias("lat"),
        "possibly_sensitive", "retweet_count")


def upsert_current(rows: DataFrame) -> DataFrame:
    """Reduce flat post rows (current or new) to one row per id."""
    cols = [c for c in rows.columns if c != "id"]
    best = F.max(F.struct(F.coalesce("retweet_count", F.lit(_LOWEST)).alias("_rank"), *cols))
    return rows.groupBy("id").agg(best.alias("b")).select("id", *[F.col(f"b.{c}").alias(c) for c in cols])


def post_hashtags(posts: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """(post, tag) rows: each post's distinct lower-cased hashtags."""
    return (posts.where(F.col("text").isNotNull())
            .select(*keep, F.explode(hashtags("text")).alias("tag")))


_RETWEET_PREFIX = "^(RT @[^ \\t\\n\\x0B\\f\\r]+: )+"


def retweet_base(text: str = "text"):
    """Text with leading ``RT @name: `` prefixes removed, white space runs
    collapsed, trimmed and lower-cased."""
    stripped = F.regexp_replace(F.col(text), _RETWEET_PREFIX, "")
    return F.lower(strip_whitespace(collapse_whitespace(stripped)))


def valid_coordinates(posts: DataFrame) -> DataFrame:
    """Posts with both coordinates inside the valid ranges."""
    return posts.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))

