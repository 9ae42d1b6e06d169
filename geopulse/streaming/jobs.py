"""The feed-to-counts chain as stream transformations.

Three stages, each reading the previous stage's topic:

* clean: feed envelopes to bare location strings (location topic);
* geocode: location strings to ``{"state", "country"}`` records (state topic);
* aggregate: a running count per state, published as a keyed changelog.

``fused_state_counts`` composes the same transformations in one query with no
intermediate topics, so a replay only repeats absolute totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import payload
from geopulse.functions.text import decode_utf8
from geopulse.operators import counts, geocode, records, tweets
from geopulse.streaming import once


def _once(df: DataFrame, dedup: bool, repeat_delay: str) -> DataFrame:
    return records.distinct_records(df, repeat_delay) if dedup else df


def clean_stream(feed: DataFrame, dedup: bool = True,
                 repeat_delay: str = records.DEFAULT_REPEAT_DELAY) -> DataFrame:
    """Feed records to location strings; keeps the source record and the
    user's position beside the ``value``.

    ``dedup`` removes repeated (partition, offset) rows, as exported topics
    hold them; a live source delivers each record once and needs none.
    """
    return tweets.clean_locations(_once(feed, dedup, repeat_delay))


def geocode_stream(locations: DataFrame, lookup: DataFrame, dedup: bool = True,
                   repeat_delay: str = records.DEFAULT_REPEAT_DELAY) -> DataFrame:
    """Location records to state records for the resolved ones.

    ``dedup`` applies to exported topics that may repeat a record; a topic
    folder written by the clean stage needs none.
    """
    src = _once(locations, dedup, repeat_delay)
    text = src.select("partition", "offset", decode_utf8("value").alias("location"))
    resolved = geocode.drop_unresolved(geocode.geocode(text, "location", lookup))
    return resolved.select("partition", "offset", "state", "country",
                           payload.encode_json("state", "country").alias("value"))


def aggregate_stream(states: DataFrame, keys: tuple[str, ...] = ("state",), dedup: bool = True,
                     repeat_delay: str = records.DEFAULT_REPEAT_DELAY) -> DataFrame:
    """State records to a running count per key. Malformed records fall in the
    null group; the country is ignored unless it is one of ``keys``."""
    src = _once(states, dedup, repeat_delay)
    return counts.count_by(counts.parse_state_records(src), *keys)


def fused_state_counts(feed: DataFrame, lookup: DataFrame, dedup: bool = True,
                       repeat_delay: str = records.DEFAULT_REPEAT_DELAY) -> DataFrame:
    """Feed records straight to a running count of included users per state."""
    locs = tweets.drop_null_locations(tweets.explode_locations(_once(feed, dedup, repeat_delay)))
    resolved = geocode.drop_unresolved(geocode.geocode(locs, "location", lookup))
    return counts.count_by(resolved, "state")


def lang_counts_stream(feed: DataFrame, repeat_delay: str = records.DEFAULT_REPEAT_DELAY) -> DataFrame:
    """Running count of posts per declared language (null is a group)."""
    env = payload.parse_envelope(decode_utf8("value"), "data struct<id:string,lang:string>")
    posts = (records.distinct_records(feed, repeat_delay)
             .select(env.alias("e"))
             .where(F.col("e.data.id").isNotNull())
             .select(F.col("e.data.lang").alias("lang")))
    return counts.count_by(posts, "lang")


DELIVERY_DDL = "data struct<id:string>, includes struct<users:array<struct<location:string>>>"


def deliveries_stream(feed: DataFrame) -> DataFrame:
    """``tweet_id, ts, partition, offset, locations, deliveries`` of every record that carries a post.

    Each record passes once, also when it is repeated long after; ``deliveries`` is 1.
    """
    env = payload.parse_envelope(decode_utf8("value"), DELIVERY_DDL)
    posts = (feed.select("partition", "offset", "ts", env.alias("e")).where(F.col("e.data.id").isNotNull())
             .select(F.col("e.data.id").alias("tweet_id"), "ts", "partition", "offset",
                     F.col("e.includes.users.location").alias("locations"), F.lit(1).cast("bigint").alias("deliveries")))
    return once.each_record_once(posts)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per post: its first delivery by broker time, partition and offset, and how many there were."""
    first = F.min(F.struct("ts", "partition", "offset", "locations")).alias("f")
    return rows.groupBy("tweet_id").agg(first, F.sum("deliveries").alias("deliveries")).select(
        "tweet_id", "f.*", "deliveries")
