"""Feed envelopes: parsing, included users, locations, control frames, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions import payload
from geopulse.functions.text import COVID19_PATTERN, decode_utf8, whole_hashtag_pattern
from geopulse.schemas import (ENVELOPE_DDL, FATAL_DISCONNECT_CODES, FULL_ENVELOPE_DDL,
                              LOCATIONS_ONLY_DDL)


def parse_envelopes(records: DataFrame) -> DataFrame:
    """One row per record with the envelope flattened.

    Bad payloads and control frames give nulls in every parsed column; a rule
    id that is not an integer becomes null inside ``rule_ids``.
    """
    env = payload.parse_envelope(decode_utf8("value"), ENVELOPE_DDL)
    return (records
            .select("partition", "offset", env.alias("e"))
            .select("partition", "offset",
                    F.col("e.data.id").alias("tweet_id"),
                    F.col("e.data.author_id").alias("author_id"),
                    F.col("e.data.text").alias("text"),
                    F.size("e.includes.users").alias("n_users"),
                    F.col("e.matching_rules.id").alias("rule_ids")))


def included_users(records: DataFrame) -> DataFrame:
    """One row per included user object of each post, location untouched.

    The unit of state counting is (post, included user): no de-duplication by
    post or by user.
    """
    env = payload.parse_envelope(decode_utf8("value"), ENVELOPE_DDL)
    return (records
            .select("partition", "offset", env.alias("e"))
            .select("partition", "offset", F.col("e.data").alias("d"),
                    F.posexplode("e.includes.users").alias("position", "u"))
            .select("partition", "offset", "position",
                    F.col("d.id").alias("tweet_id"),
                    F.col("u.id").alias("user_id"),
                    F.col("u.username").alias("username"),
                    F.col("u.location").alias("location"),
                    F.coalesce(F.col("u.id") == F.col("d.author_id"), F.lit(False)).alias("is_author")))


def mentions(records: DataFrame) -> DataFrame:
    """Distinct ``source, target``: an author, and another user included in a post of theirs."""
    env = payload.parse_envelope(decode_utf8("value"), ENVELOPE_DDL)
    return (records.select(env.alias("e"))
            .select(F.col("e.data.author_id").alias("source"), F.explode("e.includes.users.id").alias("target"))
            .where(F.col("source") != F.col("target")).distinct())


def explode_locations(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Profile location of every included user, with its position in the list.

    The payload is parsed with a location-only schema directly inside the
    generator, so the plan holds a single parse. Empty and missing user lists
    give no row.
    """
    env = payload.parse_envelope(decode_utf8("value"), LOCATIONS_ONLY_DDL)
    return records.select(*keep, "partition", "offset",
                          F.posexplode(env["includes"]["users"]["location"]).alias("position", "location"))


def drop_null_locations(df: DataFrame, column: str = "location") -> DataFrame:
    """Drop SQL NULL and the literal text ``null``; ``NULL``, empty and blank
    texts pass unchanged."""
    return df.where(F.col(column) != F.lit("null"))


def clean_locations(records: DataFrame) -> DataFrame:
    """Feed records to bare location strings for the geocoding stage."""
    return (drop_null_locations(explode_locations(records))
            .select("partition", "offset", "position", F.col("location").alias("value")))


def control_frames(records: DataFrame) -> DataFrame:
    """Records whose payload is a JSON object with a top-level ``disconnect``.

    ``fatal`` marks the codes after which the feed must not reconnect; a
    missing or non-integer code is not fatal.
    """
    v = payload.as_variant(decode_utf8("value"))
    code = payload.json_int(v, "$.disconnect.code")
    return (records
            .select("partition", "offset", v.alias("v"))
            .where(payload.has_top_level_key(F.col("v"), "disconnect"))
            .select("partition", "offset",
                    payload.json_int(F.col("v"), "$.disconnect.code").alias("code"),
                    F.try_variant_get("v", "$.disconnect.reason", "string").alias("reason"))
            .withColumn("fatal", F.coalesce(F.col("code").isin(*FATAL_DISCONNECT_CODES), F.lit(False))))


def split_control_frames(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(data, control): records that are not control frames, and those that are."""
    v = payload.as_variant(decode_utf8("value"))
    flagged = records.withColumn("_control", payload.has_top_level_key(v, "disconnect"))
    return (flagged.where(~F.col("_control")).drop("_control"),
            flagged.where(F.col("_control")).drop("_control"))


def select_tweet_fields(records: DataFrame) -> DataFrame:
    """The requested fields of each post: post lang, source and place id, the
    users' locations, and the country, type and geometry of the post's place."""
    env = payload.parse_envelope(decode_utf8("value"), FULL_ENVELOPE_DDL)
    place = F.get(F.filter("e.includes.places", lambda p: p["id"] == F.col("e.data.geo.place_id")), 0)
    return (records
            .select("partition", "offset", env.alias("e"))
            .where(F.col("e.data.id").isNotNull())
            .select("partition", "offset",
                    F.col("e.data.id").alias("tweet_id"),
                    F.col("e.data.lang").alias("lang"),
                    F.col("e.data.source").alias("source"),
                    F.col("e.data.geo.place_id").alias("place_id"),
                    F.col("e.includes.users.location").alias("user_locations"),
                    place["country"].alias("place_country"),
                    place["place_type"].alias("place_type"),
                    place["geo"].alias("place_geo")))


def covid19_matches(text_col: str = "text"):
    """True when the text carries the whole ``#COVID19`` hashtag, any case."""
    return F.coalesce(F.col(text_col).rlike(COVID19_PATTERN), F.lit(False))


def search_posts(posts: DataFrame, tag: str = "#covid19", max_posts: int = 10,
                 id_col: str = "id", text_col: str = "text") -> DataFrame:
    """The ``max_posts`` posts with the highest numeric ids carrying the whole
    hashtag ``tag`` in any case of A to Z. Planned as a top-k: each task keeps its
    best ``max_posts`` rows before they meet."""
    found = posts.where(F.coalesce(F.col(text_col).rlike(whole_hashtag_pattern(tag)), F.lit(False)))
    return found.orderBy(F.col(id_col).try_cast("bigint").desc_nulls_last(), F.col(id_col).desc()).limit(max_posts)
