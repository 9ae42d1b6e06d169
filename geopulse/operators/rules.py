"""Feed rules: the rule language, and the posts that meet each rule.

A rule is a list of terms separated by white space, all of which must hold:
``#tag`` (the text has that whole hashtag), ``lang:xx``, ``is:retweet`` and
``has:geo``; a leading ``-`` turns a term round. Rules become columns, so posts
are tested inside Spark, and each rule is found through one of its hashtags: no
post is paired with a rule whose hashtag it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.text import (HASHTAG_PATTERN, WHITESPACE_CLASS, ascii_lower, hashtags,
                                     whole_hashtag_patterns)
from geopulse.operators.joins import broadcast_if_bounded

OPERATORS = {"is:retweet": "retweet", "has:geo": "geo"}


def _term(token: Column) -> Column:
    """A term as ``kind, value, negated``; ``kind`` is null if it is none of the language's."""
    body = F.regexp_replace(token, "^-", "")
    lower = ascii_lower(body)
    kind = F.when(body.startswith("#"), "tag").when(lower.rlike("^lang:."), "lang")
    for text, name in OPERATORS.items():
        kind = kind.when(lower == text, name)
    value = F.when(body.startswith("#"), whole_hashtag_patterns(body)).otherwise(F.substring(lower, 6, 1 << 20))
    return F.struct(kind.alias("kind"), value.alias("value"), token.startswith("-").alias("negated"), body.alias("body"))


def parse_rules(rules: DataFrame, hashtags_only: bool = False) -> DataFrame:
    """Active rules as ``rule_id, tag, value, terms, entry, problem``.

    ``entry`` is the hashtag that a post must have for the rule to be tried at
    all, the longest one. ``problem`` says why a rule cannot be read and is null
    for the others. With ``hashtags_only`` all other terms are left out first.
    """
    tokens = F.filter(F.split("value", f"{WHITESPACE_CLASS}+"), lambda t: t != "")
    if hashtags_only:
        tokens = F.filter(tokens, lambda t: t.startswith("#"))
    parsed = (rules.where(F.col("active")).select("rule_id", "tag", "value", tokens.alias("tokens"))
              .withColumn("terms", F.transform("tokens", _term)))
    wanted = F.filter("terms", lambda t: (t["kind"] == "tag") & ~t["negated"])
    first = F.array_max(F.transform(wanted, lambda t: F.struct(F.length(t["body"]), t["body"].alias("body"))))["body"]
    # A post that has the term also has the hashtag its first part makes, if it makes one.
    entry = F.coalesce(F.nullif(F.lower(F.regexp_extract(first, HASHTAG_PATTERN, 0)), F.lit("")), F.lit("#"))
    unknown = F.filter(F.arrays_zip("tokens", "terms"), lambda t: t["terms"]["kind"].isNull())
    problem = (F.when(F.size(unknown) > 0, F.concat(F.lit("unknown term "), F.get(unknown, 0)["tokens"]))
               .when(F.size(wanted) == 0, "no hashtag to look for"))
    return parsed.select("rule_id", "tag", "value", "terms", entry.alias("entry"), problem.alias("problem"))


def matches(posts: DataFrame, parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, rule_id, tag`` and ``keep`` for every post and readable rule that it meets.

    ``posts`` has ``id, text, lang, place_id, lon, lat``. A post without text
    meets no rule; ``lang:xx`` fails where the language is unknown.
    """
    rules = broadcast_if_bounded(parsed.where(F.col("problem").isNull()).select("rule_id", "tag", "terms", "entry"))
    entries = F.array_union(hashtags("text"), F.array(F.lit("#")))
    tried = (posts.where(F.contains("text", F.lit("#")))
             .select("id", "text", "lang", F.coalesce("place_id", F.col("lon").cast("string"), F.col("lat").cast("string"))
                     .isNotNull().alias("geo"), *keep, F.explode(entries).alias("entry"))
             .join(rules, "entry"))

    def holds(term: Column) -> Column:
        found = (F.when(term["kind"] == "tag", F.regexp_like(F.col("text"), term["value"]))
                 .when(term["kind"] == "lang", F.coalesce(ascii_lower(F.col("lang")) == term["value"], F.lit(False)))
                 .when(term["kind"] == "retweet", F.col("text").startswith("RT @"))
                 .otherwise(F.col("geo")))
        return found != term["negated"]

    return tried.where(F.forall("terms", holds)).select("id", "rule_id", "tag", *keep)
