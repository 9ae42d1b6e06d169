"""Nearest known spellings of unknown texts, by edit distance.

Two texts at most ``k`` edits apart share a piece: cut one of them into ``k + 1``
pieces, and at least one is untouched and sits in the other at most ``k``
characters away. Known texts are indexed by their pieces, unknown ones look up
the parts of theirs that could be one, and only such pairs are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pieces(length: Column, k: int) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of the pieces of a text."""
    cuts = [F.floor(length * i / (k + 1)).cast("int") for i in range(k + 2)]
    return [(cuts[i], cuts[i + 1] - cuts[i]) for i in range(k + 1)]


def known_pieces(known: DataFrame, key: str, k: int) -> DataFrame:
    """One row per known text and piece: ``known_key, size, number, piece``."""
    size = F.char_length(key)
    parts = F.array(*[F.struct(F.lit(i).alias("number"), F.substring(F.col(key), start + 1, width).alias("piece"))
                      for i, (start, width) in enumerate(_pieces(size, k))])
    return (known.where(size > k).select(F.col(key).alias("known_key"), size.alias("size"), F.explode(parts).alias("p"))
            .select("known_key", "size", "p.*"))


def wanted_pieces(unknown: DataFrame, key: str, k: int) -> DataFrame:
    """All pieces that a known text within ``k`` edits could share: ``key, size, number, piece``."""
    size = F.char_length(key)
    sizes = unknown.select(F.col(key).alias("key"), F.explode(F.sequence(F.greatest(size - k, F.lit(k + 1)), size + k)).alias("size"))
    found = []
    for i, (start, width) in enumerate(_pieces(F.col("size"), k)):
        for move in range(-k, k + 1):
            at = start + move
            fits = (at >= 0) & (at + width <= F.char_length("key"))
            found.append(F.when(fits, F.struct(F.lit(i).alias("number"), F.substring(F.col("key"), at + 1, width).alias("piece"))))
    return sizes.select("key", "size", F.explode(F.array_distinct(F.array_compact(F.array(*found)))).alias("p")).select("key", "size", "p.*")


def nearest_spellings(unknown: DataFrame, known: DataFrame, key: str = "key", most: int = 2) -> DataFrame:
    """``key, known_key, distance``: for each unknown text all nearest known ones.

    The distance is at most ``most`` edits of single characters and less than
    half the unknown text's length, so very short texts find nothing. Both
    columns ``key`` hold distinct texts.
    """
    size = F.char_length(key)
    pairs = None
    for k in range(1, most + 1):  # short texts allow fewer edits, which need fewer pieces
        allowed = F.least(F.floor((size - 1) / 2), F.lit(most)) == k
        near = (wanted_pieces(unknown.where(allowed), key, k)
                .join(known_pieces(known, key, k), ["size", "number", "piece"])
                .withColumn("distance", F.levenshtein("key", "known_key", k)).where(F.col("distance").between(1, k))
                .select("key", "known_key", "distance").distinct())
        pairs = near if pairs is None else pairs.unionByName(near)
    best = F.min("distance").over(Window.partitionBy("key"))
    return pairs.withColumn("best", best).where(F.col("distance") == F.col("best")).drop("best")
