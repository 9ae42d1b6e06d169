"""Ranked text search over posts, through an index of their words.

The index holds one row per word and post, in files that each cover a range of
words in order, so a search reads little more than the rows of its own words. Scores weigh
rare words and short posts more (BM25).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = "[\\p{L}\\p{N}]+"
# How fast repeats of a word in a post lose weight, and how much a post's length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Words in one file of the index, which one task sorts. Above this many files (or shuffle partitions,
# if more), files grow instead: to deal out to more, Spark gathers all words of a task in memory.
FILE_WORDS, MOST_FILES = 500_000, 200


def word_counts(split: DataFrame) -> DataFrame:
    """``id, length, word, times``: the distinct words of each row of ``split(id, words)`` and how often each occurs.

    Equal words stand together once a post's words are sorted, so each row is
    counted by itself and a task holds the words of one post at a time.
    """
    starts = F.transform("words", lambda word, i: F.when(~word.eqNullSafe(F.get("words", i - 1)), i))
    runs = F.transform("starts", lambda start, k: F.struct(
        F.get("words", start).alias("word"),
        (F.coalesce(F.get("starts", k + 1), F.size("words")) - start).cast("bigint").alias("times")))
    return (split.select("id", F.sort_array("words").alias("words"))
            .select("id", F.size("words").alias("length"), "words", F.array_compact(starts).alias("starts"))
            .select("id", "length", F.inline(runs)))


def write_index(posts: DataFrame, path: str) -> None:
    """Write the words of ``posts(id, text)`` to ``path`` and the number of posts and words beside it.

    Words are runs of letters and digits, lower-cased. Posts without text are
    not in the index; those without words count in the number of posts.
    Each id stands for one post.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), 0), lambda w: F.lower(w))
    split = posts.where(F.col("text").isNotNull()).select("id", words.alias("words"))
    split.agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words")) \
        .write.parquet(f"{path}/totals")
    spark = posts.sparkSession
    files = min(spark.read.parquet(f"{path}/totals").first()["words"] // FILE_WORDS + 1,
                max(MOST_FILES, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    word_counts(split).repartitionByRange(files, "word", "id").sortWithinPartitions("word").write.parquet(f"{path}/words")


def ranked(spark: SparkSession, path: str, words: tuple[str, ...], most: int = 10) -> DataFrame:
    """``rank, id, score`` of the ``most`` posts that fit ``words`` best.

    Equal scores, rounded to six decimals, go to the higher id as a number.
    """
    words = tuple(dict.fromkeys(word.lower() for word in words))
    totals = spark.read.parquet(f"{path}/totals").first()
    hits = spark.read.parquet(f"{path}/words").where(F.col("word").isin(*words))
    found = {row["word"]: row["count"] for row in hits.groupBy("word").count().collect()}  # one row per search word
    mean = totals["words"] / max(totals["posts"], 1)
    per_post = hits.groupBy("id", "length").agg(*[
        F.max(F.when(F.col("word") == word, F.col("times")).otherwise(0)).alias(f"times_{i}") for i, word in enumerate(words)])
    score = F.lit(0.0)
    for i, word in enumerate(words):  # in a fixed order, so that sums agree between runs
        n = found.get(word, 0)
        rarity = F.ln(F.lit(1 + (totals["posts"] - n + 0.5) / (n + 0.5)))
        room = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0))
        times = F.col(f"times_{i}")
        score = score + rarity * (SATURATION + 1) * times / (times + room)
    order = [F.col("score").desc(), F.col("id").try_cast("bigint").desc_nulls_last(), F.col("id").desc()]
    best = per_post.select("id", F.round(score, 6).alias("score")).orderBy(*order).limit(most)
    # The numbering window sees only the ``most`` rows.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "score")
