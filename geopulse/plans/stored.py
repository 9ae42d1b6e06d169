"""Reports over stored posts: current rows, search, rules, languages,
hashtags, text measures, clients, copies and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.time import utc_day
from geopulse.operators import counts, rules, search, stored, topk, tweets
from geopulse.session import new_work_dir
from geopulse.sources import files
from geopulse.sources.tables import read_table, stream_table
from geopulse.streaming.upsert import KeyedTable


def current_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per post id (the copy with the most retweets), computed for this read."""
    return stored.current_posts(read_table(spark, base_dir, "stored_tweets"))


def stored_tweets_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of every post id, as a table that a stream of stored posts keeps up to date."""
    work = new_work_dir(spark, "current-posts")
    posts = stored.flat_posts(stream_table(spark, base_dir, "stored_tweets"))
    table = KeyedTable(f"{work}/table", "id", posts.schema, stored.upsert_current)
    return table.replay(posts, f"{work}/checkpoint")


def search_tweets(spark: SparkSession, base_dir: str, tag: str = "#covid19", max_tweets: int = 10) -> DataFrame:
    """The posts with the highest numeric ids that carry the whole hashtag
    (``#COVID19`` by default)."""
    found = tweets.search_posts(current_posts(spark, base_dir), tag, max_tweets)
    return found.select("id", "author_id", "text", "lang", "source", "place_id")


def match_hashtag_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts matching the active hashtag rules, with the ids of the rules matched.

    Only the hashtags of a rule count here; a rule without any matches nothing.
    """
    parsed = rules.parse_rules(read_table(spark, base_dir, "feed_rules"), hashtags_only=True)
    found = rules.matches(current_posts(spark, base_dir), parsed)
    return found.groupBy("id").agg(F.sort_array(F.collect_set("rule_id")).alias("rule_ids"))


def feed_rule_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored post with each active feed rule whose whole text it meets.

    Rules that cannot be read match nothing; they are written, with the reason,
    to a table of their own.
    """
    parsed = rules.parse_rules(read_table(spark, base_dir, "feed_rules"))
    parsed.where(F.col("problem").isNotNull()).select("rule_id", "value", "problem").write.parquet(
        f"{new_work_dir(spark, 'feed-rules')}/unreadable")
    return rules.matches(current_posts(spark, base_dir), parsed)


def ranked_search(spark: SparkSession, base_dir: str, words: tuple[str, ...] = ("covid19", "vaccine", "lockdown"),
                  most: int = 10) -> DataFrame:
    """The posts that fit the words best, through an index of all stored posts."""
    index = f"{new_work_dir(spark, 'post-index')}/terms"
    search.write_index(current_posts(spark, base_dir), index)
    return search.ranked(spark, index, words, most)


def lang_report_files(spark: SparkSession, json_path: str, out_path: str) -> None:
    """Count posts per language in a JSON-lines store (schema inferred) and
    write one CSV file with a header to ``out_path``, failing if it exists."""
    posts = files.json_scan(spark, json_path)
    files.csv_sink(counts.count_by(posts, "lang"), out_path)


def line_count_file(spark: SparkSession, text_path: str) -> DataFrame:
    """Lines of a text file or folder, blank lines included."""
    return files.text_scan(spark, text_path).agg(F.count(F.lit(1)).alias("count"))


def lang_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per language written as one CSV file with a header.

    The stored posts are first written as JSON lines and read back with an
    inferred schema, as a store of raw posts would be; every stored row counts.
    Writing fails if the report path exists. The returned rows are read back
    from the CSV file.
    """
    work = new_work_dir(spark, "lang-report")
    files.write_json_lines(read_table(spark, base_dir, "stored_tweets"), f"{work}/posts")
    lang_report_files(spark, f"{work}/posts", f"{work}/report")
    return spark.read.schema("lang string, count bigint").option("header", "true").csv(f"{work}/report")


def infer_stored_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema Spark infers for stored posts kept as JSON lines, one row per
    field path with its type."""
    work = new_work_dir(spark, "infer-schema")
    files.write_json_lines(read_table(spark, base_dir, "stored_tweets"), f"{work}/posts")
    schema = files.json_scan(spark, f"{work}/posts").schema
    rows = []

    def walk(dtype, path):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                rows.append((f"{path}{f.name}", f.dataType.simpleString(), f.nullable))
                walk(f.dataType, f"{path}{f.name}.")
        elif isinstance(dtype, T.ArrayType):
            walk(dtype.elementType, f"{path[:-1]}[].")

    walk(schema, "")
    return spark.createDataFrame(rows, "field string, type string, nullable boolean")


def line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of a text file made of every non-null post text, as a smoke check.

    Each text is written followed by a line break and the file is read back
    as lines, so a text with line breaks gives several lines.
    """
    work = new_work_dir(spark, "line-count")
    texts = read_table(spark, base_dir, "stored_tweets").where(F.col("text").isNotNull()).select("text")
    files.write_text_lines(texts, f"{work}/texts")
    return line_count_file(spark, f"{work}/texts")


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per lower-cased hashtag."""
    tags = stored.post_hashtags(current_posts(spark, base_dir))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per UTC day and lower-cased hashtag, for trend lines beside the map."""
    posts = current_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    tags = stored.post_hashtags(posts.withColumn("day", utc_day("created_at")), keep=("day",))
    return tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per unordered pair of different hashtags used together."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    from geopulse.functions.text import hashtags
    tags = F.array_sort(hashtags("text"))
    n = F.size("tags")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
        lambda i: F.transform(F.slice("tags", i + 2, F.greatest(n - i - 1, F.lit(1))),
                              lambda b: F.struct(F.get("tags", i).alias("tag_a"), b.alias("tag_b")))))
    exploded = (posts.select(tags.alias("tags"))
                .where(F.size("tags") >= 2)
                .select(F.explode(pairs).alias("p"))
                .select("p.tag_a", "p.tag_b"))
    return exploded.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def text_length_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post length in code points per language: posts, min, max and mean."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    n = F.char_length("text")
    return (posts.groupBy("lang")
            .agg(F.count(F.lit(1)).alias("posts"), F.min(n).alias("min_chars"),
                 F.max(n).alias("max_chars"), F.avg(n).alias("avg_chars")))


def approx_text_length_quantiles(spark: SparkSession, base_dir: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length per language.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries across tasks; its rank error is at most 1/accuracy of the group.
    """
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], accuracy)
    return (posts.groupBy("lang").agg(q.alias("q"))
            .select("lang", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def source_client_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and distinct authors per posting client."""
    posts = current_posts(spark, base_dir)
    return posts.groupBy("source").agg(F.count(F.lit(1)).alias("posts"),
                                       F.countDistinct("author_id").alias("authors"))


def daily_lang_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per UTC day and language."""
    posts = current_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    return (posts.groupBy(utc_day("created_at").alias("day"), "lang")
            .agg(F.count(F.lit(1)).alias("posts")))


def grid_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geotagged posts per one-degree cell."""
    posts = stored.valid_coordinates(current_posts(spark, base_dir))
    return (posts.groupBy(F.floor("lon").cast("int").alias("cell_lon"),
                          F.floor("lat").cast("int").alias("cell_lat"))
            .agg(F.count(F.lit(1)).alias("posts")))


def retweet_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Texts shared by at least two posts once retweet prefixes, case and
    spacing are set aside."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    return (posts.groupBy(stored.retweet_base("text").alias("base"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.sum(F.col("text").startswith("RT @").cast("int")).cast("bigint").alias("retweets"))
            .where(F.col("posts") >= 2))


def stratified_lang_sample(spark: SparkSession, base_dir: str, per_lang: int = 100,
                           seed: int = 42) -> DataFrame:
    """Up to ``per_lang`` posts per language, drawn uniformly at random.

    Each post gets a seeded hash as its random key, and the ``per_lang``
    smallest keys per language win; the top-k runs per (language, salt
    bucket) first, so a dominant language is spread over many tasks.
    """
    posts = current_posts(spark, base_dir).select("id", "lang")
    keyed = posts.withColumn("_r", F.xxhash64("id", F.lit(seed)))
    picked = topk.top_k_per_group(keyed, ["lang"], [F.col("_r"), F.col("id")], per_lang,
                                  salt=F.pmod(F.col("_r"), F.lit(64)))
    return picked.select("id", "lang")
