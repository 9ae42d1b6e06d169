"""Streams over the feed: raw archive, language counts and hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.payload import parse_envelope
from geopulse.functions.text import decode_utf8, iso_utc_timestamp
from geopulse.operators import records
from geopulse.plans.state_counts import final_totals
from geopulse.session import new_work_dir
from geopulse.sources.tables import stream_table
from geopulse.streaming import jobs, runner

# Archive files close after this many lines or at every trigger, whichever
# comes first; a production archive triggers every ten minutes.
ARCHIVE_MAX_RECORDS = 10_000
ARCHIVE_INTERVAL = "600 seconds"


def archive_stream(feed: DataFrame, path: str, checkpoint: str, interval: str | None = ARCHIVE_INTERVAL,
                   max_records: int = ARCHIVE_MAX_RECORDS):
    """Write raw payloads, unparsed, one per line, as uncompressed text.

    Files never roll by size: a file closes after ``max_records`` lines or at
    the end of a trigger. The file sink's commit log keeps replays from
    duplicating lines.
    """
    lines = (records.distinct_records(feed)
             .where(F.col("value").isNotNull())
             .select(decode_utf8("value").alias("value")))
    writer = (lines.writeStream.format("text")
              .option("path", path)
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records)
              .option("compression", "none"))
    return runner.with_trigger(writer, interval).start()


def raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the stored feed and return the archived lines read back."""
    work = new_work_dir(spark, "archive")
    runner.finish(archive_stream(stream_table(spark, base_dir, "feed_log"), f"{work}/archive",
                                 f"{work}/checkpoint", interval=None))
    return spark.read.text(f"{work}/archive")


def lang_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of posts per declared language; final totals."""
    work = new_work_dir(spark, "lang-stream")
    counted = jobs.lang_counts_stream(stream_table(spark, base_dir, "feed_log"))
    runner.finish(runner.write_changelog(counted, f"{work}/counts", f"{work}/checkpoint",
                                         key="lang", interval=None))
    return final_totals(spark, f"{work}/counts").withColumnRenamed("state", "lang")


def hourly_volume_stream(feed: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Posts per hour of creation time (broker time when missing).

    The watermark trails the newest event time by ``lateness``: an hour is
    emitted once, when the watermark passes its end, and posts arriving after
    that are dropped.
    """
    env = parse_envelope(decode_utf8("value"), "data struct<id:string,created_at:string>")
    posts = (feed.select("partition", "offset", env.alias("e"), "ts")
             .where(F.col("e.data.id").isNotNull())
             .select("partition", "offset",
                     F.coalesce(iso_utc_timestamp(F.col("e.data.created_at")), F.col("ts")).alias("event_time")))
    # One watermark serves both steps: repeats of a record carry the same
    # event time, so de-duplicating on (record, event time) lets the
    # watermark expire that state too.
    return (posts.withWatermark("event_time", lateness)
            .dropDuplicates(["partition", "offset", "event_time"])
            .groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("posts"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts"))


def hourly_feed_volume(spark: SparkSession, base_dir: str, lateness: str = "2 hours") -> DataFrame:
    """Closed hourly windows of post counts, written in append mode.

    Each replayed micro-batch moves the watermark; a window is written once
    the watermark passes its end, and windows still open when the replay ends
    are not emitted.
    """
    work = new_work_dir(spark, "hourly")
    stream = hourly_volume_stream(stream_table(spark, base_dir, "feed_log"), lateness)
    q = (stream.writeStream.format("parquet").option("path", f"{work}/hours")
         .option("checkpointLocation", f"{work}/checkpoint").outputMode("append")
         .trigger(availableNow=True).start())
    runner.finish(q)
    return spark.read.parquet(f"{work}/hours")
