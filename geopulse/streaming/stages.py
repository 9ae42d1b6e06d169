"""Start the long-running stream stages.

Each stage reads a topic, writes a topic and keeps its own checkpoint, so the
stages restart independently. A live topic delivers each record once per
query, so these stages do not de-duplicate records. A topic is a :class:`KafkaTopic` or the path of
a topic folder. Run from the command line, for example::

    python -m geopulse.streaming.stages fused --servers broker:9092 \\
        --gazetteer /data/gazetteer.parquet --counts counts --checkpoint /shared/ckpt/fused
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geopulse.operators import geocode
from geopulse.session import new_work_dir
from geopulse.sources.tables import materialize
from geopulse.sources.topics import KafkaTopic, read_kafka, read_topic_dir
from geopulse.streaming import jobs, runner


def read_source(spark: SparkSession, topic) -> DataFrame:
    if isinstance(topic, KafkaTopic):
        return read_kafka(spark, topic)
    return read_topic_dir(spark, topic)


def start_clean(spark: SparkSession, feed, locations, checkpoint: str,
                interval: str | None = "10 seconds") -> StreamingQuery:
    """Feed envelopes to location strings."""
    return runner.write_append(jobs.clean_stream(read_source(spark, feed), dedup=False).select("value"),
                               locations, checkpoint, interval, name="clean")


def lookup(spark: SparkSession, gazetteer: DataFrame) -> DataFrame:
    """The geocoder cache reduced to one resolution per key, written once."""
    return materialize(spark, geocode.resolutions(gazetteer), new_work_dir(spark, "lookup"))


def start_geocode(spark: SparkSession, locations, gazetteer: DataFrame, states, checkpoint: str,
                  interval: str | None = "10 seconds") -> StreamingQuery:
    """Location strings to state records, through the geocoder cache."""
    stream = jobs.geocode_stream(read_source(spark, locations), lookup(spark, gazetteer), dedup=False)
    return runner.write_append(stream.select("value"), states, checkpoint, interval, name="geocode")


def start_aggregate(spark: SparkSession, states, counts, checkpoint: str,
                    interval: str | None = runner.COUNT_INTERVAL) -> StreamingQuery:
    """State records to the keyed changelog of running counts, once a minute."""
    return runner.write_changelog(jobs.aggregate_stream(read_source(spark, states), dedup=False), counts, checkpoint,
                                  interval=interval, name="aggregate")


def start_fused(spark: SparkSession, feed, gazetteer: DataFrame, counts, checkpoint: str,
                interval: str | None = runner.COUNT_INTERVAL) -> StreamingQuery:
    """Feed to the changelog of per-state counts in one query."""
    stream = jobs.fused_state_counts(read_source(spark, feed), lookup(spark, gazetteer), dedup=False)
    return runner.write_changelog(stream, counts, checkpoint, interval=interval, name="fused")


def _topic(args, name: str):
    return KafkaTopic(args.servers, name, starting_offsets=args.starting) if args.servers else name


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one stream stage until stopped.")
    parser.add_argument("stage", choices=["clean", "geocode", "aggregate", "fused"])
    parser.add_argument("--servers", help="Kafka bootstrap servers; topics are folders when absent")
    parser.add_argument("--starting", default="earliest", choices=["earliest", "latest"])
    parser.add_argument("--feed", default="twitter")
    parser.add_argument("--locations", default="locations")
    parser.add_argument("--states", default="states")
    parser.add_argument("--counts", default="counts")
    parser.add_argument("--gazetteer", help="Parquet table of cached geocoder answers")
    parser.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"geopulse-{args.stage}").getOrCreate()
    if args.stage == "clean":
        q = start_clean(spark, _topic(args, args.feed), _topic(args, args.locations), args.checkpoint)
    elif args.stage == "geocode":
        q = start_geocode(spark, _topic(args, args.locations), spark.read.parquet(args.gazetteer),
                          _topic(args, args.states), args.checkpoint)
    elif args.stage == "aggregate":
        q = start_aggregate(spark, _topic(args, args.states), _topic(args, args.counts), args.checkpoint)
    else:
        q = start_fused(spark, _topic(args, args.feed), spark.read.parquet(args.gazetteer),
                        _topic(args, args.counts), args.checkpoint)
    q.awaitTermination()


if __name__ == "__main__":
    main()
