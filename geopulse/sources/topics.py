"""Record topics with two interchangeable backends.

A topic record has the columns ``partition int, offset bigint, ts timestamp,
key binary, value binary`` whichever backend holds it:

* Kafka, through Spark's Kafka source and sink (needs the connector package
  on the cluster's class path).
* A folder of Parquet files written by Spark's file sink. Its commit log makes
  every micro-batch land exactly once, so readers need no de-duplication.
  Records written here carry the micro-batch id as ``offset`` and partition 0,
  which keeps "latest record per key" well defined.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.schemas import TOPIC_RECORD

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and the consumer settings of one reading stage."""

    servers: str
    topic: str
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = None
    extra: dict = field(default_factory=dict)

    def reader_options(self) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        opts.update(self.extra)
        return opts

    def writer_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.topic}


def read_kafka(spark: SparkSession, topic: KafkaTopic, stream: bool = True) -> DataFrame:
    """Kafka records with the topic columns (broker timestamp as ``ts``)."""
    reader = spark.readStream if stream else spark.read
    opts = topic.reader_options()
    if not stream:
        opts.pop("maxOffsetsPerTrigger", None)
    df = reader.format("kafka").options(**opts).load()
    return df.select("partition", "offset", F.col("timestamp").alias("ts"), "key", "value")


def read_topic_dir(spark: SparkSession, path: str, stream: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic kept as a folder of Parquet files."""
    if not stream:
        return spark.read.schema(TOPIC_RECORD).parquet(path)
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def as_topic_records(df: DataFrame, value: str = "value", key: str | None = None,
                     batch_id: int | None = None) -> DataFrame:
    """Shape rows with a text ``value`` (and optional ``key``) as topic records."""
    offset = F.lit(batch_id).cast("bigint") if batch_id is not None else F.lit(None).cast("bigint")
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(
        F.lit(0).alias("partition"),
        offset.alias("offset"),
        F.current_timestamp().alias("ts"),
        key_col.alias("key"),
        F.col(value).cast("binary").alias("value"),
    )
