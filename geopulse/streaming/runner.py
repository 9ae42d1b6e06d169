"""Starting streams with a checkpoint, a trigger and a topic sink."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from geopulse.sources.topics import TOPIC_COLUMNS, KafkaTopic

# The count stage publishes once a minute.
COUNT_INTERVAL = "1 minute"


def write_batch_once(df: DataFrame, path: str) -> bool:
    """Write one micro-batch's rows under ``path`` unless an earlier attempt of
    the same batch committed there; returns whether it wrote.

    Each attempt writes to a fresh ``attempt=<id>`` sub-folder, so nothing is
    ever deleted. An attempt that failed leaves only Spark's ``_temporary``
    folder, which readers skip; a committed attempt leaves ``_SUCCESS``.
    """
    spark = df.sparkSession
    try:
        spark.read.text(f"{path}/attempt=*/_SUCCESS")
        return False
    except AnalysisException:
        df.write.parquet(f"{path}/attempt={uuid.uuid4().hex}")
        return True


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``interval=None`` processes what is available now and stops, which is how
    a bounded backlog is replayed; otherwise a processing-time trigger."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` run to end and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
    return query


def _kafka_records(df: DataFrame) -> DataFrame:
    cols = [F.col("value").cast("binary").alias("value")]
    if "key" in df.columns:
        cols.insert(0, F.col("key").cast("binary").alias("key"))
    return df.select(*cols)


def file_topic_records(df: DataFrame) -> DataFrame:
    """Rows as records of a topic folder: the topic columns first (publish time
    as ``ts``, payloads as bytes), then any other columns of ``df`` as they are,
    such as the source record and position a location came from."""
    topic_cols = [
        (F.col("partition").cast("int") if "partition" in df.columns else F.lit(0)).alias("partition"),
        (F.col("offset").cast("bigint") if "offset" in df.columns else F.lit(None).cast("bigint")).alias("offset"),
        F.current_timestamp().alias("ts"),
        (F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
    ]
    extras = [c for c in df.columns if c not in TOPIC_COLUMNS]
    return df.select(*topic_cols, *extras)


def write_append(df: DataFrame, sink, checkpoint: str, interval: str | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Append records with a text ``value`` (and optional ``key``) to a topic.

    ``sink`` is a :class:`KafkaTopic` or the path of a topic folder. The file
    sink commits each micro-batch once; the Kafka sink delivers at least once.
    """
    if isinstance(sink, KafkaTopic):
        writer = (_kafka_records(df).writeStream.format("kafka")
                  .options(**sink.writer_options()))
    else:
        writer = file_topic_records(df).writeStream.format("parquet").option("path", sink)
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, interval).start()


def write_changelog(counts: DataFrame, sink, checkpoint: str, key: str = "state",
                    interval: str | None = COUNT_INTERVAL, name: str | None = None) -> StreamingQuery:
    """Publish changed totals of a streaming count as a keyed changelog.

    Update mode emits, per trigger, only the keys whose totals changed, as
    absolute totals. To a Kafka topic the key is the state and the value the
    decimal count. To a topic folder each micro-batch is written to its own
    sub-folder named by batch id, overwritten on replay, so a re-run batch
    leaves the changelog as it was; the batch id is the record offset.
    """
    encoded = counts.select(F.col(key).cast("string").alias("key"),
                            F.col("count").cast("string").alias("value"))
    if isinstance(sink, KafkaTopic):
        writer = (_kafka_records(encoded).writeStream.format("kafka")
                  .options(**sink.writer_options()))
    else:
        def publish(batch: DataFrame, batch_id: int) -> None:
            records = batch.select(F.lit(0).alias("partition"),
                                   F.lit(batch_id).cast("bigint").alias("offset"),
                                   F.current_timestamp().alias("ts"),
                                   F.col("key").cast("binary").alias("key"),
                                   F.col("value").cast("binary").alias("value"))
            write_batch_once(records, f"{sink}/batch={batch_id:012d}")
        writer = encoded.writeStream.foreachBatch(publish)
    writer = writer.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, interval).start()


def read_changelog(spark, path: str) -> DataFrame:
    """All records of a changelog kept in a topic folder."""
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)
