"""A current-value table kept up to date from a stream, in hash buckets of its key.

A micro-batch reads and rewrites only the buckets that its keys fall in. Each
version of the table is a small manifest that names the folder of every bucket,
so untouched buckets keep their files. A version is written once: a replayed
micro-batch finds its own and leaves the table as it is. Older versions stay as
history, like a table format's time travel.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geopulse.streaming.runner import finish, with_trigger, write_batch_once


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one row for each value of ``key``.

    ``merge`` reduces rows, old and new together, to one row per key; it must
    give the same result in any order and number of steps, as a maximum or a
    sum does. ``buckets`` is fixed for the life of the table; choose it so that
    one bucket fits a task.
    """

    path: str
    key: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = 32

    def manifest(self, spark: SparkSession) -> dict[int, str]:
        """The folder of each bucket in the latest version; at most ``buckets`` rows."""
        try:
            versions = spark.read.parquet(f"{self.path}/versions")
        except AnalysisException:  # no version yet
            return {}
        latest = versions.agg(F.max("v")).first()[0]
        return {row["bucket"]: row["folder"] for row in versions.where(F.col("v") == F.lit(latest)).collect()}

    def read(self, spark: SparkSession, only: set[int] | None = None) -> DataFrame:
        """The current rows, or those of some buckets."""
        folders = [folder for bucket, folder in self.manifest(spark).items() if only is None or bucket in only]
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge micro-batch ``batch_id`` into the table, once."""
        spark = batch.sparkSession
        version = f"{self.path}/versions/v={batch_id:012d}"
        try:
            spark.read.text(f"{version}/attempt=*/_SUCCESS")
            return
        except AnalysisException:
            pass
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        new = batch.select(*self.schema.names)
        touched = {row[0] for row in new.select(bucket).distinct().collect()}
        folders = self.manifest(spark)
        if touched:
            data = f"{self.path}/data/{batch_id:012d}-{uuid.uuid4().hex}"
            (self.merge(self.read(spark, touched).unionByName(new)).select(*self.schema.names)
             .withColumn("_bucket", bucket).repartition("_bucket").write.partitionBy("_bucket").parquet(data))
            folders |= {number: f"{data}/_bucket={number}" for number in touched}
        rows = spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
        write_batch_once(rows, version)

    def follow(self, stream: DataFrame, checkpoint: str, interval: str | None = None,
               name: str | None = None) -> StreamingQuery:
        """Start a stream that merges every micro-batch into the table."""
        writer = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        if name:
            writer = writer.queryName(name)
        return with_trigger(writer, interval).start()

    def replay(self, stream: DataFrame, checkpoint: str) -> DataFrame:
        """Merge all that ``stream`` holds now and return the table."""
        finish(self.follow(stream, checkpoint))
        return self.read(stream.sparkSession)
