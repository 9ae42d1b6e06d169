"""Tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None, starting: str = "earliest",
                 start_marker: str | None = None) -> DataFrame:
    """Streaming read of one table: new files in its folder become micro-batches.

    A table stored as a single file is picked out of the folder by name, since
    the file source needs a directory. ``starting="latest"`` skips the files
    present when the stage first starts: their names are recorded at
    ``start_marker`` (beside the stage's checkpoint) on the first start and
    anti-joined away on every start after.
    """
    table = read_table(spark, base_dir, name)
    schema = table.schema
    files = table.inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
        batch = spark.read.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    else:
        stream = reader.parquet(table_path(base_dir, name))
        batch = table
    if starting == "earliest":
        return stream
    if starting != "latest" or not start_marker:
        raise ValueError("starting must be 'earliest', or 'latest' with a start_marker")
    existing = files_at_start(spark, batch, start_marker)
    return (stream.withColumn("_file", F.col("_metadata.file_path"))
            .join(F.broadcast(existing), "_file", "left_anti").drop("_file"))


def files_at_start(spark: SparkSession, batch: DataFrame, marker: str) -> DataFrame:
    """The files a source held when a stage first started, kept at ``marker``."""
    try:
        return spark.read.parquet(marker)
    except AnalysisException:
        batch.select(F.col("_metadata.file_path").alias("_file")).distinct().write.parquet(marker)
        return spark.read.parquet(marker)


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once to ``folder`` (in the shared folder) and read it back.

    A stream-static join evaluates its static side in every micro-batch; a
    written table makes that a small scan, and it cuts the lineage too.
    """
    df.write.parquet(folder)
    return spark.read.parquet(folder)
