"""Helpers the corpus operators share: reading, written intermediates and word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators.topk import top_k_per_group
from geopulse.session import new_work_dir, ship_package

# Words are runs of anything but the space and the control characters 9 to 13.
WORD = "[^\\x20\\x09-\\x0D]+"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One table of the folder; also makes the package importable in Python tasks."""
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a table written once to the shared folder.

    Cuts the lineage: later steps, retried tasks included, read the same rows
    instead of computing them again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside delete their shuffle files at once, not at some later garbage collection.

    For large results that are written and read again from their table.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def labelled_sample(rows: DataFrame, most: int, most_bytes: int) -> tuple[pa.Array, list]:
    """Distinct texts of ``rows(text, label)`` and their labels, for training on the driver.

    Each label gives at most ``most`` texts of at most ``most_bytes`` together,
    those with the smallest hash; a text that does not fit in what is left is
    passed over. Rows without text or label take no part.
    """
    keyed = rows.filter("text is not null and label is not null").withColumn("key", F.xxhash64("text", "label"))
    sizes = keyed.select("label", "key", F.octet_length("text").alias("size")).distinct()
    room, chosen = {}, []
    for row in sorted(top_k_per_group(sizes, ["label"], [F.col("key"), F.col("size")], most).collect(),
                      key=lambda row: row["key"]):
        if row["size"] <= room.setdefault(row["label"], most_bytes):
            room[row["label"]] -= row["size"]
            chosen.append((row["key"],))
    keys = F.broadcast(rows.sparkSession.createDataFrame(chosen, "key long"))
    found = keyed.join(keys, "key").groupBy("key").agg(F.first("text").alias("text"), F.first("label").alias("label"))
    found = sorted(found.collect(), key=lambda row: row["key"])
    return pa.array([row["text"] for row in found], pa.large_string()), [row["label"] for row in found]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose ``column`` holds about ``most`` bytes; a row is never cut."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < len(batch):
        upto = max(int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1, at + 1)
        yield batch.slice(at, upto - at)
        at = upto


def _tables() -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]  # A-Z hash as a-z
    space = np.zeros(256, bool)
    space[[32, 9, 10, 11, 12, 13]] = True
    return values, space


BYTE_VALUES, IS_SPACE = _tables()
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 20), base, np.uint64)
        known[0] = 1
        _POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the first word of each row.

    Rows are the byte ranges between ``offsets``; no word crosses one. The
    last array has one entry more than there are rows.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    # A row boundary inside a run of letters ends one word and starts the next.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z as a-z, and the first word of each row."""
    data, offsets = text_bytes(texts)
    starts, ends, first = words_of(data, offsets)
    return hash_spans(data, starts, ends), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, from running sums over all bytes."""
    out = np.zeros(len(starts), np.uint64)
    step = 1 << 19
    at = 0
    while at < len(starts):  # in stretches, so that the sums stay small
        upto = max(int(np.searchsorted(starts, starts[at] + step)), at + 1)
        low, high = int(starts[at]), int(ends[upto - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * _powers(BASE, high - low), out=sums[1:])
        s, e = starts[at:upto] - low, ends[at:upto] - low
        out[at:upto] = mix((sums[e] - sums[s]) * _powers(BASE_INVERSE, high - low + 1)[s])
        at = upto
    return out
