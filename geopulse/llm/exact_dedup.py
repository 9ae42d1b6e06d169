"""Exact duplicates by Grace hash deduplication.

Records go through an open-addressing table that compares their complete
content. When a table would outgrow its memory, records are dealt to spill
files by digits of their digest, and each file is handled in turn by the next
digits, until every part fits. This runs twice: over each input partition, so
that many copies of one text leave it as one record, and over each bucket of
the shuffled survivors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import read

FANOUT = 16
GROUP = "digest binary, content string, keep_id bigint, copies bigint"


class ContentTable:
    """Open addressing with linear probing; a slot holds one distinct content."""

    def __init__(self) -> None:
        self.slots: list = [None] * 1024
        self.used = 0
        self.bytes = 0

    def add(self, digest: bytes, content: str | None, keep_id: int | None, copies: int) -> None:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (entry := self.slots[at]) is not None:
            if entry[0] == digest and entry[1] == content:
                if entry[2] is None or (keep_id is not None and keep_id > entry[2]):
                    entry[2] = keep_id
                entry[3] += copies
                return
            at = (at + 1) & mask
        self.slots[at] = [digest, content, keep_id, copies]
        self.used += 1
        self.bytes += 200 + 2 * len(content)
        if 2 * self.used > len(self.slots):
            old, self.slots, self.used = self.slots, [None] * (4 * len(self.slots)), 0
            held = self.bytes
            for entry in filter(None, old):
                self.add(*entry)
            self.bytes = held

    def __iter__(self) -> Iterator[list]:
        return filter(None, self.slots)


SPILL = pa.schema([("digest", pa.binary()), ("content", pa.large_string()), ("keep_id", pa.int64()),
                   ("copies", pa.int64())])


def deal(records: Iterable, level: int, folder: str) -> list[str]:
    """Write records to ``FANOUT`` files by the digest's ``level``-th digit."""
    paths = [os.path.join(folder, f"{level}-{i}") for i in range(FANOUT)]
    files = [pa.ipc.new_stream(p, SPILL) for p in paths]
    held: list[list] = [[] for _ in paths]
    sizes = [0] * FANOUT

    def flush(i: int) -> None:
        if held[i]:
            files[i].write_batch(pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held[i]), SPILL)],
                                                 schema=SPILL))
            held[i], sizes[i] = [], 0

    for record in records:
        i = record[0][level // 2] >> 4 * (level % 2) & 15
        held[i].append(record)
        sizes[i] += len(record[1])
        if sizes[i] > 1 << 20:
            flush(i)
    for i, file in enumerate(files):
        flush(i)
        file.close()
    return paths


def spilled(path: str) -> Iterator[tuple]:
    """The records of a spill file, which is removed once read."""
    with pa.ipc.open_stream(path) as stream:
        for batch in stream:
            yield from zip(*(c.to_pylist() for c in batch.columns))
    os.remove(path)


def distinct_contents(records: Iterator, memory: int, level: int = 0, folder: str = "") -> Iterator[list]:
    """One [digest, content, largest id, copies] for each distinct content."""
    table = ContentTable()
    for record in records:
        table.add(*record)
        if table.bytes > memory and level < 64 and table.used > 1:
            with tempfile.TemporaryDirectory(dir=folder or None) as own:
                def rest(table=table):
                    yield from table
                    yield from records
                paths = deal(rest(), level, own)
                del table, rest
                for path in paths:
                    yield from distinct_contents(spilled(path), memory, level + 1, own)
            return
    yield from table


def group_batches(batches: Iterator[pa.RecordBatch], memory: int) -> Iterator[pa.RecordBatch]:
    def records():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    names = ["digest", "content", "keep_id", "copies"]
    held, size = [], 0
    for entry in distinct_contents(records(), memory):
        held.append(entry)
        size += len(entry[1])
        if size > 1 << 22 or len(held) > 50_000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), TYPES)], names=names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), TYPES)], names=names)


TYPES = [pa.binary(), pa.string(), pa.int64(), pa.int64()]


def distinct_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   memory: int = 64 << 20) -> DataFrame:
    """One row for each distinct text: ``digest`` (SHA-256), ``content``, ``keep_id``, ``copies``.

    ``keep_id`` is the largest id among the copies (null only if all are null);
    a null text counts as empty. ``memory`` bounds a task's table in bytes.
    """
    content = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"), content.alias("content"),
                          F.col(id_col).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    step = partial(group_batches, memory=memory)
    return records.mapInArrow(step, GROUP).repartition("digest").mapInArrow(step, GROUP)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                memory: int = 64 << 20) -> DataFrame:
    """Rows of ``docs`` with ``_dedup_digest``, ``_dedup_keep`` and ``_dedup_copies``.

    Rows join their group by the digest; two different texts under one digest
    would have been told apart by the table, and would show as a repeated row.
    """
    groups = distinct_texts(docs, id_col, text_col, memory).select(
        F.col("digest").alias("_dedup_digest"), F.col("keep_id").alias("_dedup_keep"),
        F.col("copies").alias("_dedup_copies"))
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.withColumn("_dedup_digest", F.unhex(F.sha2(content, 256))).join(groups, "_dedup_digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                memory: int = 64 << 20) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the largest id.

    A null text counts as empty. Of rows that share text and id one stays.
    """
    groups = distinct_texts(docs, id_col, text_col, memory).select(
        F.col("digest").alias("_dedup_digest"), F.col("keep_id").alias("_dedup_keep"))
    content = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    # With the id in the key, the copies of one text do not meet in one task.
    keyed = docs.withColumns({"_dedup_digest": F.unhex(F.sha2(content, 256)), "_dedup_id": F.col(id_col).cast("long")})
    kept = keyed.join(groups.withColumnRenamed("_dedup_digest", "_dedup_same"), (F.col("_dedup_digest") == F.col("_dedup_same"))
                      & F.col("_dedup_id").eqNullSafe(F.col("_dedup_keep")))
    return kept.dropDuplicates(["_dedup_digest", "_dedup_id"]).select(*docs.columns)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and its text's SHA-256."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select(
        "doc_id", F.col("_dedup_keep").alias("keep_id"), F.col("_dedup_copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("_dedup_keep")).alias("kept"),
        F.lower(F.hex("_dedup_digest")).alias("text_sha256"))
