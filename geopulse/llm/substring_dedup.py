"""Removal of long byte strings that occur more than once in a corpus.

Suffix arrays of shards find the repeats. What makes them work on a corpus of
any size is which text goes where:

* Every start of a string of ``length`` bytes has an anchor: the position, in
  that string, of the ``GRAM`` bytes with the smallest hash. Equal strings have
  equal anchors, so a start whose anchor occurs nowhere else needs no search.
  Consecutive starts with one anchor form a segment.
* Equal segments are repeats as a whole and are told by a count.
* Of the other segments with a shared anchor, those of one anchor go to one
  shard. A shard sorts its suffixes by Larsson-Sadakane refinement, doubling
  the sorted depth each round, and Kasai's method gives the common prefixes of
  neighbours.
* Segments of a very frequent anchor are dealt over several shards. Each hands
  on the sorted fingerprints of its distinct strings, and binary search finds
  those that other shards hold too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import (BASE, BASE_INVERSE, BYTE_VALUES, _powers, byte_slices, mix, read, text_bytes, written)
from geopulse.operators.joins import broadcast_if_bounded

GRAM = 64
# Text of a shard, and segments of one anchor that a shard takes at most.
SHARD_BYTES = 2 << 20
ANCHOR_SEGMENTS = 2048
# Byte positions whose values spread over 64 bits; letters of either case differ.
VALUES = mix(BYTE_VALUES + np.arange(256, dtype=np.uint64))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` bytes of ``data``."""
    n = len(data) - length + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _powers(BASE_INVERSE, len(data))[:n])


def segments_of(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor hash and content hash of each segment of one text."""
    grams = window_hashes(data, GRAM)
    # Smallest hash in each window of anchors, the first one of equals: by doubling.
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, want = 1, length - GRAM + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, len(anchor)])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * _powers(BASE, len(data)), out=sums[1:])
    content = mix((sums[first + count - 1 + length] - sums[first]) * _powers(BASE_INVERSE, len(data))[first])
    return first, count, grams[anchor[first]], mix(content + count.astype(np.uint64))


def find_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(row, text) to (row, first, starts, anchor, content)."""
    for batch in batches:
        for part in byte_slices(batch, 1, 4 << 20):
            data, offsets = text_bytes(part.column(1))
            keys, found = part.column(0).to_numpy(), []
            for key, a, b in zip(keys.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                if b - a >= length:
                    own = segments_of(data[a:b], length)
                    found.append((np.full(len(own[0]), key), *own))
            if found:
                rows, first, count, anchor, content = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(rows), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                                       pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                                      names=["row", "first", "starts", "anchor", "content"])


def cut_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(text, row, segments) to one row per segment with its bytes."""
    for batch in batches:
        for part in byte_slices(batch, 0, 4 << 20):
            out = []
            for text, row, segments in zip(*(c.to_pylist() for c in part.columns)):
                raw = text.encode()
                for s in segments:
                    end = s["first"] + s["starts"] - 1 + length
                    out.append((s["shard"], row, s["first"], s["starts"], s["known"], s["split"], raw[s["first"]:end]))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.binary()))],
                names=["shard", "row", "first", "starts", "known", "split", "bytes"])


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of each suffix among all of the text.

    Larsson-Sadakane: once suffixes are sorted to a depth h, those that still
    tie are sorted by the rank of the suffix h further on, which doubles h.
    """
    n = len(text)
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = text
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order[1:]] != key[order[:-1]]]
    rank = np.zeros(n + 1, np.int64)  # the last entry is the empty suffix
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    h = 8
    while True:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))  # places in groups of two or more
        if not len(tied):
            break
        own = order[tied]
        key = (rank[own] << 32) | rank[np.minimum(own + h, n)]
        by_key = np.argsort(key, kind="stable")
        own, key = own[by_key], key[by_key]
        order[tied] = own
        new[tied] = np.r_[True, key[1:] != key[:-1]]
        start = np.flatnonzero(new)
        rank[order[tied]] = start[np.searchsorted(start, tied, "right") - 1] + 1
        h *= 2
    return rank[:n]


def common_prefixes(text: np.ndarray, base: np.ndarray, count: np.ndarray, previous: np.ndarray, valid: np.ndarray,
                    length: int) -> np.ndarray:
    """Common prefix, up to ``length``, of each start and its neighbour ``previous`` in suffix order.

    Kasai's method in all segments at once: the next start shares at least one
    byte less with its neighbour, if this start's neighbour has a next start too.
    """
    padded = np.r_[text, np.zeros(length + 8, np.uint8)]
    out = np.zeros(len(text), np.int64)
    shared = np.zeros(len(base), np.int64)
    for step in range(int(count.max())):
        lanes = np.flatnonzero(count > step)
        here = base[lanes] + step
        other = previous[here]
        if step:
            before = previous[here - 1]
            shared[lanes] = np.where((before >= 0) & valid[np.minimum(before + 1, len(text) - 1)],
                                     np.maximum(shared[lanes] - 1, 0), 0)
        active = np.flatnonzero(other >= 0)
        shared[lanes[other < 0]] = 0
        while len(active):
            lane = lanes[active]
            at = shared[lane]
            same = (at < length) & (padded[here[active] + at] == padded[other[active] + at])
            active = active[same]
            shared[lanes[active]] += 1
        out[here] = shared[lanes]
    return out


def repeats_in_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of each shard, and fingerprints of strings that other shards may hold.

    Yields (row, low, high, print): bytes from low to high are repeats if
    ``print`` is null, and otherwise if another row has the same print.
    """
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, shard in groupby(rows, key=itemgetter(0)):
        _, row, first, count, known, split, parts = (list(c) for c in zip(*shard))
        row, first, count = np.array(row), np.array(first), np.array(count)
        text = np.frombuffer(b"".join(parts), np.uint8)
        base = np.cumsum([0, *map(len, parts)])[:-1]
        owner = np.repeat(np.arange(len(base)), count)
        starts = np.repeat(base - (np.cumsum(count) - count), count) + np.arange(len(owner))
        valid = np.zeros(len(text), bool)
        valid[starts] = True
        rank = suffix_ranks(text)
        order = starts[np.argsort(rank[starts], kind="stable")]
        previous = np.full(len(text), -1)
        previous[order[1:]] = order[:-1]
        equal = common_prefixes(text, base, count, previous, valid, length) >= length
        repeated = equal.copy()
        repeated[previous[equal]] = True
        repeated = repeated[starts] | np.array(known)[owner]
        yield from stretches(row[owner], first[owner] + starts - base[owner], repeated, length)
        # One start for each distinct string of the split anchors.
        single = np.flatnonzero(np.array(split)[owner] & ~equal[starts])
        if len(single):
            prints = window_hashes(text, length)[starts[single]]
            low = (first[owner] + starts - base[owner])[single].astype(np.int32)
            yield pa.record_batch([pa.array(row[owner][single]), pa.array(low), pa.array(low + np.int32(length)),
                                   pa.array(prints.view(np.int64))], names=["row", "low", "high", "print"])


def stretches(row: np.ndarray, start: np.ndarray, repeated: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """Runs of consecutive repeated starts, as byte ranges."""
    row, start = row[repeated], start[repeated]
    if len(row):
        new = np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)]
        head, tail = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(row)] - 1
        yield pa.record_batch([pa.array(row[head]), pa.array(start[head].astype(np.int32)),
                               pa.array((start[tail] + length).astype(np.int32)), pa.nulls(len(head), pa.int64())],
                              names=["row", "low", "high", "print"])


def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a range of fingerprints, the strings that occur in more than one shard."""
    held = list(batches)
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        prints = table["print"].to_numpy()
        ordered = np.sort(prints)
        copies = np.searchsorted(ordered, prints, "right") - np.searchsorted(ordered, prints, "left")
        yield from table.filter(pa.array(copies > 1)).select(["row", "low", "high"]).to_batches()


def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, repeats) to the spans to remove, merged, and the bytes that stay."""
    for batch in batches:
        for part in byte_slices(batch, 0, 4 << 20):
            spans, rest = [], []
            for text, found in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                raw, at, merged, kept = text.encode(), 0, [], []
                for low, high in sorted((r["low"], r["high"]) for r in found or ()):
                    if merged and low <= merged[-1]["high"]:
                        merged[-1]["high"] = max(merged[-1]["high"], high)
                    else:
                        merged.append({"low": low, "high": high})
                for span in merged:
                    kept.append(raw[at:span["low"]])
                    at = span["high"]
                spans.append(merged)
                rest.append(b"".join(kept) + raw[at:])
            kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
            yield pa.record_batch([pa.array(spans, kind), pa.array(rest, pa.binary()), *part.columns[2:]],
                                  names=["spans", "kept", *part.schema.names[2:]])


def add_details(texts: DataFrame, details: DataFrame, label: str) -> DataFrame:
    """``texts`` joined with ``details`` by row, where null for texts that have none.

    Texts without details stay where they are, as long as the keys of those
    with details are few enough to ship to every task.
    """
    details = written(details, label)
    keys = details.select("row")
    bounded = broadcast_if_bounded(keys)
    if bounded is keys:
        return texts.join(details, "row", "left")
    rest = texts.join(bounded, "row", "left_anti")
    return texts.join(bounded, "row", "left_semi").join(details, "row").unionByName(rest, allowMissingColumns=True)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``id, n_bytes, spans, kept``: each text without the bytes of repeated strings.

    A byte goes if a string of ``length`` UTF-8 bytes (64 at least) around it
    also starts anywhere else, in the same text too; strings may overlap and
    are judged on the input. ``spans`` are the removed byte ranges, ``kept``
    the bytes that stay, joined. A null text is empty. Rows that repeat, or
    lack an id, are texts like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(id_col, text).alias("row"), F.col(id_col).alias("id"))
    every = written(texts.select("row", "text").mapInArrow(
        partial(find_segments, length=length),
        "row bigint, first int, starts int, anchor bigint, content bigint"), "segments")
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    segments = written(every.join(shared, "anchor"), "shared-segments")
    contents = written(segments.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "first", "starts")).alias("one")), "contents")
    end = F.col("first") + F.col("starts") - 1 + length
    whole = (segments.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"])
             .select("row", F.col("first").alias("low"), end.alias("high")))
    kinds = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"),
                                           F.sum(F.col("one.starts") + length).alias("bytes")).filter("kinds > 1")
    total = kinds.agg(F.sum("bytes")).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    deal = F.floor(F.pmod(F.xxhash64("one"), F.ceil(F.col("kinds") / ANCHOR_SEGMENTS)))
    wanted = (contents.join(kinds, "anchor").select(
        "one.*", (F.col("copies") > 1).alias("known"), (F.col("kinds") > ANCHOR_SEGMENTS).alias("split"),
        F.pmod(F.xxhash64("anchor", deal), F.lit(shards)).cast("int").alias("shard"))
        .groupBy("row").agg(F.collect_list(F.struct("first", "starts", "known", "split", "shard")).alias("segments")))
    found = written(
        add_details(texts.drop("id"), wanted, "wanted-segments").filter("segments is not null")
        .dropDuplicates(["row"]).select("text", "row", "segments")
        .mapInArrow(partial(cut_segments, length=length), "shard int, row bigint, first int, starts int, known boolean, "
                                                          "split boolean, bytes binary")
        .repartition("shard").sortWithinPartitions("shard")
        .mapInArrow(partial(repeats_in_shards, length=length), "row bigint, low int, high int, print bigint"), "repeats")
    merged = (found.filter("print is not null").repartition("print")
              .mapInArrow(merge_shards, "row bigint, low int, high int"))
    repeats = (whole.unionByName(found.filter("print is null").drop("print")).unionByName(merged)
               .groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("repeats")))
    return (add_details(texts, repeats, "repeats-by-text")
            .select("text", "repeats", "id", F.octet_length("text").cast("long").alias("n_bytes"))
            .mapInArrow(keep_rest, f"spans array<struct<low:int,high:int>>, kept binary, id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint")
            .select("id", "n_bytes", "spans", "kept"))


def remove_repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document once strings of 200 bytes that occur elsewhere are gone."""
    return remove_repeats(read(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
