"""Similarity join of documents on their word n-grams, by bitmap signatures.

Two documents link when their sets of word n-grams overlap enough. A set is
cut into parts by hash, more of them than two linked sets of its size can
differ in, so linked sets share a part that is equal in both. Sets with an
equal part meet in tiles of fitting size. There, hashed bitmaps are compared
first, whose bit counts bound the overlap from above; they take a fortieth of
the text's room. Only sets with a partner that passes send their texts to a
second, smaller set of tiles, where they are intersected exactly. Pairs that
are already connected are skipped, so a large group of near copies costs about
one comparison per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import byte_slices, mix, read, word_hashes, written
from geopulse.llm.graph import components
from geopulse.operators.joins import broadcast_if_bounded

# A tile holds at most about so many sets of each of its two blocks, and so many
# n-grams: of sets that come as bitmaps, and of sets that come as texts.
TILE_SETS = 8192
BITMAP_SHINGLES = 1 << 26
TEXT_SHINGLES = 1 << 22
# Times that a set's n-grams may be dealt anew into parts.
TURNS = 12


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashed ``words``-grams, sorted; a shorter text is one n-gram."""
    hashes, first = word_hashes(texts)
    grams = hashes.copy()
    for j in range(1, words):
        grams[:-j] = mix(grams[:-j] + np.uint64(j)) + hashes[j:]
    grams = mix(grams)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            own = np.sort(grams[a:b - words + 1])
            yield own[np.r_[True, own[1:] != own[:-1]]]
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = mix(whole + hashes[i:i + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


@cache
def levels(percent: int) -> tuple[list[int], list[int]]:
    """Lower size of each size band, and the number of parts for pairs whose larger set is in it."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 3 // 2 + 1)
    differ = [2 * (high - 1) * (100 - percent) // (100 + percent) for high in lows[1:]]
    return lows, [part_count(d, low * percent // 100) if d else 0 for d, low in zip(differ, lows)]


def part_count(differ: int, least: int) -> int:
    """Parts for sets of ``least`` n-grams or more of which up to ``differ`` can differ.

    There are some to spare, so that few sets leave more than those empty.
    """
    count = differ + 3
    while count - differ - 3 < 1.3 * count * math.exp(-least / count) and count < 2 * differ + 3:
        count += 1 + count // 50
    return count


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys that a set shares with every set it links to.

    Parts outnumber the possible differences by more than ``spare``, so linked
    sets have more equal parts than that. Only if both leave more than ``spare``
    parts empty can all of these be empty ones; such sets deal their n-grams
    again by another hash. Empty parts themselves, which unrelated sets have in
    common, count only after many such turns.
    """
    if not len(grams):
        return np.zeros(0, np.int64)
    lows, parts = levels(percent)
    band = int(np.searchsorted(lows, len(grams), "right")) - 1
    keys = []
    for level in (band, band + 1):
        count = parts[level]
        if not count or (level > band and len(grams) * 100 // percent < lows[level]):
            continue
        spare = count - 2 * (lows[level + 1] - 1) * (100 - percent) // (100 + percent) - 1
        dealt = grams
        for turn in range(TURNS):
            part = ((dealt >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            heads = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            used, sums = part[heads], np.add.reduceat(mix(dealt), heads)
            scarce = count - len(heads) > spare
            if scarce and turn == TURNS - 1:
                empty = np.setdiff1d(np.arange(count, dtype=np.uint64), used)
                used, sums = np.r_[used, empty], np.r_[sums, np.zeros(len(empty), np.uint64)]
            keys.append(mix(mix(sums + np.uint64(turn)) + used * np.uint64(64) + np.uint64(level)))
            if not scarce:
                break
            dealt = np.sort(mix(dealt + np.uint64(turn + 1)))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def fingerprint(grams: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int(mix(np.add.reduce(mix(grams ^ np.uint64(0x5555)), keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def bitmap(grams: np.ndarray) -> bytes:
    """Whether an odd number of n-grams falls on each bit, with one or two bits an n-gram.

    Bits in which two bitmaps differ stand for n-grams that only one set has.
    """
    bits = 1 << max(len(grams) - 1, 63).bit_length()
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1 == 1).tobytes()


def summarize(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_shingles, fingerprint of the set, bitmap)."""
    for batch in batches:
        for part in byte_slices(batch, 1, 8 << 20):
            found = [(len(g), fingerprint(g), bitmap(g)) for g in shingle_sets(part.column(1), words)]
            sizes, prints, bitmaps = zip(*found)
            yield pa.record_batch([part.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()),
                                   pa.array(bitmaps, pa.binary())], names=["id", "n_shingles", "print", "bitmap"])


def deal_parts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(text) to (part key, fingerprint of the set), once for each distinct set of a batch."""
    for batch in batches:
        seen: set[int] = set()
        for part in byte_slices(batch, 0, 8 << 20):
            keys, prints = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for grams in shingle_sets(part.column(0), words):
                own = fingerprint(grams)
                if own not in seen:
                    seen.add(own)
                    keys.append(part_keys(grams, percent))
                    prints.append(np.full(len(keys[-1]), own))
            yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(np.concatenate(prints))],
                                  names=["key", "print"])


def meet_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted (key, set), each set with the first one of its key, once for each batch."""
    last_key = last_first = None
    for batch in batches:
        if not len(batch):
            continue
        keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        firsts = prints[heads]
        if keys[0] == last_key:
            firsts[0] = last_first
        last_key, last_first = keys[-1], firsts[-1]
        least = np.repeat(firsts, np.diff(np.r_[heads, len(keys)]))
        pairs = np.unique(np.stack([prints, least], 1)[prints != least], axis=0)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def stacked(bitmaps: list[bytes], width: int) -> np.ndarray:
    """Bitmaps of ``width`` or twice as many bytes, in that order, as rows of ``width`` bytes."""
    narrow = np.frombuffer(b"".join(b for b in bitmaps if len(b) == width), np.uint64).reshape(-1, width // 8)
    wide = np.frombuffer(b"".join(b for b in bitmaps if len(b) > width), np.uint64).reshape(-1, 2, width // 8)
    return np.concatenate([narrow, wide[:, 0] ^ wide[:, 1]])


def links_of_tile(ids: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], sets: list[np.ndarray] | None,
                  blocks: np.ndarray, guests: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect the sets of a tile as all its links would.

    Without ``sets``, a pair links when its bitmaps allow it. ``blocks`` tells
    the tile's two blocks apart; pairs within a block belong to another tile
    when both blocks are present, as do pairs of two guests.
    """
    order = np.lexsort((ids, sizes))
    ids, sizes, blocks, guests = ids[order], sizes[order], blocks[order], guests[order]
    bitmaps = [bitmaps[i] for i in order]
    sets = sets and [sets[i] for i in order]
    widths = np.array([len(b) for b in bitmaps])
    group = np.arange(len(ids))
    across = blocks.min() != blocks.max()
    width = start = 0
    for i in np.flatnonzero(~guests).tolist():  # a guest is larger than all others
        if widths[i] != width:  # partners' bitmaps are as wide as this one or twice as wide
            width, start = int(widths[i]), i
            rows = stacked(bitmaps[i:int(np.searchsorted(widths, 2 * width, "right"))], width)
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        near = np.flatnonzero(group[i + 1:end] != group[i]) + i + 1
        if across:
            near = near[blocks[near] != blocks[i]]
        if not len(near):
            continue
        both = sizes[i] + sizes[near]
        most = (both - np.bitwise_count(rows[near - start] ^ rows[i - start]).sum(1, dtype=np.int64)) // 2
        for j in near[100 * most >= percent * (both - most)].tolist():
            if group[i] == group[j]:
                continue
            if sets:
                at = np.searchsorted(sets[j], sets[i])
                common = int((sets[j][np.minimum(at, sizes[j] - 1)] == sets[i]).sum())
                if 100 * common < percent * int(sizes[i] + sizes[j] - common):
                    continue
            group[group == group[j]] = group[i]
            yield int(ids[i]), int(ids[j])


def link_tiles(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each tile, from rows (set, text or bitmap, n_shingles, block, guest, tile...) sorted by tile."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for _, tile in groupby(rows, key=itemgetter(slice(5, None))):
        ids, held, sizes, blocks, guests = list(zip(*tile))[:5]
        sets = None
        if isinstance(held[0], str):
            sets = list(shingle_sets(pa.array(held, pa.large_string()), words))
            held, sizes = [bitmap(grams) for grams in sets], [len(grams) for grams in sets]
        found = list(links_of_tile(np.array(ids), np.array(sizes), held, sets, np.array(blocks), np.array(guests),
                                   percent))
        if found:
            a, b = zip(*found)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def placed(family: DataFrame, percent: int, shingles: int) -> DataFrame:
    """The sets of ``family(component, print, n_shingles, ...)`` with their tiles and blocks.

    A family too large for one tile is cut into bands of size, so wide that a
    set's partners are in its own band or the next. Tile t compares the sets of
    band t with each other and with band t + 1, its guests. A tile that is
    still too large is compared block by block.
    """
    sums = [F.sum("n_shingles").alias("grams"), F.count("print").alias("members")]
    blocks = F.ceil(F.greatest(F.col("grams") / shingles, F.col("members") / TILE_SETS)).cast("int")
    large = family.groupBy("component").agg(*sums).select("component", (blocks > 1).alias("large"))
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100.1 / percent)).cast("int")
    member = (family.join(large, "component").withColumn("band", F.when(F.col("large"), band).otherwise(0))
              .withColumn("tile", F.explode(F.when(F.col("large"), F.array("band", F.col("band") - 1))
                                            .otherwise(F.array("band")))))
    tiles = (member.groupBy("component", "tile").agg(*sums, F.min("band").alias("lowest"))
             .filter("lowest = tile").select("component", "tile", blocks.alias("blocks")))
    return (member.join(tiles, ["component", "tile"])
            .withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
            .withColumn("guest", F.col("band") > F.col("tile")).drop("large", "band"))


def compared(sets: DataFrame, held: str, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between placed sets, by the texts or bitmaps in column ``held``."""
    tile = ["component", "tile", "low", "high"]
    return (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("print", held, "n_shingles", "block", "guest", "component", "tile",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .repartition(*tile).sortWithinPartitions(*tile)
            .mapInArrow(partial(link_tiles, words=words, percent=percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` of every row: its class under all links.

    Documents link when the intersection of their sets of ``words``-grams is at
    least ``percent`` hundredths (70 or more) of the union. Words are runs
    without white space, A-Z as a-z. A text of fewer words is one n-gram; a
    null or blank text has none and links with nothing. ``component_id`` is the
    smallest id that links lead to. Rows that share an id count as linked; a
    row without an id has no class of its own and takes that of equal sets.
    """
    if percent < 70:
        raise ValueError("percent must be at least 70")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = written(texts.mapInArrow(partial(summarize, words=words),
                                    "id bigint, n_shingles bigint, print bigint, bitmap binary"), "shingle-sets")
    # Equal sets are one from here on.
    sets = rows.filter("n_shingles > 0").groupBy("print").agg(F.min("id").alias("set_id"),
                                                              F.first("n_shingles").alias("n_shingles"),
                                                              F.first("bitmap").alias("bitmap"))
    meet = (texts.select("text").mapInArrow(partial(deal_parts, words=words, percent=percent),
                                            "key bigint, print bigint")
            .repartition("key").sortWithinPartitions("key", "print").mapInArrow(meet_first, "a bigint, b bigint"))
    family = components(meet).withColumnRenamed("node", "print").join(sets, "print")
    likely = compared(placed(written(family, "families"), percent, BITMAP_SHINGLES), "bitmap", words, percent)
    family = components(likely).withColumnRenamed("node", "print").join(sets.drop("bitmap"), "print")
    chosen = written(placed(written(family, "families"), percent, TEXT_SHINGLES), "tile-sets")
    links = compared(texts.join(broadcast_if_bounded(chosen, 200_000), F.col("id") == F.col("set_id")), "text",
                     words, percent)
    joined = components(links).withColumnRenamed("node", "print").join(sets, "print")
    classes = joined.join(joined.groupBy("component").agg(F.min("set_id").alias("component_id")), "component")
    labelled = sets.join(classes.select("print", "component_id"), "print", "left").select(
        "print", F.coalesce("component_id", "set_id").alias("component_id"))
    return (rows.join(labelled, "print", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word n-grams."""
    return (near_duplicates(read(spark, base_dir, "documents"), words=3, percent=90)
            .withColumnRenamed("id", "doc_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; rows without an id stay."""
    classes = near_duplicates(docs, id_col, text_col, words, percent)
    extra = classes.filter("id <> component_id").select(F.col("id").alias("_near_id")).distinct()
    return docs.join(extra, docs[id_col] == extra["_near_id"], "left_anti")
