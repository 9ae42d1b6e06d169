"""Periodic runs of words: stretches in which a phrase repeats back to back.

Every run is built from a Lyndon root, a phrase smaller than all its own endings,
under one of the two orders of the words. The grouping phase of Baier's suffix
sorter finds the longest Lyndon phrase at every word: from the greatest phrase
down, each is appended to the phrase before it, and phrases that grew alike stay
one group. Equal phrases side by side are a root; comparing the words around them
at the distance of one root extends it to the whole run.

Words whose surroundings occur only once in a text cannot lie in a run, so only
the stretches between them are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import byte_slices, mix

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"


def lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group and the length of the longest Lyndon phrase at every position.

    ``ranks`` are 0, 1, ... without gaps. Two positions have the same group only
    if their phrases are equal.
    """
    n, groups = len(ranks), int(ranks.max()) + 1
    members = [part.tolist() for part in np.split(np.argsort(ranks, kind="stable"),
                                                  np.cumsum(np.bincount(ranks))[:-1])]
    group = ranks.tolist()
    before = list(range(-1, n))  # the open phrase before each open phrase, and before the end
    size = [1] * groups
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    above[-1] = -1
    top = groups - 1
    while top >= 0:
        span, grown = size[top], {}
        end = head = -1
        times = 0
        for i in members[top]:
            if group[i] != top:
                continue
            if i == end:
                times += 1
            else:
                if times:
                    before[end] = head
                    if head >= 0:
                        grown.setdefault((group[head], times), []).append(head)
                head, times = before[i], 1
            end = i + span
        if times:
            before[end] = head
            if head >= 0:
                grown.setdefault((group[head], times), []).append(head)
        # More repeats of a greater phrase make a greater one, so they go above the fewer.
        for old, times in sorted(grown, reverse=True) if len(grown) > 1 else grown:
            heads = grown[old, times]
            if len(heads) == len(members[old]):
                size[old] += times * span
                continue
            new, upper = len(size), above[old]
            size.append(size[old] + times * span)
            members.append(heads)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for i in heads:
                group[i] = new
        top = below[top]
    found = np.array(group)
    return found, np.array(size)[found]


def extended(words: np.ndarray, start: int, end: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``start:end`` that keeps its period."""
    step = period
    while end < len(words):
        behind = words[end:end + step]
        other = np.flatnonzero(behind != words[end - period:end - period + len(behind)])
        if len(other):
            end += int(other[0])
            break
        end, step = end + len(behind), 2 * step
    step = period
    while start > 0:
        step = min(step, start)
        other = np.flatnonzero(words[start - step:start] != words[start - step + period:start + period])
        if len(other):
            start -= step - 1 - int(other[-1])
            break
        start, step = start - step, 2 * step
    return start, end


def runs_of(words: np.ndarray, least: int, times: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``least`` words and ``times`` periods or more."""
    found = set()
    ranks = np.unique(words, return_inverse=True)[1]
    for order in (ranks, ranks.max() - ranks):
        group, size = lyndon_groups(order)
        at = np.arange(len(words))
        at = at[at + size < len(words)]
        at = at[group[at] == group[at + size[at]]] if len(at) else at
        heads = np.setdiff1d(at, at + size[at])  # the first of equal phrases side by side
        for i in heads.tolist():
            period = int(size[i])
            start, end = extended(words, i, i + 2 * period, period)
            if end - start >= max(least, times * period):
                found.add((start, end - start, period))
    return found


def repeated_stretches(words: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that hold all runs.

    Every group of ``width`` words inside a run occurs in it again, one period
    before or behind.
    """
    width = max(least * (times - 2) // times, 1)
    if len(words) < max(least, width):
        return
    grams = words.astype(np.uint64)
    for _ in range(1, width):
        grams = mix(grams[:-1]) + words[len(words) - len(grams) + 1:].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    again = np.zeros(len(grams) + 2, bool)
    again[order[1:][same] + 1] = True
    again[order[:-1][same] + 1] = True
    edges = np.flatnonzero(again[1:] != again[:-1])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start + width - 1 >= least:
            yield start, end + width - 1


def runs_in_words(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """The runs of a list of words, by start and period."""
    numbers: dict = {}
    codes = np.fromiter(map(numbers.setdefault, words, count()), np.int64, len(words))
    found = [(start + s, length, period) for start, end in repeated_stretches(codes, least, times)
             for s, length, period in runs_of(codes[start:end], least, times)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(batches: Iterator[pa.RecordBatch], text_at: int, least: int, times: int) -> Iterator[pa.RecordBatch]:
    """Each row with the number of its words, its runs and its text without the repeats."""
    for batch in batches:
        for part in byte_slices(batch, text_at, 8 << 20):
            sizes, runs, texts = [], [], []
            for text in part.column(text_at).to_pylist():
                words = (text or "").encode().split()
                found = runs_in_words(words, least, times)
                if found:
                    keep = np.ones(len(words), bool)
                    for start, length, period in found:
                        keep[start + period:start + length] = False
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    texts.append(b" ".join(compress(words, keep.tolist())).decode())
                else:
                    runs.append([])
                    texts.append(b" ".join(words).decode())
                sizes.append(len(words))
            columns = [c for i, c in enumerate(part.columns) if i != text_at]
            names = [name for i, name in enumerate(part.schema.names) if i != text_at]
            yield pa.record_batch([*columns, pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(RUN)),
                                   pa.array(texts, pa.string())], names=[*names, "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24,
                  times: int = 3) -> DataFrame:
    """``id_col, n_words, runs, collapsed`` of every row of ``docs``.

    Words are runs without white space, compared exactly. A run is a stretch of
    at least ``least`` words and ``times`` (3 or more) times its smallest period
    that no neighbouring word extends; ``runs`` lists start, length and period by
    start, then period. ``collapsed`` holds the words that are in no run behind
    its first period, joined by one space. A null or blank text has no words and
    no runs; repeated rows and null ids stay as they are.
    """
    if times < 3:
        raise ValueError("times must be at least 3")
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(partial(find_runs, text_at=1, least=least, times=times), f"`{id_col}` {kind}, {FOUND}")


def strongest(runs: Column) -> Column:
    """The run with the most repeats for its period; of equal ones the first, then the shortest period."""
    def better(a: Column, b: Column) -> Column:
        more, most = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(more != most, more > most).otherwise(
            F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]))

    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), lambda best, run: F.when(better(run, best), run).otherwise(best))


def run_digest(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and checksums of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("best")
    return periodic_runs(docs).withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "").cast("binary"), 256)
        .alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")
