"""Language-model scores from a weighted backoff automaton.

A state is a run of words seen in training. From state h, the arc of word w has
weight ``(c(hw) + k p(w | h')) / (c(h) + k)``, where h' is h without its first
word; a word without an arc takes the failure arc, of weight ``k / (c(h) + k)``,
to h' and goes on from there. The weights of a state sum to one. A text is
walked once from left to right, from the start state to the end token, and its
score is the sum of logarithms on that path.

The automaton of a large corpus fits no single machine, and no task needs all
of it. Texts are taken in blocks. Each block asks for the counts of its own
distinct n-grams, as sorted arrays that are cut by hash range. A range adds up
the blocks' counts and answers each block, which then builds exactly the states
and arcs that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import mix, read, shuffles_freed, text_bytes, word_hashes, written

START, END = np.uint64(0x53544152), np.uint64(0x454E44)
# Tokens walked in one go; a longer text is walked in several stretches at the same time.
STRETCH = 1024
# Text whose n-grams of one length are counted together; each takes about a hundred bytes meanwhile.
RANGE_BYTES = 8 << 20
# What a row counts for beside its text.
ROW_BYTES = 16
COUNTS = "block bigint, part int, size int, counts binary, types bigint, tokens bigint"


def planes(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, so that shared high bytes compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def grams_of(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the 1- to ``order``-grams that end at each token, and each text's first token.

    A text is the start mark, its words and the end token. An n-gram that would
    reach past the start mark is as long as the text allows.
    """
    hashes, first = word_hashes(texts)
    sizes = np.diff(first)
    begin = first[:-1] + 2 * np.arange(len(sizes))
    total = len(hashes) + 2 * len(sizes)
    tokens = np.full(total, START)
    inside = np.ones(total, bool)
    inside[begin] = False
    inside[begin + sizes + 1] = False
    tokens[inside] = hashes
    tokens[begin + sizes + 1] = END
    place = np.arange(total) - np.repeat(begin, sizes + 2)
    grams = [tokens]
    for n in range(1, order):
        longer = grams[-1].copy()
        at = np.flatnonzero(place >= n)
        longer[at] = mix(grams[-1][at - 1] * np.uint64(3) + mix(tokens[at] + np.uint64(n)))
        grams.append(longer)
    return grams, np.r_[begin, total]


def cut_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """(row, ..., text) with the row number of the first row of its block instead of its own.

    Blocks are consecutive rows of about ``block_bytes``, wherever batches end.
    """
    block, room = 0, -1
    for batch in batches:
        ends = text_bytes(batch.column(batch.num_columns - 1))[1] + ROW_BYTES * np.arange(len(batch) + 1)
        rows = batch.column(0).to_numpy()
        blocks = np.empty(len(batch), np.int64)
        at = 0
        while at < len(batch):
            upto = int(np.searchsorted(ends, ends[at] + room, "right")) - 1
            if upto <= at:  # the next row does not fit
                block, room = rows[at], block_bytes
                upto = max(int(np.searchsorted(ends, ends[at] + room, "right")) - 1, at + 1)
            blocks[at:upto] = block
            room -= int(ends[upto] - ends[at])
            at = upto
        yield pa.record_batch([pa.array(blocks), *batch.columns[1:]], names=["block", *batch.schema.names[1:]])


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Consecutive rows with the same first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        edges = np.r_[0, np.flatnonzero(blocks[1:] != blocks[:-1]) + 1, len(blocks)]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b > a:
                if held and held[0].column(0)[0].as_py() != blocks[a]:
                    yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield held[0].column(0)[0].as_py(), pa.Table.from_batches(held)


def ask_counts(batches: Iterator[pa.RecordBatch], order: int, parts: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """(row, learn, text) to each block's distinct n-grams with their own counts, by hash range."""
    for block, rows in blocks_of(cut_blocks(batches, block_bytes)):
        yield from ask_block(block, rows.column(1), rows.column(2), order, parts)


def ask_block(block: int, learn: pa.ChunkedArray, texts: pa.ChunkedArray, order: int,
              parts: int) -> Iterator[pa.RecordBatch]:
    grams, first = grams_of(texts, order)
    learn = np.repeat(learn.to_numpy(), np.diff(first))
    for n in range(order):
        keys, codes = np.unique(grams[n], return_inverse=True)
        grams[n] = None  # one length at a time bounds what a task holds
        counts = np.bincount(codes, learn, len(keys)).astype(np.uint32)
        del codes
        edges = np.r_[np.searchsorted(keys, range_starts(parts)), len(keys)]
        out = [(n * parts + part, block, planes(np.diff(keys[a:b], prepend=np.uint64(0))), planes(counts[a:b]))
               for part, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if b > a]
        del keys, counts
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], names=["part", "block", "keys", "counts"])


def range_starts(parts: int) -> np.ndarray:
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


def answer_counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Corpus counts for every block's n-grams of a hash range, in the order asked."""
    rows = ((part.as_py(), block.as_py(), keys.as_buffer(), counts.as_buffer())  # no copies
            for batch in batches for part, block, keys, counts in zip(*batch.columns))
    for part, asked in groupby(rows, key=itemgetter(0)):
        asked = list(asked)
        keys = [np.cumsum(from_planes(row[2], np.uint64), dtype=np.uint64) for row in asked]
        codes, distinct = pd.factorize(np.concatenate(keys))
        own = np.concatenate([from_planes(row[3], np.uint32) for row in asked])
        counts = np.bincount(codes, own, len(distinct)).astype(np.uint64)
        words = part < parts  # single tokens; the start mark is none
        known = counts[(distinct != START) & (counts > 0)] if words else counts[:0]
        answers = counts[codes]
        at = 0
        for i, (row, own_keys) in enumerate(zip(asked, keys)):
            answer = planes(answers[at:at + len(own_keys)])
            at += len(own_keys)
            yield pa.record_batch([pa.array([v], t) for v, t in (
                (row[1], pa.int64()), (part, pa.int32()), (len(own_keys), pa.int32()), (answer, pa.binary()),
                (len(known) if i == 0 else 0, pa.int64()), (int(known.sum()) if i == 0 else 0, pa.int64()))],
                names=["block", "part", "size", "counts", "types", "tokens"])


@dataclass
class Automaton:
    """States and arcs as arrays. State 0 has seen nothing and has an arc for every word.

    ``arcs`` are sorted numbers, state * words + word, each with the log10
    ``weight`` and the state it leads ``to``. Every state has one failure arc.
    """

    words: int
    start: int
    arcs: np.ndarray
    weight: np.ndarray
    to: np.ndarray
    fail_weight: np.ndarray
    fail_to: np.ndarray

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states that one more word leads to, and the log10 weights of the arcs on the way."""
        state, weight = state.copy(), np.zeros(len(state))
        left = np.arange(len(state))
        while len(left):
            wanted = state[left].astype(np.int64) * self.words + word[left]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            done, arc = left[found], arc[found]
            weight[done] += self.weight[arc]
            state[done] = self.to[arc]
            left = left[~found]
            weight[left] += self.fail_weight[state[left]]
            state[left] = self.fail_to[state[left]]
        return state, weight


def automaton(codes: list[np.ndarray], counts: list[np.ndarray], place: np.ndarray, base: np.ndarray,
              prior: float) -> Automaton:
    """The part of the corpus automaton that some texts can reach.

    ``codes[n]`` numbers the run of n + 1 tokens that ends at each token,
    ``counts[n]`` has the corpus count of each number, ``place`` is each
    token's position in its text and ``base`` the chance of each single token.
    """
    order, words = len(codes), len(counts[0])
    first_state = np.cumsum([1, *map(len, counts[:-1])])  # of the runs of each length; the longest are no states
    fail_to = np.zeros(first_state[-1], np.int32)
    fail_weight = np.zeros(first_state[-1])
    seen = counts[0] > 0
    arcs, weights = [np.arange(words)], [np.log10(base)]
    to = [(seen * (1 + np.arange(words)) if order > 1 else np.zeros(words)).astype(np.int32)]
    chance = base
    for n in range(1, order):
        states = slice(first_state[n - 1], first_state[n])
        fail_weight[states] = np.log10(prior / (counts[n - 1] + prior))
        ends = np.flatnonzero(place >= n).astype(np.int32)
        end = np.full(len(counts[n]), -1, np.int32)
        end[codes[n][ends]] = ends  # one place where each run ends
        del ends
        runs = np.flatnonzero((end >= 0) & (counts[n] > 0))
        end = end[runs]
        before, shorter = codes[n - 1][end - 1], codes[n - 1][end]
        longer = np.zeros(len(counts[n]))
        longer[runs] = (counts[n][runs] + prior * chance[shorter]) / (counts[n - 1][before] + prior)
        chance = longer
        arcs.append((first_state[n - 1] + before.astype(np.int64)) * words + codes[0][end])
        weights.append(np.log10(chance[runs]))
        if n < order - 1:
            to.append((first_state[n] + runs).astype(np.int32))
            fail_to[first_state[n] + runs] = first_state[n - 1] + shorter
        else:
            to.append((first_state[n - 1] + shorter).astype(np.int32))
        del end, runs, before, shorter, longer
    arcs = np.concatenate(arcs)
    by_arc = np.argsort(arcs).astype(np.int32)
    arcs = arcs[by_arc]
    weights = np.concatenate(weights)[by_arc]
    start = codes[0][0]  # every text begins with the start mark
    return Automaton(words, int(start + 1) if order > 1 and seen[start] else 0, arcs, weights,
                     np.concatenate(to)[by_arc], fail_weight, fail_to)


def walk(machine: Automaton, words: np.ndarray, first: np.ndarray, order: int, stretch: int = STRETCH) -> np.ndarray:
    """Log10 weight of each text's path; all texts take a step at a time.

    A state depends on the last ``order - 1`` words only. So a long text is
    walked in stretches, each from the state that the words before it lead to.
    """
    size = np.diff(first) - 1
    stretches = -(-size // stretch)
    text = np.repeat(np.arange(len(size)), stretches)
    done = stretch * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    left = np.minimum(size[text] - done, stretch)
    longest = np.argsort(-left, kind="stable")
    text, done, left = text[longest], done[longest], left[longest]
    at = first[text] + 1 + done
    state = np.where(done > 0, 0, machine.start)
    later = np.flatnonzero(done > 0)
    for back in range(order - 1, 0, -1):
        state[later], _ = machine.step(state[later], words[at[later] - back])
    score = np.zeros(len(text))
    for i in range(int(left[0])):
        going = int(np.searchsorted(-left, -i))
        state[:going], weight = machine.step(state[:going], words[at[:going] + i])
        score[:going] += weight
    return np.bincount(text, score, len(size))


def score_blocks(batches: Iterator[pa.RecordBatch], order: int, parts: int, prior: float, types: int,
                 tokens: int) -> Iterator[pa.RecordBatch]:
    """Scores of each block's texts; its rows are the answers by range, then the texts."""
    for block, rows in blocks_of(batches):
        yield score_block(block, rows, order, parts, prior, types, tokens)


def score_block(block: int, rows: pa.Table, order: int, parts: int, prior: float, types: int,
                tokens: int) -> pa.RecordBatch:
    part = rows.column("part").to_numpy()
    texts = rows.filter(pa.array(part < 0))
    grams, first = grams_of(texts.column("text"), order)
    codes, counts = [], []
    for n in range(order):
        answers = rows.column("counts").filter(pa.array((part >= n * parts) & (part < (n + 1) * parts)))
        # Ranges come in order, so their counts are in the order of the sorted hashes.
        found = np.concatenate([from_planes(a.as_buffer(), np.uint64) for a in answers])
        own, keys = pd.factorize(grams[n])  # numbers in order of appearance keep neighbours close in memory
        grams[n] = None
        if len(found) != len(keys):
            raise RuntimeError(f"the texts of block {block} changed between two reads; write them to a table first")
        codes.append(own.astype(np.int32))
        counts.append(np.empty(len(keys)))
        counts[n][np.argsort(keys)] = found
        del answers, found, own, keys
    del rows
    base = (counts[0] + 0.5) / (tokens + 0.5 * (types + 1))
    place = (np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))).astype(np.int32)
    machine = automaton(codes, counts, place, base, prior)
    del codes[1:], counts[1:]
    score = walk(machine, codes[0], first, order)
    del machine

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(place > 0, values[codes[0]], 0), first[:-1])

    return pa.record_batch([
        texts.column("id").combine_chunks(), texts.column("held_out").combine_chunks(),
        pa.array(np.diff(first) - 1), pa.array(total(counts[0] > 0).astype(np.int64)),
        pa.array(np.full(len(score), tokens, np.int64)), pa.array(total(np.log10(base))), pa.array(score)],
        names=[f.split()[0] for f in SCORES.split(", ")])


SCORES = ("id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
          "score double")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2,
                prior: float = 300.0, block_bytes: int = 8 << 20) -> DataFrame:
    """Log10 probability of every whole text under the model of all texts that are not ``held_out``.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``; ``base_score`` is that of single tokens. Tokens are words, A-Z as
    a-z, and an end token; a null text has the end token only. ``docs`` is read
    several times and must give the same partitions each time, as a table does;
    a change is noticed and raises. A task holds one block of about
    ``block_bytes`` of text, or one longer text; where memory allows, larger
    blocks ask for fewer counts in all.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + F.lit(ROW_BYTES))).first()[0] or 0
    parts = -(-size // RANGE_BYTES) or 1
    asked = rows.select("row", (~F.col("held_out")).cast("int").alias("learn"), "text").mapInArrow(
        partial(ask_counts, order=order, parts=parts, block_bytes=block_bytes),
        "part int, block bigint, keys binary, counts binary")
    with shuffles_freed(docs.sparkSession):
        answers = written(asked.repartitionById(order * parts, "part").sortWithinPartitions("part", "block")
                          .mapInArrow(partial(answer_counts, parts=parts), COUNTS), "ngram-counts")
    types, tokens = answers.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    texts = rows.mapInArrow(partial(cut_blocks, block_bytes=block_bytes),
                            "block bigint, id bigint, held_out boolean, text string")
    meet = (answers.select("block", "part", "counts").unionByName(
        texts.withColumn("part", F.lit(-1)), allowMissingColumns=True)
        .repartition(order * parts, "block").sortWithinPartitions("block", "part"))
    return meet.mapInArrow(partial(score_blocks, order=order, parts=parts, prior=prior, types=types, tokens=tokens),
                           SCORES)


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score with two words of context.

    A fifth of the documents, by the checksum of the id, is held out of the model.
    """
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(read(spark, base_dir, "documents"), checksum % 5 == 1, order=3).withColumnRenamed("id", "doc_id")
