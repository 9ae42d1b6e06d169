"""Packing token sequences with a fixed number of open windows.

Each partition streams its documents past a bounded set of open windows. A
document longer than a window fills whole windows with its head; its tail, and
every shorter document, goes to the open window that it fills best. When none
has room, the fullest window is emitted and a new one opened. The windows that
are still open at a partition's end are packed again with those of other
partitions.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import byte_slices, hash_spans, read, text_bytes, words_of, written

PIECE = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
         "sequence_id bigint, offset bigint, open boolean")
FIELDS = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
          ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())]
# Sequence ids hold the task's number above this many bits, and a counter below.
COUNTER_BITS = 32
# Text whose words are encoded together.
SLICE_BYTES = 8 << 20
# Words remembered from one slice to the next.
MEMO = 150_000


# Byte-level vocabularies write these bytes as the characters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


class WordTokenizer:
    """Encodes many texts at once, each distinct word of them a single time.

    For byte-level BPE files that lower-case the text, split it at white space
    and drop that, and take runs of letters as units. Words are told apart by
    a 64-bit hash. Texts with the start of a special token go to the tokenizer
    whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.unit = self.tokenizer.model.tokenize
        self.known: dict[str, list[int]] = {}

    def _letters(self, word: str) -> list[int]:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [token.id for token in self.unit(word)]

    def _words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        if len(self.known) > MEMO:
            self.known = {}
        known = self.known
        out: list = []
        other = []
        for word in words:
            # A full stop or comma after a letter is a token of its own.
            stem, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            if stem.isalpha() and max(stem) < "\u0130":
                ids = known.get(stem)
                if ids is None:
                    ids = known[stem] = self._letters(stem)
                out.append(ids + self.marks[mark] if mark else ids)
            else:
                other.append(len(out))
                out.append(None)
        if other:
            encoded = self.tokenizer.encode([words[i] for i in other], is_pretokenized=True, add_special_tokens=False)
            for i in other:
                out[i] = []
            for token, word in zip(encoded.ids, encoded.word_ids):
                out[other[word]].append(token)
        return out

    @cached_property
    def marks(self) -> dict[str, list[int]]:
        return {m: self.tokenizer.encode(m, add_special_tokens=False).ids for m in ".,"}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; a null text has none."""
        data, offsets = text_bytes(texts)
        starts, ends, first = words_of(data, offsets)
        codes, distinct = pd.factorize(hash_spans(data, starts, ends))
        example = np.zeros(len(distinct), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        raw = data.tobytes()
        ids = self._words([raw[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist())])
        flat = np.fromiter(chain.from_iterable(ids), "<u4")
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = np.cumsum(counts) - counts
        special = pc.match_substring(texts.fill_null(""), "<|").to_numpy(zero_copy_only=False)
        for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if special[row]:
                yield np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4")
                continue
            own = codes[a:b]
            sizes = counts[own]
            upto = np.cumsum(sizes)
            yield flat[np.repeat(begin[own] - upto + sizes, sizes) + np.arange(upto[-1] if b > a else 0)]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


class OpenWindows:
    """A bounded set of windows, each a list of pieces, that are filled best-fit."""

    def __init__(self, size: int, most: int, emit: Callable[[list], None]) -> None:
        self.size, self.most, self.emit = size, most, emit
        self.free: list[tuple[int, int]] = []  # (room left, window), by room
        self.windows: dict[int, list] = {}
        self.made = 0

    def place(self, piece: tuple, length: int) -> None:
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            room, window = self.free.pop(at)
        else:
            if len(self.free) == self.most:
                self.emit(self.windows.pop(self.free.pop(0)[1]))
            room, window = self.size, self.made
            self.made += 1
            self.windows[window] = []
        self.windows[window].append(piece)
        if room == length:
            self.emit(self.windows.pop(window))
        else:
            insort(self.free, (room - length, window))


class PieceWriter:
    """Collects emitted windows into record batches with sequence ids and offsets."""

    def __init__(self, first: int) -> None:
        self.sequence = first
        self.rows: list[tuple] = []
        self.bytes = 0

    def emit(self, window: list, still_open: bool = False) -> None:
        offset = 0
        for doc_id, start, length, total, ids in window:
            self.rows.append((doc_id, start, length, total, ids, self.sequence, offset, still_open))
            offset += length
            self.bytes += len(ids) + 100
        self.sequence += 1

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        if self.rows and self.bytes >= least:
            columns = [pa.array(c, t) for c, (_, t) in zip(zip(*self.rows), FIELDS)]
            self.rows, self.bytes = [], 0
            yield pa.record_batch(columns, names=[n for n, _ in FIELDS])


def pack_partition(batches: Iterator[pa.RecordBatch], size: int, windows: int, tokenizer: str | None,
                   end_id: int, leave_open: bool) -> Iterator[pa.RecordBatch]:
    """Pack (doc_id, text) rows, or pieces when ``tokenizer`` is None."""
    task = TaskContext.get().partitionId()
    writer = PieceWriter((task * 2 + (not leave_open)) << COUNTER_BITS)
    held = OpenWindows(size, windows, writer.emit)
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        if tokenizer is None:
            for piece in zip(*(c.to_pylist() for c in batch.columns)):
                held.place(piece, piece[2])
                yield from writer.batches(1 << 23)
            continue
        for part in byte_slices(batch, 1, SLICE_BYTES):
            encoded = word_tokenizer(tokenizer).encode(part.column(1))
            for doc_id, tokens in zip(part.column(0).to_pylist(), encoded):
                ids = tokens.tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    length = min(size, total - start)
                    held.place((doc_id, start, length, total, ids[4 * start:4 * (start + length)]), length)
                yield from writer.batches(1 << 23)
    for window in held.windows.values():
        writer.emit(window, leave_open)
    yield from writer.batches(0)


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
               size: int = 4096, windows: int = 64, merge: int = 32) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``size`` tokens.

    A document is its tokens by the tokenizer file (:class:`WordTokenizer`) and
    then ``end_id``; a null or empty text is that id alone, so every row, also
    a repeated one or one without id, is in the result. ``ids`` holds a piece's
    token ids as little-endian 32-bit integers, ``offset`` its place in
    ``sequence_id``. Each task keeps ``windows`` sequences open; the open ones
    of about ``merge`` tasks are packed together at the end.
    """
    pack = partial(pack_partition, size=size, windows=windows, end_id=end_id)
    first = written(docs.select(F.col(id_col).cast("long"), text_col)
                    .mapInArrow(partial(pack, tokenizer=tokenizer, leave_open=True), PIECE), "packed")
    rest = first.filter("open")
    tasks = rest.select((F.shiftright("sequence_id", COUNTER_BITS + 1)).alias("t")).distinct().count()
    pieces = ["doc_id", "start", "length", "doc_tokens", "ids"]
    # Longest first within a task, which best-fit packs tightest.
    merged = (rest.repartition(max(1, -(-tasks // merge)), F.shiftright("sequence_id", COUNTER_BITS + 1))
              .sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids").select(*pieces)
              .mapInArrow(partial(pack, tokenizer=None, leave_open=False), PIECE))
    return first.filter("not open").unionByName(merged).drop("open")


def pack_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names; its path must be readable on every executor.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(read(spark, base_dir, "documents"), path, end_id=2).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
