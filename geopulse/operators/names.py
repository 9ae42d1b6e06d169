"""Known names inside free text, found in one pass over each text.

All names go into one automaton (Aho-Corasick), which reads a text once however
many names there are. A name counts where no letter, digit or underscore touches
it; of names that overlap the earliest stays, and of those the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.session import ship_package

# Names that one automaton holds; more are looked for in several passes.
NAMES_AT_ONCE = 500_000


def automaton(names: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for name in names:
        found.add_word(name, len(name))
    found.make_automaton()
    return found


def whole_names(text: str, names: ahocorasick.Automaton) -> list[tuple[int, int]]:
    """Start and end of every whole occurrence, overlapping ones included."""
    def joins(at: int) -> bool:
        return 0 <= at < len(text) and (text[at].isalnum() or text[at] == "_")

    return [(end + 1 - size, end + 1) for end, size in names.iter(text)
            if not joins(end - size) and not joins(end + 1)]


def leftmost_longest(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    kept, free = [], 0
    for start, end in sorted(found, key=lambda span: (span[0], -span[1])):
        if start >= free:
            kept.append((start, end))
            free = end
    return kept


def find_names(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows (..., text, spans) with the whole occurrences of ``names`` added to ``spans``."""
    known = automaton(names)
    for batch in batches:
        texts, spans = batch.columns[-2:]
        found = [(before or []) + [{"start": a, "end": b} for a, b in whole_names(text, known)]
                 for text, before in zip(texts.to_pylist(), spans.to_pylist())]
        yield pa.record_batch([*batch.columns[:-1], pa.array(found, spans.type)], schema=batch.schema)


def choose_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(batch.num_columns - 1)
        kept = [[{"start": a, "end": b} for a, b in leftmost_longest([(s["start"], s["end"]) for s in own or []])]
                for own in spans.to_pylist()]
        yield pa.record_batch([*batch.columns[:-1], pa.array(kept, spans.type)], schema=batch.schema)


def mentions(texts: DataFrame, names: DataFrame, text_col: str = "text") -> DataFrame:
    """The columns of ``texts`` but ``text_col``, with ``start, name`` of every mention.

    ``names`` has one column of distinct, lower-cased, non-empty names. Texts
    are lower-cased; ``start`` counts their code points from 0.
    """
    ship_package(texts.sparkSession)
    keep = [c for c in texts.columns if c != text_col]
    found = texts.where(F.col(text_col).isNotNull()).select(
        *keep, F.lower(text_col).alias("_text"), F.lit(None).cast("array<struct<start:int,end:int>>").alias("_spans"))
    held: list[str] = []
    for (name,) in names.toLocalIterator():
        held.append(name)
        if len(held) == NAMES_AT_ONCE:
            found, held = found.mapInArrow(partial(find_names, names=held), found.schema), []
    if held:
        found = found.mapInArrow(partial(find_names, names=held), found.schema)
    span = F.col("_span")
    return (found.where(F.size("_spans") > 0).mapInArrow(choose_spans, found.schema)
            .select(*keep, "_text", F.explode("_spans").alias("_span"))
            .select(*keep, span["start"].alias("start"),
                    F.substring(F.col("_text"), span["start"] + 1, span["end"] - span["start"]).alias("name")))
