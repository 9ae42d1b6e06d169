"""The language of a text, from averaged embeddings of the pieces of its words.

Every two to four neighbouring bytes of a word, its edges included, are hashed to
an embedding. A text's embedding is the mean of them, and a linear softmax turns it
into a probability for each language. Stochastic gradient descent in numpy trains
both on a bounded sample of texts whose language is known. On texts held back from
it, the probabilities are calibrated, and a cut-off is set under which an answer is
marked as unsure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import byte_slices, labelled_sample, read, text_bytes

BITS = 16
DIM = 16
LENGTHS = (2, 3, 4)
# Word pieces that make one training example; longer texts make several.
EXAMPLE = 400
SLICE_BYTES = 2 << 20
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the buckets of all word pieces and the first one of every text."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    padded = pc.binary_join_element_wise(nothing, lower, nothing, space)
    data, offsets = text_bytes(padded)
    letter = _LETTER[data]
    # One space stays behind each word, and one before the first.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[offsets[:-1]] = True
    first = np.r_[0, np.cumsum(keep)][offsets]
    letter = letter[keep]
    data = np.where(letter, data[keep], np.uint8(32)).astype(np.uint64)
    code = data
    for length in LENGTHS:
        code = code[:-1] * np.uint64(257) + data[length - 1:]
        # A piece may end at an edge of its word but not go over it.
        whole = letter[:-1] | letter[1:] if length == 2 else np.logical_and.reduce(
            [letter[j:len(letter) - length + 1 + j] for j in range(1, length - 1)])
        at = np.flatnonzero(whole)
        buckets = (code[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
        yield buckets.astype(np.int32), np.searchsorted(at, first)


def summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows from each entry of ``first`` to the next."""
    out = np.zeros((len(first) - 1, values.shape[1]))
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some] = np.add.reduceat(values, first[some], dtype=np.float64)
    return out


def softmax(logits: np.ndarray) -> np.ndarray:
    power = np.exp(logits - logits.max(1, keepdims=True))
    return power / power.sum(1, keepdims=True)


class LanguageModel:
    """Bucket embeddings, a linear softmax over ``languages``, its temperature and cut-off."""

    def __init__(self, languages: list[str]) -> None:
        rng = np.random.default_rng(3)
        self.languages = languages
        self.embedding = rng.uniform(-1 / DIM, 1 / DIM, (1 << BITS, DIM)).astype(np.float32)
        self.output = np.zeros((DIM, len(languages)), np.float32)
        self.sharpness = 1.0
        self.cut = 0.0

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 4, rate: float = 1.0) -> LanguageModel:
        """Train on nine tenths of the texts and calibrate on the others."""
        rng = np.random.default_rng(4)
        back = rng.random(len(labels)) < 0.1
        buckets, owner = [], []
        for own, first in subwords(texts):
            at = np.arange(len(own)) - np.repeat(first[:-1], np.diff(first))
            buckets.append(own)
            # Pieces of all lengths from about the same place go together.
            owner.append(np.repeat(np.arange(len(labels)), np.diff(first)) * (1 << 32) + at * len(LENGTHS) // EXAMPLE)
        buckets, owner = np.concatenate(buckets), np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        buckets, owner = buckets[order], owner[order]
        first = np.r_[np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]), len(owner)] if len(owner) else np.zeros(1, int)
        text = owner[first[:-1]] >> 32
        examples = np.flatnonzero(~back[text])
        share = np.bincount(labels[text[examples]], minlength=len(self.languages)) / max(len(examples), 1)
        steps = epochs * -(-len(examples) // 128)
        for step in range(steps):
            at = step % -(-len(examples) // 128)
            if not at:
                rng.shuffle(examples)
            some = examples[at * 128:(at + 1) * 128]
            sizes = first[some + 1] - first[some]
            rows = np.repeat(first[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            self.step(buckets[rows], sizes, labels[text[some]], share, rate * (1 - step / steps))
        self.calibrate(texts.filter(pa.array(back)), labels[back])
        return self

    def step(self, buckets: np.ndarray, sizes: np.ndarray, labels: np.ndarray, share: np.ndarray, rate: float) -> None:
        """One descent on a few examples; rare languages weigh as much as common ones."""
        entries, place = np.unique(buckets, return_inverse=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        part = np.bincount(place * len(sizes) + owner, minlength=len(entries) * len(sizes))
        part = (part.reshape(-1, len(sizes)) / sizes).astype(np.float32)
        means = part.T @ self.embedding[entries]
        error = softmax(means @ self.output)
        error[np.arange(len(labels)), labels] -= 1
        error *= (1 / (len(self.languages) * share[labels]) / len(labels))[:, None]
        back = error @ self.output.T
        self.output -= (rate * 10 * means.T @ error).astype(np.float32)
        self.embedding[entries] -= (rate * 100 * part @ back.astype(np.float32))

    def logits(self, texts: pa.Array) -> np.ndarray:
        table = self.embedding @ self.output
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for buckets, first in subwords(texts):
            total += summed(table[buckets], first)
            count += np.diff(first)
        return total / np.maximum(count, 1)[:, None]

    def calibrate(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Fit the probabilities to held-back texts, and the cut-off over which 99 % of answers are right."""
        if not len(labels):
            return
        logits = self.logits(texts)
        steps = 2.0 ** np.arange(-4, 6.25, 0.25)
        loss = [-np.log(softmax(s * logits)[np.arange(len(labels)), labels] + 1e-12).mean() for s in steps]
        self.sharpness = float(steps[int(np.argmin(loss))])
        odds = softmax(self.sharpness * logits)
        order = np.argsort(-odds.max(1), kind="stable")
        wrong = np.cumsum(odds.argmax(1)[order] != labels[order])
        fine = np.flatnonzero(wrong <= 0.01 * np.arange(1, len(labels) + 1))
        self.cut = float(odds.max(1)[order[fine[-1]]]) if len(fine) else 1.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its probability."""
        odds = softmax(self.sharpness * self.logits(texts))
        return odds.argmax(1), odds.max(1)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 2000,
          most_bytes: int = 1 << 20) -> LanguageModel:
    """A model of the languages in ``lang_col``.

    It is fitted on at most ``most`` distinct texts of each language with at most
    ``most_bytes`` together, chosen by hash. Rows without text or language take no part.
    """
    texts, labels = labelled_sample(docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("label")),
                                    most, most_bytes)
    languages = sorted(set(labels))
    numbers = {language: i for i, language in enumerate(languages)}
    model = LanguageModel(languages)
    return model.fit(texts, np.array([numbers[label] for label in labels])) if len(languages) > 1 else model


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``, a struct of ``lang``, ``score`` from 0 to 1 and ``sure``, for every whole text.

    A null text and one without any letter get the language ``und``, score 0 and
    are not sure; so does every text if the model knows no language. An existing
    column ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB at any data size

    @F.pandas_udf("lang string, score double, sure boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for texts in batches:
            batch = pa.record_batch([pa.array(texts, pa.large_string())], names=["text"])
            lang, score = np.full(len(batch), -1), np.zeros(len(batch))
            at = 0
            for part in byte_slices(batch, 0, SLICE_BYTES):
                if shared.value.languages:
                    best, odds = shared.value.predict(part.column(0))
                    known = pc.match_substring_regex(part.column(0), r"\p{L}").fill_null(False).to_numpy(False)
                    lang[at:at + len(part)] = np.where(known, best, -1)
                    score[at:at + len(part)] = np.where(known, odds, 0)
                at += len(part)
            yield pd.DataFrame({"lang": names[lang], "score": score, "sure": (lang >= 0) & (score >= shared.value.cut)})

    return docs.withColumn(out, predict(F.col(text_col)))


def held_out() -> Column:
    """Documents that the model never learns from: a quarter, by the checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out ones."""
    docs = read(spark, base_dir, "documents")
    found = add_language(docs.select("doc_id", "text"), train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.sure")
