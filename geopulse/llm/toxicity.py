"""Toxicity by a convolutional text classifier.

A word's embedding is the sum of two hashed entries, one for the word and one
for its first letters, so that unseen endings of a known stem still count.
Filters of several widths slide over the words; each filter's largest response
in a text feeds a logistic output. The network is trained with numpy on a
bounded sample of labelled texts; scoring covers whole texts, long ones in
stretches that keep the running maxima.

Thresholds are calibrated by language. A text's language is guessed from its
own bytes, never read from a column, and the output is scaled so that one
cut-off fits every language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import byte_slices, hash_spans, labelled_sample, mix, read, text_bytes, words_of

BUCKETS = 1 << 15
DIM = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEM = 5
# Text scored at a time; its words take about fifteen times as much memory.
SLICE_BYTES = 4 << 20
# Letters common in one language and rare in the others.
MARKS = {"de": "äöüß", "es": "ñíó", "fr": "èêç"}


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows (word, stem) of every word, and the first word of each text.

    Marks around a word are left out; A-Z counts as a-z.
    """
    data, offsets = text_bytes(texts)
    data = np.where(_MARK[data], np.uint8(32), data)
    starts, ends, first = words_of(data, offsets)
    word = hash_spans(data, starts, ends)
    stem = hash_spans(data, starts, np.minimum(ends, starts + STEM))
    half = np.uint64(BUCKETS - 1)
    return np.stack([word & half, (mix(stem) & half) + np.uint64(BUCKETS)], 1).astype(np.int64), first


_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in ".,;:!?|\"()[]<>*_#=-"]] = True


def language_group(texts: pa.Array) -> np.ndarray:
    """0, or the number of the language whose own letters prevail in the text."""
    import pyarrow.compute as pc

    texts = texts.fill_null("")
    counts = [np.sum([pc.count_substring(texts, c).to_numpy(zero_copy_only=False) for c in letters], 0)
              for letters in MARKS.values()]
    counts = np.stack(counts, 1)
    return np.where(counts.max(1) > 0, counts.argmax(1) + 1, 0)


class TextCnn:
    """Hashed embeddings, filters of several widths, max pooling, logistic output."""

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.01, (2 * BUCKETS, DIM)).astype(np.float32)
        self.filters = [rng.normal(0, 0.4, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.bias = np.float32(0)
        self.shift = np.zeros(len(MARKS) + 1, np.float32)

    def pooled(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each text, at least 0.

        No window crosses into the next text. Words are taken in stretches that
        share their edges, so memory stays small.
        """
        texts = len(first) - 1
        out = np.zeros((texts, len(self.output)), np.float32)
        reach = max(WIDTHS) - 1
        owner = np.repeat(np.arange(texts), np.diff(first))
        step = 1 << 17
        for at in range(0, len(words), step):
            part = words[at:at + step + reach]
            own = owner[at:at + step + reach]
            vectors = self.embedding[part[:, 0]] + self.embedding[part[:, 1]]
            keep = min(step, len(part))
            heads = np.flatnonzero(np.r_[True, own[1:keep] != own[:keep - 1]])
            for k, bank in enumerate(self.filters):
                total = vectors @ bank[0]
                for j in range(1, len(bank)):
                    total[:-j] += (vectors[j:] @ bank[j]) * (own[j:] == own[:-j])[:, None]
                best = np.maximum.reduceat(total[:keep], heads)
                rows, cols = own[heads], slice(k * FILTERS, (k + 1) * FILTERS)
                out[rows, cols] = np.maximum(out[rows, cols], best)
        return out

    def logits(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(words, first) @ self.output + self.bias

    def step(self, words: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray,
             state: dict, rate: float) -> None:
        """One Adagrad step on a few texts; gradients flow through the pooled positions."""
        texts = len(labels)
        owner = np.repeat(np.arange(texts), np.diff(first))
        vectors = self.embedding[words[:, 0]] + self.embedding[words[:, 1]]
        pooled = np.zeros((texts, len(self.output)), np.float32)
        where = np.full((texts, len(self.output)), -1)
        some = np.flatnonzero(np.diff(first))
        heads = first[some]
        for k, bank in enumerate(self.filters):
            total = vectors @ bank[0]
            for j in range(1, len(bank)):
                total[:-j] += (vectors[j:] @ bank[j]) * (owner[j:] == owner[:-j])[:, None]
            best = np.maximum.reduceat(total, heads)
            spread = np.zeros((texts, FILTERS), np.float32)
            spread[some] = best
            is_best = total == spread[owner]
            place = np.where(is_best, np.arange(len(total))[:, None], len(total))
            at = np.minimum.reduceat(place, heads)
            cols = slice(k * FILTERS, (k + 1) * FILTERS)
            pooled[some, cols] = np.maximum(best, 0)
            where[some, cols] = np.where(best > 0, at, -1)
        error = (1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - labels) * weight / texts
        back = error[:, None] * self.output
        grads = {"output": pooled.T @ error, "bias": error.sum()}
        rows, deltas = [], []
        for k, bank in enumerate(self.filters):
            grad = np.zeros_like(bank)
            for f in range(FILTERS):
                col = k * FILTERS + f
                hit = np.flatnonzero(where[:, col] >= 0)
                for j in range(len(bank)):
                    at = where[hit, col] + j
                    ok = at < len(owner)
                    ok[ok] = owner[at[ok]] == hit[ok]
                    at, g = at[ok], back[hit[ok], col]
                    grad[j, :, f] = g @ vectors[at]
                    rows.append(at)
                    deltas.append(g[:, None] * bank[j, :, f])
            grads[k] = grad
        for name, grad in grads.items():
            state[name] = state.get(name, 1e-8) + grad * grad
            change = rate * grad / np.sqrt(state[name])
            if isinstance(name, int):
                self.filters[name] -= change.astype(np.float32)
            else:
                setattr(self, name, (getattr(self, name) - change).astype(np.float32))
        rows, deltas = np.concatenate(rows), np.concatenate(deltas)
        for column in (0, 1):
            entries, place = np.unique(words[rows, column], return_inverse=True)
            grad = np.zeros((len(entries), DIM), np.float32)
            np.add.at(grad, place, deltas)
            state["embedding"][entries] += grad * grad
            self.embedding[entries] -= rate * grad / np.sqrt(state["embedding"][entries])

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.05) -> TextCnn:
        """Train on labelled texts, then set each language's threshold on a tenth held back."""
        words, first = word_buckets(texts)
        rng = np.random.default_rng(1)
        order = rng.permutation(len(labels))
        back, order = order[:len(order) // 10], order[len(order) // 10:]
        share = max(labels[order].mean(), 1e-3) if len(order) else 0.5
        weight = np.where(labels > 0, 0.5 / share, 0.5 / max(1 - share, 1e-3))
        state = {"embedding": np.full((2 * BUCKETS, DIM), 1e-4, np.float32)}
        for _ in range(epochs):
            rng.shuffle(order)
            for at in range(0, len(order), 32):
                some = order[at:at + 32]
                sizes = np.diff(first)[some]
                upto = np.r_[0, np.cumsum(sizes)]
                if upto[-1]:
                    rows = np.repeat(first[some] - upto[:-1], sizes) + np.arange(upto[-1])
                    self.step(words[rows], upto, labels[some], weight[some], state, rate)
        self.calibrate(self.logits(words, first), labels, language_group(texts), back)
        return self

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, group: np.ndarray, back: np.ndarray) -> None:
        """Shift each language so that its best threshold on held-back texts is at 0.

        The threshold lies midway between the neighbouring logits with the
        fewest errors. A language's own threshold counts as its held-back texts
        against 100 texts with the threshold of all; it needs five of each label.
        """
        def threshold(rows: np.ndarray) -> float | None:
            own = labels[rows]
            if min((own > 0).sum(), (own == 0).sum()) < 5:
                return None
            order = np.argsort(logits[rows])
            at, own = logits[rows][order], own[order]
            errors = np.r_[0, np.cumsum(own > 0)] + np.r_[np.cumsum((own == 0)[::-1])[::-1], 0]
            edges = np.r_[at[0] - 1, (at[1:] + at[:-1]) / 2, at[-1] + 1]
            best = np.flatnonzero(errors == errors.min())
            wide = np.r_[0, np.diff(at), 0][best]
            return float(edges[best[wide.argmax()]])

        overall = threshold(back) or 0.0
        for g in range(len(self.shift)):
            rows = back[group[back] == g]
            own = threshold(rows)
            self.shift[g] = overall if own is None else (len(rows) * own + 100 * overall) / (len(rows) + 100)

    def score(self, texts: pa.Array, cut: float) -> np.ndarray:
        """Scores from 0 to 1, 0 without words; ``cut`` is the score at a language's threshold."""
        words, first = word_buckets(texts)
        logits = self.logits(words, first) - self.shift[language_group(texts)]
        return (np.diff(first) > 0) / (1 + np.exp(-np.clip(logits + np.log(cut / (1 - cut)), -30, 30)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most: int = 8000, most_bytes: int = 16 << 20) -> TextCnn:
    """A classifier fitted on at most ``most`` labelled texts of at most ``most_bytes`` together.

    The sample is the labels with the smallest hash of their id, half of it
    toxic where there are so many; no other text leaves its partition. Each
    label has half of the bytes; a text that does not fit in what is left of
    them is passed over, and later ones still count. Equal texts of one label
    count once, also under a repeated id. Rows without id, text or label take
    no part.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label"),
        F.xxhash64(id_col).alias("order")).distinct()
    chosen = [known.filter(F.col("label") == label).orderBy("order", "id").limit(most // 2) for label in (0, 1)]
    # The broadcast holds at most ``most`` ids.
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("text", "label"))
    texts, own = labelled_sample(texts, most // 2, most_bytes // 2)
    return TextCnn().fit(texts, np.array(own, np.float32))


def add_score(docs: DataFrame, model: TextCnn, text_col: str = "text", cut: float = 0.7,
              out: str = "score") -> DataFrame:
    """Add ``out``, the toxicity of the whole text from 0 to 1.

    ``cut`` is the score from which a text counts as toxic in any language. A
    text without words scores 0, a null one too. An existing column ``out`` is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB at any data size

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch = pa.record_batch([pa.array(texts, pa.large_string())], names=["text"])
            scores = [shared.value.score(part.column(0), cut) for part in byte_slices(batch, 0, SLICE_BYTES)]
            yield pd.Series(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn(out, score(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """Rows that the model never learns from: a third, by the checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train_on_labels(spark: SparkSession, base_dir: str) -> TextCnn:
    """A model of the labelled documents that are not held out."""
    return train(read(spark, base_dir, "documents"), read(spark, base_dir, "labels").filter(~held_out()))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out ones."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = add_score(docs, train_on_labels(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: TextCnn, text_col: str = "text", cut: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text the model does not call toxic; rows without text stay."""
    scored = add_score(docs, model, text_col, cut, "_toxicity")
    return scored.filter((F.col("_toxicity") < cut) | F.col(text_col).isNull()).select(*docs.columns)
