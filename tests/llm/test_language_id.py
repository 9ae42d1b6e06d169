"""Language identification on made-up languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from geopulse.llm import common, language_id
from geopulse.session import ship_package

SYLLABLES = {"one": ["ka", "to", "ri", "mu"], "two": ["schel", "ung", "ein", "äu"], "three": ["cion", "ado", "ñe", "los"]}


def made_up_text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rng = random.Random(1)
    rows = []
    for i in range(600):
        language = rng.choice(list(SYLLABLES))
        rows.append((i, made_up_text(rng, language, rng.randint(1, 40)), language, 0.5))
    rows += [(600, made_up_text(rng, "two", 50000), "two", None), (601, None, "one", 0.0), (602, "", "one", 0.0),
             (603, "12 + 34 = 46 !", "two", 0.0), (604, "ka", None, 0.0), rows[0], (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double").repartition(3)


def test_word_pieces():
    texts = pa.array(["Ab, é!", None, "", "  x"])
    whole = [f" {t.lower()} " for t in ("ab", "é", "x")]
    for length, (buckets, first) in zip(language_id.LENGTHS, language_id.subwords(texts)):
        expected = [max(len(w.encode()) - length + 1, 0) for w in whole]
        assert np.diff(first).tolist() == [expected[0] + expected[1], 0, 0, expected[2]]
        assert len(buckets) == first[-1]


def test_held_out_texts(docs):
    model = language_id.train(docs.filter("doc_id % 2 = 0"))
    assert model.languages == sorted(SYLLABLES)
    found = language_id.add_language(docs, model).collect()
    assert len(found) == 607
    known = [row for row in found if row["doc_id"] is not None and row["doc_id"] <= 600]
    assert np.mean([row["language"]["lang"] == row["lang"] for row in known if row["doc_id"] % 2]) > 0.97
    for row in found:
        assert 0 <= row["language"]["score"] <= 1
        if row["doc_id"] in (601, 602, 603, None):
            assert tuple(row["language"]) == ("und", 0.0, False)
    copies = [row["language"] for row in found if row["doc_id"] == 0]
    assert len(copies) == 2 and copies[0] == copies[1]


def test_few_languages(docs):
    nothing = language_id.train(docs.limit(0))
    assert {row[0] for row in language_id.add_language(docs, nothing).select("language.lang").collect()} == {"und"}
    single = language_id.train(docs.filter("lang = 'two'"))
    assert {row[0] for row in language_id.add_language(docs, single).select("language.lang").collect()} == {"two", "und"}
    assert language_id.add_language(docs.limit(0), single).collect() == []


def test_training_sample_is_bounded(spark):
    """Copies count once, and a text above the allowance does not keep later ones out."""
    rows = [("same", "a")] * 500 + [("x" * 5000, "a"), (None, "a"), ("b", None)] + [(f"text {i}", "b") for i in range(50)]
    texts, labels = common.labelled_sample(spark.createDataFrame(rows, "text string, label string"), 20, 1000)
    assert labels.count("a") == 1 and labels.count("b") == 20 and len(texts) == 21
