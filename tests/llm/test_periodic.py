"""Periodic runs against plain loops, over small made-up texts."""

import random

import numpy as np
import pytest

from geopulse.llm import periodic
from geopulse.session import ship_package


def plain_runs(words, least, times):
    """All runs, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start + q:start + length] == words[start:start + length - q] for q in range(1, period))
            if end > start and length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rng):
    words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(1, 60))]
    cut = rng.randrange(len(words))
    period = rng.randint(1, max(1, (len(words) - cut) // 3))
    words = [w if i < cut else words[cut + (i - cut) % period] for i, w in enumerate(words)]
    return words + [rng.randrange(4) for _ in range(rng.randint(0, 9))]


def test_longest_lyndon_phrases():
    rng = random.Random(1)
    for _ in range(300):
        ranks = np.unique(made_up_words(rng), return_inverse=True)[1]
        group, size = periodic.lyndon_groups(ranks)
        text = ranks.tolist()
        for i in range(len(text)):
            smaller = [j for j in range(i + 1, len(text)) if text[j:] < text[i:]]
            assert size[i] == (smaller[0] if smaller else len(text)) - i
            same = np.flatnonzero(group == group[i])
            assert all(text[j:j + size[j]] == text[i:i + size[i]] for j in same)


@pytest.mark.parametrize("least,times", [(24, 3), (3, 3), (6, 3), (8, 4)])
def test_runs_equal_a_plain_search(least, times):
    rng = random.Random(least)
    for _ in range(300):
        words = made_up_words(rng)
        assert periodic.runs_in_words(words, least, times) == plain_runs(words, least, times)


def test_runs_of_documents(spark):
    """Nulls, blanks, repeated rows, a long text, and columns named like the results."""
    ship_package(spark)
    phrase = "Ab ab  c\td é"
    texts = [None, "", " \n", "one two", " ".join([phrase] * 9), "start " + "x " * 30 + "end",
             " ".join(f"w{i % 4000}" for i in range(20000))]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], (None, texts[5], None, None)],
                                 "doc_id bigint, text string, runs string, n_words int")
    found = periodic.periodic_runs(docs).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        text = texts[5 if row["doc_id"] is None else row["doc_id"]]
        words = (text or "").split()
        runs = [tuple(run) for run in row["runs"]]
        assert row["n_words"] == len(words)
        if len(words) < 1000:
            assert runs == plain_runs(words, 24, 3)
        else:
            assert runs == [(0, 20000, 4000)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.periodic_runs(docs.limit(0)).collect() == []
    digest = {row["doc_id"]: row for row in periodic.run_digest(docs.filter("doc_id is not null")).collect()}
    assert digest[4]["period"] == 5 and digest[4]["exponent_milli"] == 9000 and digest[0]["start"] is None


def test_strongest_run(spark):
    runs = [(9, 30, 10), (0, 31, 10), (40, 62, 20), (3, 31, 10)]
    table = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:bigint,length:bigint,period:bigint>>")
    best = [row[0] for row in table.select(periodic.strongest(table["runs"])).collect()]
    assert tuple(best[0]) == (0, 31, 10) and best[1] is None
