"""The corpus pipeline over small made-up tables with odd rows, and over empty ones."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, size bigint"
LABELS = "doc_id bigint, toxic int"


def stages(spark, folder, docs, labels):
    """The rows that each stage returns."""
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.read(spark, folder, "documents")
    columns, found = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.written(stage(spark, kept, folder), "stage")
        found[name] = kept.collect()
        assert name == "packing" or kept.columns == columns
    return found


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    """A made-up word stands for an insult."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeghi", k=5)) for _ in range(400)]
    texts = [rng.choices(vocabulary, k=rng.randint(40, 80)) for _ in range(600)]
    for text in texts[::5]:
        text[rng.randrange(len(text))] = "zorx"
    texts = [" ".join(text) for text in texts]
    labels = [(i, int(i % 5 == 0)) for i in range(len(texts))]
    copy, near = texts[1], texts[2] + " changed"
    docs = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 1) for i, t in enumerate([*texts, copy, near, None, "", " \n"])]
    found = stages(spark, str(tmp_path), docs, [*labels, (None, 1), (3, None)])
    clean = {i for i, toxic in labels if not toxic}

    left = {r["doc_id"] for r in found["toxicity"]}
    assert len(left & clean) >= 0.97 * len(clean) and len(left - clean) < 0.1 * len(texts)
    assert 602 in left  # without text
    once = {r["doc_id"] for r in found["exact dedup"]}
    assert left - once == {1, 602}  # of equal texts the largest id stays; null counts as empty
    apart = {r["doc_id"] for r in found["near-duplicate dedup"]}
    assert once - apart == {601}
    words = {r["doc_id"]: len((r["text"] or "").split()) for r in found["near-duplicate dedup"]}
    taken = sum(words[r["doc_id"]] for r in found["source mix"])
    assert taken == pytest.approx(1.5 * sum(words.values()), abs=max(words.values()))
    assert {r["doc_id"] for r in found["packing"]} == {r["doc_id"] for r in found["source mix"]}


def test_empty_tables(spark, tmp_path):
    assert not any(stages(spark, str(tmp_path), [], []).values())
