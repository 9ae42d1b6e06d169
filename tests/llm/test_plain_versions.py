"""Inner steps of corpus operators against plain loops, over small made-up input."""

import itertools
import math
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geopulse.llm import common, html_text, jaccard, language_model, mixing, sharding, toxicity
from geopulse.session import ship_package


def plain_jump_hash(key, shards):
    """One key at a time, by Python integers."""
    state = key & (2**64 - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> shift) * factor % 2**64
    state ^= state >> 31
    shard, jump = -1, 0
    while jump < shards:
        shard = jump
        state = (state * 2862933555777941757 + 1) % 2**64
        jump = int((shard + 1) * (2**31 / ((state >> 33) + 1)))
    return shard


def test_jump_hash_equals_the_scalar_loop():
    keys = [0, 1, -1, 2**62, -(2**63), *range(1000, 3000, 7)]
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(np.array(keys), shards).tolist() == [plain_jump_hash(k, shards) for k in keys]


def test_mix_takes_documents_by_finish_time(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "c", None]), " ".join(["w"] * rng.randint(0, 30))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    order = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64(F.lit(11), "doc_id")).collect()}
    weights = dict(zip(["a", "b", "c", None], (3, 1, 2, 3)))
    copies = []
    for source, weight in weights.items():
        own = sorted((r for r in rows if r[1] == source), key=lambda r: order[r[0]] % 2**64)
        running = 0
        for doc_id, _, text in own * 2:
            running += len(text.split())
            copies.append((running / weight, order[doc_id], doc_id, len(text.split())))
    budget = 1.5 * sum(len(r[2].split()) for r in rows)
    expected, running = dict.fromkeys(order, 0), 0
    for _, _, doc_id, size in sorted(c for c in copies if c[3]):
        running += size
        if running > budget:
            break
        expected[doc_id] += size
    found = {r["doc_id"]: r["_mix_size"] * len(r["_mix_times"]) for r in mixing.fair_mix(docs).collect()}
    assert found == expected


def test_marginals_equal_a_sum_over_all_labellings():
    rng = random.Random(6)
    model = html_text.TreeModel()
    for _ in range(40):
        model.pair = [[rng.uniform(-1, 1) for _ in range(2)] for _ in range(2)]
        page = html_text.Page("".join(rng.choice(["<div>", "<ul>", "</div>", "word", "<p>"]) for _ in range(9)))
        model.weights = {name: rng.uniform(-2, 2) for names in page.features() for name in names}
        nodes = range(len(page.parent))
        own = [sum(model.weights[f] for f in page.names[i]) for i in nodes]
        total, held = 0.0, [0.0 for _ in nodes]
        for labels in itertools.product((0, 1), repeat=len(nodes)):
            weight = math.exp(sum(own[i] * labels[i] for i in nodes)
                              + sum(model.pair[labels[page.parent[i]]][labels[i]] for i in nodes if i))
            total += weight
            held = [h + weight * label for h, label in zip(held, labels)]
        assert model.marginals(page)[0] == pytest.approx([h / total for h in held])


@pytest.mark.parametrize("unit", ["<p ", "<div>", "<script ", "<!", "<a href='x", "</td>", "<li><x>", "<x></y>"])
def test_long_broken_pages_take_linear_time(unit):
    started = time.process_time()
    html_text.trained_model().extract("<body><div>" + unit * (1_000_000 // len(unit)))
    assert time.process_time() - started < 60  # minutes to hours where time grows with the square


def test_odd_pages(spark):
    ship_package(spark)
    page = "<body><article><p class=it's>don't lose this</p><p title='a>b'>nor\tthis</p></article></body>"
    long = "<article>" + "<p>some words of it</p>" * 20000 + "</article>"
    table = spark.createDataFrame([(1, page, "old"), (1, page, "old"), (2, long, None)], "page_id int, html string, text string")
    found = html_text.extract_text(table).orderBy("page_id").collect()
    assert [r["text"] for r in found[:2]] == ["don't lose this\n\nnor this"] * 2
    assert found[2]["text"] == "\n\n".join(["some words of it"] * 20000)
    assert html_text.extract_text(table.limit(0)).collect() == []


def test_pooled_filters_equal_a_loop_over_windows():
    """Also for a text that is longer than one stretch of words."""
    ship = random.Random(7)
    texts = [" ".join("".join(ship.choices("abcdef", k=4)) for _ in range(n)) for n in (0, 1, 2, 3, 40)]
    texts.append(" ".join(texts[4].split() * 3300))
    model = toxicity.TextCnn(seed=2)
    model.embedding *= 100
    words, first = toxicity.word_buckets(pa.array(texts))
    found = model.pooled(words, first)
    for i in range(len(texts)):
        own = words[first[i]:first[i + 1]]
        vectors = model.embedding[own[:, 0]] + model.embedding[own[:, 1]]
        for k, bank in enumerate(model.filters):
            for f in range(toxicity.FILTERS):
                # A window may reach over the end of the text, where there is nothing.
                padded = np.concatenate([vectors, np.zeros((len(bank), toxicity.DIM))])
                best = max((sum(padded[at + j] @ bank[j][:, f] for j in range(len(bank)))
                            for at in range(min(len(own), 50))), default=0)
                if i < 5:
                    assert found[i, k * toxicity.FILTERS + f] == pytest.approx(max(best, 0), abs=1e-4)
    inner = model.pooled(words[first[5]:first[5] + 4000], np.array([0, 4000]))  # its words repeat
    assert np.allclose(found[5], np.maximum(inner[0], found[5] * (found[5] <= inner[0] + 1e-4)), atol=1e-3)


def test_repeated_ids_train_on_each_text_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity.TextCnn, "fit", lambda self, texts, labels: seen.append((texts.to_pylist(), labels.tolist())))
    docs = spark.createDataFrame([(1, "bad")] * 200 + [(2, "good")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)] * 50 + [(2, 0)], "doc_id long, toxic int")
    toxicity.train(docs, labels)
    assert sorted(zip(*seen[0])) == [("bad", 1.0), ("good", 0.0)]


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_key(percent):
    rng = np.random.default_rng(8)
    seen = set()
    for _ in range(3000):
        grams = np.unique(rng.integers(0, 2**64, int(np.exp(rng.normal(5.8, 1.2))) + 3, dtype=np.uint64))
        keys = set(jaccard.part_keys(grams, percent).tolist())
        assert not keys & seen
        seen |= keys


@pytest.mark.parametrize("percent", [75, 80, 90])
def test_linked_sets_share_a_key(percent):
    """Sets that differ as much as linked ones may, sparse ones included."""
    rng = np.random.default_rng(percent)
    for _ in range(2000):
        size = int(rng.integers(3, 120))
        grams = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        most = int(len(grams) * (100 - percent) / percent)
        other = np.unique(np.r_[grams, rng.integers(0, 2**64, int(rng.integers(0, most + 1)), dtype=np.uint64)])
        if len(other) > len(grams):  # equal sets are told by their fingerprint
            assert set(jaccard.part_keys(grams, percent)) & set(jaccard.part_keys(other, percent))


@pytest.mark.parametrize("batch", [1, 7, 300])
def test_blocks_do_not_depend_on_batches(batch):
    rng = random.Random(8)
    sizes = [rng.choice([0, 5, 90, 2000]) for _ in range(300)]
    expected, room = [], -1
    for row, size in enumerate(sizes):
        size += language_model.ROW_BYTES
        if size > room:
            block, room = row, 1000
        room -= size
        expected.append(block)
    table = pa.table({"row": range(300), "text": ["x" * size for size in sizes]})
    found = [b.column(0).to_pylist() for b in language_model.cut_blocks(iter(table.to_batches(batch)), 1000)]
    assert sum(found, []) == expected


def test_cleanup_setting_is_put_back(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with pytest.raises(ValueError), common.shuffles_freed(spark):
        assert spark.conf.get(setting) == "true"
        raise ValueError
    assert spark.conf.get(setting) == before
    with common.shuffles_freed(spark):
        table = common.written(spark.range(1000).repartition(7, "id"), "shuffled")
    assert table.count() == 1000
