"""Corpus operators against brute force, over small made-up rows with odd cases."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geopulse.llm import (exact_dedup, html_text, jaccard, language_model, mixing, packing, sharding, substring_dedup,
                          topk, toxicity)
from geopulse.session import ship_package

SCHEMA = "doc_id bigint, text string, lang string, source string, shard string, row bigint"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, copies, nulls, a long text, and columns with clashing names."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    for i in range(0, 40):
        words = texts[i % 12].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [passage + " " + t for t in texts[:15]]
    texts += texts[:10] + [None, None, "", "  \n\t ", "one", "One", "a b", "x" * 900, " ".join(vocabulary * 60)]
    out = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", "x", 5) for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1] or ""].append(r[0])
    for memory in (64 << 20, 3000):  # the second spills
        found = exact_dedup.mark_copies(docs, memory=memory).collect()
        assert len(found) == len(rows)
        for r in found:
            own = groups[r["text"] or ""]
            assert r["_dedup_copies"] == len(own)
            assert r["_dedup_keep"] == max(i for i in own if i is not None)
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.drop_copies(empty).count() == 0


def test_jump_hash_moves_rows_only_to_the_new_shard(docs, empty):
    keys = np.arange(20_000)
    before, after = sharding.jump_hash(keys, 24), sharding.jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(before).min() > 700
    placed = sharding.number_slots(sharding.assign_shards(docs, "doc_id", 4, "part"), "part", "doc_id")
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["part"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.number_slots(sharding.assign_shards(empty, "doc_id", 4, "part"), "part", "doc_id").count() == 0


def test_mix_meets_targets(docs, rows, empty):
    mix = mixing.fair_mix(docs).collect()
    total = sum(len(words(r[1])) for r in rows)
    taken = sum(r["_mix_size"] * len(r["_mix_times"]) for r in mix)
    assert len(mix) == len(rows) and all(len(r["_mix_times"]) <= 2 for r in mix)
    assert 1.5 * total - max(len(words(r[1])) for r in rows) <= taken <= 1.5 * total
    targets = {r["source"]: r["_mix_target"] for r in mix}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.fair_mix(empty).count() == 0


@pytest.mark.parametrize("size,percent,tile", [(3, 90, 4096), (1, 75, 3)])
def test_similarity_join(docs, rows, empty, monkeypatch, size, percent, tile):
    monkeypatch.setattr(jaccard, "TILE_SETS", tile)
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        if i is not None:
            sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    found = jaccard.near_duplicates(docs, words=size, percent=percent).filter("id is not null").collect()
    assert {(r["id"], r["n_shingles"], r["component_id"]) for r in found} == {
        (i, len(sets[i]), label[i]) for i in sets}
    assert jaccard.drop_near_copies(docs).columns == docs.columns
    assert jaccard.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("split", [2048, 2])
def test_repeated_substrings(docs, rows, empty, monkeypatch, split):
    monkeypatch.setattr(substring_dedup, "ANCHOR_SEGMENTS", split)
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for r, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected[r[0], bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = substring_dedup.remove_repeats(docs).collect()
    assert Counter((r["id"], bytes(r["kept"])) for r in found) == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model(docs, rows, empty, order):
    held = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    texts = [(i, [None, *words(t), "</end>"]) for i, t, *_ in rows]
    counts = Counter(tuple(w[j:j + n]) for i, w in texts if i is None or i % 5 != 1
                     for n in range(1, order + 1) for j in range(len(w) - n + 1))
    known = {k[0]: c for k, c in counts.items() if len(k) == 1 and k != (None,)}
    total = sum(known.values())
    found = {(r["id"], round(r["score"], 4)) for r in
             language_model.score_texts(docs, held, order=order, prior=9.0, block_bytes=5000).collect()}
    expected = set()
    for i, w in texts:
        score = 0.0
        for j in range(1, len(w)):
            p = (known.get(w[j], 0) + 0.5) / (total + 0.5 * (len(known) + 1))
            for n in range(2, min(order, j + 1) + 1):
                p = (counts[tuple(w[j - n + 1:j + 1])] + 9 * p) / (counts[tuple(w[j - n + 1:j])] + 9)
            score += np.log10(p)
        expected.add((i, round(float(score), 4)))
    assert found == expected
    assert language_model.score_texts(empty, held).count() == 0


def test_scores_are_those_of_a_walk_over_failure_arcs(docs, rows):
    held = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    texts = [(i, [None, *words(t), "</end>"]) for i, t, *_ in rows]
    counts = Counter(tuple(w[j:j + n]) for i, w in texts if i is None or i % 5 != 1
                     for n in (1, 2, 3) for j in range(len(w) - n + 1))
    known = {k: c for k, c in counts.items() if len(k) == 1 and k != (None,)}
    total = sum(known.values()) + 0.5 * (len(known) + 1)
    arcs = {k: (c + 0.5) / total for k, c in known.items()}
    for k in sorted((k for k in counts if len(k) > 1), key=len):
        if k[-1] is not None:
            arcs[k] = (counts[k] + 9 * arcs[k[1:]]) / (counts[k[:-1]] + 9)
    expected = set()
    for i, w in texts:
        state, score = (None,), 0.0
        for word in w[1:]:
            while state and (*state, word) not in arcs:
                score += np.log10(9 / (counts[state] + 9))
                state = state[1:]
            score += np.log10(arcs.get((*state, word), 0.5 / total))
            state = (*state, word)[-2:] if (*state, word) in arcs else ()
        expected.add((i, round(float(score), 4)))
    found = language_model.score_texts(docs, held, order=3, prior=9.0, block_bytes=5000).collect()
    assert {(r["id"], round(r["score"], 4)) for r in found} == expected


def test_documents_are_scored_with_two_words_of_context(spark, tmp_path):
    # Made-up texts: "b" is followed by "c" after "a", and by "d" after "x".
    rows = [(i, "a b c" if i % 2 else "x b d") for i in range(200)] + [(200, "a b c"), (201, "a b d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    score = {r["doc_id"]: r["score"] for r in language_model.score_documents(spark, str(tmp_path)).collect()}
    assert score[200] > score[201] + 0.1


def test_packing_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_texts(docs, path, 2, size=64, windows=4).collect()
    sequences, texts = defaultdict(list), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]][p["start"]] = ids
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    for i, text, *_ in rows:
        assert sum((texts[i][s] for s in sorted(texts[i])), []) == [
            *plain.encode(text or "", add_special_tokens=False).ids, 2]
    assert packing.pack_texts(empty, path, 2).count() == 0


def test_tokenizer_matches_the_library_on_odd_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = packing.WordTokenizer(path)
    texts = ["é ́a don't it's, 'S ,. a., a.. x’s. İ ß. ΑΣ. 12., ½. ﬁ.", "<|endoftext|> a. <|ENDOFTEXT|>", "中文. á. ʰ, ªa º.",
             "\x1c\x85\xa0c\x00", ". , .\n,\n.a", ""]
    for text, ids in zip(texts, own.encode(pa.array(texts))):
        assert ids.tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_top_k(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 2]) for i in range(400)]
    odd = [(900, None), (950, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1000, [float("nan")] * 6), (1050, [float("inf")] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    found = topk.top_k(table, F.col("vec_id") % 50 == 0, rows=64, query_rows=3).collect()
    scaled = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    expected = set()
    for q in range(0, 400, 50):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert topk.top_k(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_top_k_among_many_copies(spark):
    """A third of all rows are one vector, and rows repeat."""
    vectors = [(i, [1.0, 2.0] if i % 3 else [float(i % 7), 1.0]) for i in range(300)]
    vectors += [vectors[1], vectors[1], (301, [5.0])]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    found = topk.top_k(table, F.col("vec_id") % 50 == 0, rows=32, query_rows=4).collect()
    for q in range(0, 300, 50):
        own = np.array(vectors[q][1]) * 256
        best = sorted((-int(own @ (np.array(v) * 256)), i) for i, v in vectors if i != q and len(v) == 2)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [
            (rank, i, -s) for rank, (s, i) in enumerate(best, 1)]


def test_page_text(spark):
    pages = html_text.labelled_pages(150, seed=77)  # not those it is trained on
    model = html_text.trained_model()
    wrong = total = 0
    for html in pages:
        page = html_text.Page(html)
        found, _ = model.marginals(page)
        for node, parts in page.runs:
            if "".join(parts).strip():
                total += 1
                wrong += (found[node] >= 0.5) != page.labels[node]
    assert wrong < 0.02 * total
    page = ("<body><nav><a href=/>menu</a></nav><article><h1>A &amp; B</h1><p>one\n two<p><b>three<br></article>"
            "<div class='comments'><p>me too</p></div><footer>&copy; us</footer>")
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<script>x</script")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(table).collect()}
    assert found == {1: "A & B\n\none two\n\nthree", 2: "", 3: "", 4: ""}


def test_toxicity_on_held_out_texts(spark):
    """Made-up words stand for insults."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeghi", k=5)) for _ in range(500)]
    rows = []
    for i in range(1500):
        text = rng.choices(vocabulary, k=rng.randint(5, 60))
        if i % 5 == 0:
            text[rng.randrange(len(text))] = rng.choice(["zorx", "quuxo", "vlarp"])
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    table = spark.createDataFrame([*rows, (9999, None, None)], "doc_id long, text string, toxic int")
    learn = table.filter(F.col("doc_id") % 3 != 1)
    model = toxicity.train(learn, learn)
    scored = toxicity.add_score(table, model).collect()
    held = [r for r in scored if r["doc_id"] % 3 == 1 and r["toxic"] is not None]
    assert np.mean([(r["score"] >= 0.7) == bool(r["toxic"]) for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.drop_toxic(table, model).filter("text is null").count() == 1


def test_a_labelled_text_that_does_not_fit_leaves_the_others_in_training(spark):
    """Made-up words stand for insults."""
    rows = [(i, f"text {i} {'zorx' if i % 2 else 'calm'}", i % 2) for i in range(60)]
    early = [r[0] for r in spark.range(1000, 9000).orderBy(F.xxhash64("id")).take(2)]  # these are looked at first
    long = [(i, "long " * 400, label) for label, i in enumerate(early)]
    schema = "doc_id long, text string, toxic int"
    alone, beside = (spark.createDataFrame(r, schema) for r in (rows, rows + long))
    expected, found = (toxicity.train(t, t, most_bytes=3000) for t in (alone, beside))
    assert np.array_equal(found.embedding, expected.embedding)
    assert np.array_equal(found.output, expected.output)


def test_checksums_agree_with_plain_python(spark, docs, rows):
    found = {r[0]: r[1] for r in docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()}
    assert all(found[r[0]] == hashlib.sha256((r[1] or "").encode()).hexdigest() for r in rows)
    assert spark.range(1).select(F.crc32(F.lit("7").cast("binary"))).first()[0] == zlib.crc32(b"7")
