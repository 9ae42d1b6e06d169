"""Jobs over free text and raw payloads against plain-Python versions."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geopulse.functions.text import whole_hashtag_pattern
from geopulse.operators import fields, names, rules, search, spelling
from geopulse.plans import feed, geocoder, stored

from . import brute
from .test_plans import plan_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def has_tag(text, tag):
    """The whole hashtag, any case of A to Z; other letters must be the same."""
    body = "".join(f"[{c.lower()}{c.upper()}]" if c.isascii() and c.isalpha() else re.escape(c) for c in tag)
    return re.search(rf"(?:^|[^\w]){body}(?:$|[^\w])", text) is not None


def holds(term, post):
    negated, body = term.startswith("-"), term.lstrip("-")
    lower = body.lower()
    if body.startswith("#"):
        found = has_tag(post["text"], body)
    elif lower.startswith("lang:"):
        found = (post["lang"] or "").lower() == lower[5:]
    else:
        found = {"is:retweet": post["text"].startswith("RT @"),
                 "has:geo": any(post[c] is not None for c in ("place_id", "lon", "lat"))}[lower]
    return found != negated


def test_rule_matches(spark, base):
    active = [r for r in brute.table(base, "feed_rules") if r["active"]]
    posts = [p for p in brute.current_posts(base) if p["text"] is not None]
    met = {(p["id"], r["rule_id"], r["tag"]) for r in active for p in posts
           if all(holds(t, p) for t in r["value"].split())}
    assert {tuple(r) for r in stored.feed_rule_matches(spark, base).collect()} == met
    tagged = defaultdict(list)
    for r in sorted(active, key=lambda r: r["rule_id"]):
        tags = [t for t in r["value"].split() if t.startswith("#")]
        for p in posts:
            if tags and all(has_tag(p["text"], t) for t in tags):
                tagged[p["id"]].append(r["rule_id"])
    assert {r["id"]: r["rule_ids"] for r in stored.match_hashtag_rules(spark, base).collect()} == tagged


def test_rule_language(spark):
    """Terms with marks inside, letters with accents, negations and unreadable rules."""
    table = [(1, "#COVID-19"), (2, "#école"), (3, " -#b\t#A LANG:En"), (4, "#a -is:Retweet"), (5, "-#a"), (6, "#a from:me"),
             (7, "#a -has:geo"), (8, "# #a"), (9, ""), (10, "#a -lang:en"), (11, "#x+y")]
    posts = [("p1", "see #covid-19.", None, None), ("p2", "#ÉCOLE", None, None), ("p3", "#École #école", None, None),
             ("p4", "RT @x: #A", "EN", "here"), ("p5", "#a #b", "en", None), ("p6", "# #a", None, None), ("p7", None, "en", None),
             ("p8", "#X+Y", "en", None), ("p9", "#xay #x", "en", None)]
    parsed = rules.parse_rules(spark.createDataFrame(table, "rule_id long, value string")
                               .withColumn("tag", F.lit("t")).withColumn("active", F.lit(True)))
    assert {r["rule_id"] for r in parsed.where("problem is not null").collect()} == {5, 6, 9}
    rows = spark.createDataFrame(posts, "id string, text string, lang string, place_id string").withColumns(
        {"lon": F.lit(None).cast("double"), "lat": F.lit(None).cast("double")})
    assert {(r["id"], r["rule_id"]) for r in rules.matches(rows, parsed).collect()} == {
        ("p1", 1), ("p3", 2), ("p4", 3), ("p5", 4), ("p6", 4), ("p5", 7), ("p6", 7), ("p6", 8), ("p6", 10), ("p8", 11)}


def test_hashtags_ignore_the_case_of_plain_letters_only(spark):
    texts = spark.createDataFrame([("#COVID19",), ("#COVİD19",), ("#covıd19",), ("a#covid19",)], "text string")
    found = texts.where(F.col("text").rlike(whole_hashtag_pattern("#covid19"))).collect()
    assert [r["text"] for r in found] == ["#COVID19"]


def test_ranked_search(spark, base, tmp_path):
    words = ("covid19", "vaccine", "lockdown")
    texts = [(p["id"], [w.lower() for w in re.findall(r"[^\W_]+", p["text"])])
             for p in brute.current_posts(base) if p["text"] is not None]
    mean = sum(len(t) for _, t in texts) / len(texts)
    having = {w: sum(w in t for _, t in texts) for w in words}
    scores = []
    for post, text in texts:
        own = Counter(text)
        parts = [math.log(1 + (len(texts) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * own[w]
                 / (own[w] + 1.2 * (0.25 + 0.75 * len(text) / mean)) for w in words if own[w]]
        if parts:
            scores.append((round(sum(parts), 6), int(post)))
    best = [(i + 1, str(post), score) for i, (score, post) in enumerate(sorted(scores, reverse=True)[:10])]
    assert [tuple(r) for r in stored.ranked_search(spark, base).collect()] == best
    nothing = spark.createDataFrame([], "id string, text string")
    search.write_index(nothing, str(tmp_path / "empty"))
    assert search.ranked(spark, str(tmp_path / "empty"), words).collect() == []


def test_index_tasks_do_not_grow_with_the_posts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "FILE_WORDS", 500)
    texts = {str(i): f"Mask mask {i} {i % 7} x{i % 50} {i} mask" for i in range(1000)} | {"none": "", "signs": "?!"}
    search.write_index(spark.createDataFrame(list(texts.items()), "id string, text string").coalesce(1), str(tmp_path))
    index = spark.read.parquet(f"{tmp_path}/words").withColumn("file", F.input_file_name()).collect()
    assert sorted((r["id"], r["length"], r["word"], r["times"]) for r in index) == sorted(
        (i, len(text.split()), word, times) for i, text in texts.items() if i != "signs"
        for word, times in Counter(text.lower().split()).items())
    assert max(Counter(r["file"] for r in index).values()) <= 1000
    # An aggregate would hold the words of all posts of a task.
    split = spark.createDataFrame([("1", ["b", "a", "b"])], "id string, words array<string>")
    assert "Aggregate" not in plan_text(search.word_counts(split))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left = row
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def nearest(unknown, known):
    found = set()
    for text in unknown:
        near = [(edits(text, other), other) for other in known if abs(len(text) - len(other)) <= 2]
        near = [(d, other) for d, other in near if 0 < d <= 2 and 2 * d < len(text)]
        found |= {(text, other, d) for d, other in near if d == min(near)[0]}
    return found


def test_nearest_spellings(spark):
    """Made-up texts with changes, letters outside ASCII and beyond 16 bits, and very short ones."""
    rng = random.Random(2)
    known = {"".join(rng.choices("abé😀 ", k=rng.randint(0, 9))) for _ in range(300)}
    unknown = {"".join(rng.choices("abé😀 ", k=rng.randint(0, 11))) for _ in range(300)} - known
    tables = [spark.createDataFrame([(t,) for t in sorted(texts)], "key string") for texts in (unknown, known)]
    assert {tuple(r) for r in spelling.nearest_spellings(*tables).collect()} == nearest(unknown, known)


def test_misspelt_locations(spark, base):
    resolve = brute.resolver(base)
    known = {brute.key(h["query"]) for h in brute.table(base, "gazetteer")}
    records = Counter(brute.key(r["value"].decode("utf-8", "replace"))
                      for r in brute.distinct_records(brute.table(base, "location_log")))
    short = {k for k in records if k not in known and len(k) < 60}  # long ones have nothing near
    expected = {(k, records[k], other, d, *(resolve(other) or (None, None))) for k, other, d in nearest(short, known)}
    assert {tuple(r) for r in geocoder.misspelt_locations(spark, base).collect()} == expected


@pytest.mark.parametrize("at_once", [500_000, 200])
def test_place_mentions(spark, base, monkeypatch, at_once):
    """Also when the names need more than one automaton."""
    monkeypatch.setattr(names, "NAMES_AT_ONCE", at_once)
    places = defaultdict(set)
    for p in brute.table(base, "places"):
        places[brute.key(p["name"] or "")].add(p["id"])
    places.pop("", None)
    texts = [("post", p["id"], p["text"]) for p in brute.current_posts(base) if p["text"] is not None]
    texts += [("location", v, v) for v in {r["value"].decode("utf-8", "replace") for r in brute.table(base, "location_log")}]
    one = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(places, key=len, reverse=True))) + r")(?!\w)")
    expected = {(source, ref, m.start(), place, m[0]) for source, ref, text in texts
                for m in one.finditer(text.lower()) for place in places[m[0]]}
    assert {tuple(r) for r in geocoder.place_mentions(spark, base).collect()} == expected


def test_field_census(spark, base):
    days, total = defaultdict(list), 0
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}

    def walk(value, path, found):
        inner = ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
        for name, v in inner:
            found.add((name, kinds[type(v)]))
            walk(v, name, found)
        return found

    for record in brute.distinct_records(brute.table(base, "feed_log")):
        envelope = brute.envelope(record["value"])
        if envelope is not None:
            total += 1
            for field in walk(envelope, "", set()):
                days[field].append(record["ts"].date())
    expected = {(*field, len(own), len(own) / total, min(own), max(own)) for field, own in days.items()}
    assert {tuple(r) for r in feed.feed_field_census(spark, base).collect()} == expected


def test_fields_of_odd_payloads():
    assert fields.fields_of(None) is None and fields.fields_of("[1]") is None and fields.fields_of('{"a": NaN}') is None
    assert fields.fields_of('{"a": 1, "a": "x", "b.c": [], "d": [[null]]}') == {
        ("a", "string"), ("b.c", "array"), ("d", "array"), ("d[]", "array"), ("d[][]", "null")}
    assert fields.fields_of("[" * 100000) is None
