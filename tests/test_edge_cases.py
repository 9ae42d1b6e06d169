"""Edge cases of the operators on small rows built here (all made up)."""

import json

from pyspark.sql import functions as F

from geopulse.functions.text import COVID19_PATTERN, hashtags, location_key, strict_long
from geopulse.operators import counts, geocode, maps, records, tweets


def topic(spark, payloads, key=None):
    rows = [(0, i, None, None if p is None else (p.encode() if isinstance(p, str) else p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset bigint, key binary, value binary")


def envelope(users, rules=None, text="t", data_id="1", author="7"):
    return json.dumps({"data": {"id": data_id, "text": text, "author_id": author},
                       "includes": {"users": users},
                       "matching_rules": rules if rules is not None else [{"id": 1, "tag": None}]})


def test_clean_locations_edge_cases(spark):
    # Made-up envelopes, including deliberately truncated and invalid UTF-8 payloads.
    payloads = [
        envelope([{"id": "7", "location": "Austin, TX"}]),
        envelope([{"id": "1", "location": "a"}, {"id": "2", "location": "b"}]),
        envelope([{"id": "1"}, {"id": "2", "location": None}, {"id": "3", "location": "null"}]),
        envelope([{"id": "1", "location": "NULL"}, {"id": "2", "location": ""}, {"id": "3", "location": "  "}]),
        envelope([{"id": "1", "location": 42}]),
        envelope([]),
        json.dumps({"data": {"id": "9"}}),
        envelope([{"id": "1", "location": "kept"}], rules=[{"id": "123", "tag": "x"}]),
        '{"data": {"id": "5", "text": "trunc',
        None,
        "null",
        b"\xff\xfe{}",
        json.dumps({"disconnect": {"code": 2, "reason": "r"}}),
    ]
    got = sorted((r["offset"], r["position"], r["value"])
                 for r in tweets.clean_locations(topic(spark, payloads)).collect())
    assert got == [(0, 0, "Austin, TX"), (1, 0, "a"), (1, 1, "b"), (3, 0, "NULL"), (3, 1, ""),
                   (3, 2, "  "), (4, 0, "42"), (7, 0, "kept")]


def test_quoted_rule_id_is_null_but_row_survives(spark):
    df = topic(spark, [envelope([{"id": "1", "location": "x"}], rules=[{"id": "123"}, {"id": 5}])])
    row = tweets.parse_envelopes(df).first()
    assert row["rule_ids"] == [None, 5] and row["n_users"] == 1


def test_control_frames(spark):
    # Made-up control frames and a post that only mentions the word.
    payloads = [json.dumps({"disconnect": {"code": c, "reason": "r"}}) for c in (2, 5, 6, 7, 3)]
    payloads += [json.dumps({"disconnect": {"code": "2"}}), envelope([], text="disconnect now"),
                 '{"disconnect": ', json.dumps({"disconnect": {"reason": "no code"}})]
    got = {r["offset"]: (r["code"], r["fatal"]) for r in tweets.control_frames(topic(spark, payloads)).collect()}
    assert got == {0: (2, True), 1: (5, True), 2: (6, True), 3: (7, True), 4: (3, False),
                   5: (None, False), 8: (None, False)}


def test_repeated_records_count_once(spark):
    df = spark.createDataFrame([(0, 1, b"x"), (0, 1, b"x"), (0, 2, b"x"), (1, 1, b"y")],
                               "partition int, offset bigint, value binary")
    assert records.distinct_records(df).count() == 3


def gazetteer(spark, rows):
    return spark.createDataFrame(rows, "hit_id bigint, query string, rank int, "
                                       "address array<struct<key:string,value:string>>")


def test_first_hit_decides(spark):
    addr = lambda *kv: [{"key": k, "value": v} for k, v in kv]
    gz = gazetteer(spark, [
        (1, "texas", 1, addr(("state", "Texas"), ("country", "US"))),
        (2, "region", 1, addr(("country", "US"))),
        (3, "region", 2, addr(("state", "Wyoming"), ("country", "US"))),
        (4, " Twice ", 1, addr(("state", "First"), ("state", "Second"), ("country", "C"))),
        (5, "twice", 1, addr(("state", "Later"), ("country", "C"))),
        (6, "empty", 1, []),
        (7, "none", 1, None),
    ])
    texts = spark.createDataFrame([("  TEXAS ",), ("Region",), ("twice",), ("empty",), ("none",), ("nowhere",),
                                   ("　texas\t",)], "t string")
    got = {r["t"]: (r["state"], r["country"], r["hit_id"])
           for r in geocode.geocode(texts, "t", geocode.resolutions(gz)).collect()}
    assert got == {"  TEXAS ": ("Texas", "US", 1), "Region": (None, None, 2), "twice": ("First", "C", 4),
                   "empty": (None, None, 6), "none": (None, None, 7), "nowhere": (None, None, None),
                   "　texas\t": ("Texas", "US", 1)}


def test_resolver_udf_matches_join(spark):
    addr = lambda *kv: [{"key": k, "value": v} for k, v in kv]
    gz = gazetteer(spark, [(1, "a", 1, addr(("state", "S"), ("country", "C"))),
                           (2, "b", 1, addr(("country", "C")))])
    lookup = geocode.resolutions(gz)
    # A made-up service that knows the same answers.
    answers = {r["key"]: (r["state"], r["country"]) for r in lookup.collect()}
    texts = spark.createDataFrame([(" A",), ("b",), ("c",), (None,)], "t string")
    via_join = {r["t"]: (r["state"], r["country"]) for r in geocode.geocode(texts, "t", lookup).collect()}
    via_udf = {r["t"]: (r["state"], r["country"])
               for r in geocode.geocode_with_resolver(texts, "t", lambda: lambda t: answers.get(t.strip().lower())).collect()}
    assert via_join == via_udf == {" A": ("S", "C"), "b": (None, None), "c": (None, None), None: (None, None)}


def test_latest_not_largest(spark):
    log = spark.createDataFrame([
        (b"Texas", 0, 1, "2020-01-01 00:00:00", b"9"), (b"Texas", 0, 2, "2020-01-01 00:00:01", b"3"),
        (b"Ohio", 0, 3, "2020-01-01 00:00:00", b"5"), (b"Ohio", 1, 1, "2020-01-02 00:00:00", b"2"),
        (None, 0, 4, "2020-01-01 00:00:00", b"7"),
    ], "key binary, partition int, offset bigint, ts string, value binary").withColumn("ts", F.col("ts").cast("timestamp"))
    got = {r["key"]: r["value"] for r in counts.latest_per_key(log).collect()}
    assert got == {b"Texas": b"3", b"Ohio": b"2", None: b"7"}


def test_map_table_exact_names(spark):
    latest = spark.createDataFrame([("Texas", 10), ("texas", 4), ("Punjab", 3), ("District of Columbia", 2),
                                    (None, 1), ("Ohio", None)], "state string, count bigint")
    got = maps.state_map_table(latest, maps.default_state_codes(spark)).collect()
    assert [(r["state"], r["count"], r["id"]) for r in got] == [("Texas", 10, "48")]


def test_regions_without_data_keep_null(spark):
    regions = spark.createDataFrame([("48", "Texas"), ("39", "Ohio")], "region_id string, name string")
    table = spark.createDataFrame([("Texas", 10, "48")], "state string, count bigint, id string")
    got = {r["region_id"]: r["count"] for r in maps.attach_to_regions(regions, table).collect()}
    assert got == {"48": 10, "39": None}


def test_strict_integers(spark):
    vals = [" 12 ", "+5", "-7", "", "NaN", "12,345", "1e3", "9223372036854775808", "9223372036854775807", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(strict_long("v")).collect()]
    assert got == [12, 5, -7, None, None, None, None, None, 9223372036854775807, None]


def test_hashtag_rules(spark):
    texts = ["#COVID19", "stay safe #covid19!", "about #COVID19vaccine", "＃COVID19 wide",
             "#COVID19.", "x#COVID19", "#COVID-19", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(F.coalesce(F.col("text").rlike(COVID19_PATTERN), F.lit(False))).collect()]
    assert got == [True, True, False, False, True, False, False, False]
    tags = [sorted(r[0]) if r[0] is not None else None for r in df.select(hashtags("text")).collect()]
    assert tags[4] == ["#covid19"] and tags[6] == ["#covid"] and tags[5] == [] and tags[3] == []


def test_location_key_strips_unicode_space(spark):
    df = spark.createDataFrame([("  Austin\n",), ("​X",)], "t string")
    assert [r[0] for r in df.select(location_key("t")).collect()] == ["austin", "​x"]


def test_empty_changelog_gives_empty_map(spark):
    empty = spark.createDataFrame([], "key binary, partition int, offset bigint, ts timestamp, value binary")
    latest = counts.latest_per_key(empty).select(F.col("key").cast("string").alias("state"),
                                                 strict_long(F.col("value").cast("string")).alias("count"))
    assert maps.state_map_table(latest, maps.default_state_codes(spark)).count() == 0


def test_search_any_tag(spark):
    posts = spark.createDataFrame([("5", "#MaskUp now"), ("12", "#maskup!"), ("7", "#MaskUpNow"), ("3", None)],
                                  "id string, text string")
    assert [r["id"] for r in tweets.search_posts(posts, "#maskup", 10).collect()] == ["12", "5"]


def test_ancestors_of_a_long_chain_and_a_ring(spark):
    from geopulse.operators import places
    rows = [(f"p{i}", [f"p{i + 1}"] if i < 100 else None, "admin") for i in range(101)]
    rows += [("a", ["b"], "city"), ("b", ["a", "gone"], "city")]
    table = spark.createDataFrame(rows, "id string, contained_within array<string>, place_type string")
    found = {(r["id"], r["ancestor_id"]): r["depth"] for r in places.ancestors(table).collect()}
    assert found == {(f"p{i}", f"p{j}"): j - i for i in range(101) for j in range(i + 1, 101)} | {
        ("a", "b"): 1, ("b", "a"): 1, ("a", "a"): 2, ("b", "b"): 2}
