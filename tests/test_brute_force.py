"""Jobs without reference SQL against plain-Python versions at sf0.01."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from geopulse.plans import feed, geocoder, learning, people, resolved, state_counts, stored
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    """sf0.01, and the small copy with nulls, repeated rows and repeated keys."""
    import os
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def utc(t):
    if t is None:
        return None
    if t.tzinfo is None:
        return t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def test_clean_locations(spark, base):
    expected = []
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        for pos, u in enumerate(brute.users(brute.envelope(r["value"]))):
            loc = brute.as_text(u.get("location")) if isinstance(u, dict) else None
            if loc is not None and loc != "null":
                expected.append((r["partition"], r["offset"], pos, loc))
    got = [tuple(r) for r in state_counts.clean_locations(spark, base).collect()]
    assert sorted(got) == sorted(expected)


def test_included_users(spark, base):
    expected = []
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        env = brute.envelope(r["value"])
        d = brute.data(env)
        for pos, u in enumerate(brute.users(env)):
            uid = brute.as_text(u.get("id"))
            expected.append((r["partition"], r["offset"], pos, brute.as_text(d.get("id")), uid,
                             brute.as_text(u.get("location")),
                             uid is not None and uid == brute.as_text(d.get("author_id"))))
    got = [(r["partition"], r["offset"], r["position"], r["tweet_id"], r["user_id"], r["location"], r["is_author"])
           for r in feed.included_users(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_control_frames(spark, base):
    expected = {}
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        env = brute.envelope(r["value"])
        if env is not None and "disconnect" in env:
            d = env["disconnect"] if isinstance(env["disconnect"], dict) else {}
            code = d.get("code")
            code = code if isinstance(code, int) and not isinstance(code, bool) else None
            expected[(r["partition"], r["offset"])] = (code, d.get("reason"), code in (2, 5, 6, 7))
    got = {(r["partition"], r["offset"]): (r["code"], r["reason"], r["fatal"])
           for r in feed.control_frames(spark, base).collect()}
    assert got == expected


def test_dedup_and_late_arrivals(spark, base):
    first, deliveries = {}, collections.Counter()
    late = {}
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        d = brute.data(brute.envelope(r["value"]))
        tid = brute.as_text(d.get("id"))
        if tid is None:
            continue
        deliveries[tid] += 1
        k = (utc(r["ts"]), r["partition"], r["offset"])
        if tid not in first or k < first[tid]:
            first[tid] = k
        created = brute.iso(d.get("created_at"))
        if created is not None and (utc(r["ts"]) - created).total_seconds() > 3600:
            late[(r["partition"], r["offset"])] = round((utc(r["ts"]) - created).total_seconds(), 6)
    got = {r["tweet_id"]: ((utc(r["ts"]), r["partition"], r["offset"]), r["deliveries"])
           for r in feed.dedup_feed_tweets(spark, base).collect()}
    assert got == {t: (first[t], deliveries[t]) for t in first}
    got_late = {(r["partition"], r["offset"]): round(r["lag_seconds"], 6)
                for r in feed.late_arrivals(spark, base).collect()}
    assert got_late == late


def test_author_sessions(spark, base):
    first = {}
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        d = brute.data(brute.envelope(r["value"]))
        tid = brute.as_text(d.get("id"))
        if tid is None:
            continue
        k = (utc(r["ts"]), r["partition"], r["offset"])
        if tid not in first or k < first[tid][0]:
            first[tid] = (k, brute.as_text(d.get("author_id")), brute.iso(d.get("created_at")))
    per_author = collections.defaultdict(list)
    for _, author, created in first.values():
        if author is not None and created is not None:
            per_author[author].append(created)
    expected = set()
    gap = dt.timedelta(minutes=30)
    for author, times in per_author.items():
        times.sort()
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                expected.add((author, start, last + gap, n))
                start, last, n = t, t, 1
        expected.add((author, start, last + gap, n))
    got = {(r["author_id"], utc(r["session_start"]), utc(r["session_end"]), r["posts"])
           for r in feed.author_sessions(spark, base).collect()}
    assert got == expected


def test_top_authors(spark, base):
    got = feed.top_authors(spark, base).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    posts = [r["posts"] for r in got]
    assert posts == sorted(posts, reverse=True)
    assert all(abs(r["share"] - r["posts"] / (got[0]["posts"] / got[0]["share"])) < 1e-12 for r in got)


def test_resolved_trends(spark, base):
    rows = brute.resolved_rows(base)
    daily = collections.Counter((utc(r["event_time"]).date(), r["state"]) for r in rows)
    got = {(r["day"], r["state"]): r["count"] for r in resolved.daily_state_counts(spark, base).collect()}
    assert got == dict(daily)
    fused = collections.Counter(r["state"] for r in rows)
    cum = resolved.cumulative_state_counts(spark, base).collect()
    last = {}
    for r in sorted(cum, key=lambda r: r["day"]):
        last[r["state"]] = r["total"]
    assert last == dict(fused)
    sliding = resolved.sliding_state_trend(spark, base).groupBy("state").agg(F.sum("count").alias("n")).collect()
    assert {r["state"]: r["n"] for r in sliding} == {s: 7 * n for s, n in fused.items()}
    users = collections.defaultdict(set)
    for r in rows:
        if r["user_id"] is not None:
            users[r["state"]].add(r["user_id"])
    got_users = {r["state"]: (r["users"], r["rows"]) for r in resolved.distinct_users_per_state(spark, base).collect()}
    assert got_users == {s: (len(users[s]), fused[s]) for s in fused}
    approx = {r["state"]: (r["users_estimate"], r["rows"])
              for r in resolved.approx_distinct_users_per_state(spark, base).collect()}
    assert set(approx) == set(fused)
    assert all(abs(e - len(users[s])) <= 0.15 * len(users[s]) and n == fused[s] for s, (e, n) in approx.items())


def test_state_lang_cube_and_rank(spark, base):
    rows = brute.resolved_rows(base)
    cube = {(r["state"], r["lang"], r["all_states"], r["all_langs"]): r["count"]
            for r in resolved.state_lang_cube(spark, base).collect()}
    exp = collections.Counter()
    for r in rows:
        exp[(r["state"], r["lang"], False, False)] += 1
        exp[(r["state"], None, False, True)] += 1
        exp[(None, r["lang"], True, False)] += 1
        exp[(None, None, True, True)] += 1
    assert cube == dict(exp)
    for r in resolved.state_rank_daily(spark, base).collect():
        assert r["rank"] >= 1


def test_exactly_once_at_most_fused(spark, base):
    fused = {r["state"]: r["count"] for r in state_counts.state_counts(spark, base).collect()}
    once = {r["state"]: r["count"] for r in resolved.exactly_once_state_counts(spark, base).collect()}
    assert set(once) <= set(fused) and all(once[s] <= fused[s] for s in once)


def test_profile_history(spark, base):
    snaps = {}
    for p in brute.table(base, "profiles"):
        snaps[(p["user_id"], p["observed_at"])] = p["location"]
    per_user = collections.defaultdict(list)
    for (u, t), loc in snaps.items():
        per_user[u].append((t, loc))
    expected = set()
    for u, items in per_user.items():
        items.sort()
        runs = []
        for t, loc in items:
            if runs and runs[-1][1] == loc:
                runs[-1][2] += 1
            else:
                runs.append([t, loc, 1])
        for i, (t, loc, n) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            expected.add((u, loc, utc(t), utc(nxt), n))
    got = {(r["user_id"], r["location"], utc(r["valid_from"]), utc(r["valid_to"]), r["snapshots"])
           for r in people.profile_location_history(spark, base).collect()}
    assert got == expected


def test_place_ancestors(spark, base):
    places = brute.table(base, "places")
    ids = {p["id"]: p["place_type"] for p in places}
    parents = {p["id"]: {c for c in (p["contained_within"] or []) if c is not None and c in ids} for p in places}
    expected = set()
    for start in ids:
        depth, frontier, seen = 1, set(parents[start]), {}
        while frontier:
            for a in frontier:
                seen.setdefault(a, depth)
            frontier = {q for a in frontier for q in parents[a]} - set(seen)
            depth += 1
        expected |= {(start, a, d, ids[a]) for a, d in seen.items()}
    got = {tuple(r) for r in people.place_ancestors(spark, base).collect()}
    assert got == expected


def test_points_and_nearest(spark, base):
    posts = [p for p in brute.current_posts(base)
             if p["lon"] is not None and p["lat"] is not None and -180 <= p["lon"] <= 180 and -90 <= p["lat"] <= 90]
    places = brute.table(base, "places")
    boxes = [(p["id"], p["place_type"], brute.bbox(p["geo"])) for p in places]
    boxes = [b for b in boxes if b[2] is not None]
    inside = collections.Counter()
    for p in posts:
        for pid, ptype, (w, s, e, n) in boxes:
            if w <= p["lon"] <= e and s <= p["lat"] <= n:
                inside[(pid, ptype)] += 1
    got = {(r["place_id"], r["place_type"]): r["posts"] for r in people.points_in_place_bbox(spark, base).collect()}
    assert got == dict(inside)
    cities = [(pid, (w + e) / 2, (s + n) / 2) for pid, ptype, (w, s, e, n) in boxes if ptype == "city"]
    expected = {}
    for p in posts:
        best = min((brute.haversine(p["lat"], p["lon"], la, lo), cid) for cid, lo, la in cities)
        expected[p["id"]] = (best[1], best[0])
    got_near = {r["id"]: (r["place_id"], r["distance_km"]) for r in people.nearest_city(spark, base).collect()}
    assert set(got_near) == set(expected)
    for pid, (cid, d) in expected.items():
        assert got_near[pid][0] == cid and math.isclose(got_near[pid][1], d, rel_tol=1e-9, abs_tol=1e-9)


def test_heavy_hitters_and_samples(spark, base):
    recs = brute.distinct_records(brute.table(base, "location_log"))
    n = len(recs)
    freq = collections.Counter(r["value"].decode("utf-8", "replace") for r in recs)
    got = {r["location"]: r["records_estimate"] for r in geocoder.heavy_hitter_locations(spark, base).collect()}
    assert {t for t, c in freq.items() if c >= 0.01 * n} <= set(got)
    assert all(freq[t] >= 0.009 * n and abs(freq[t] - e) <= 0.001 * n for t, e in got.items())
    feed_n = len(brute.distinct_records(brute.table(base, "feed_log")))
    sample = feed.sample_feed(spark, base).collect()
    assert abs(len(sample) - 0.01 * feed_n) <= 4 * math.sqrt(0.01 * feed_n) + 1
    assert len({(r["partition"], r["offset"]) for r in sample}) == len(sample)
    again = feed.sample_feed(spark, base).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))


def test_stratified_sample(spark, base):
    posts = brute.current_posts(base)
    per_lang = collections.Counter(p["lang"] for p in posts)
    lang_of = {p["id"]: p["lang"] for p in posts}
    rows = stored.stratified_lang_sample(spark, base).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    got = collections.Counter(r["lang"] for r in rows)
    assert got == {lang: min(100, n) for lang, n in per_lang.items()}
    assert all(lang_of[r["id"]] == r["lang"] for r in rows)


def test_quantiles_have_close_ranks(spark, base):
    lengths = collections.defaultdict(list)
    for p in brute.current_posts(base):
        if p["text"] is not None:
            lengths[p["lang"]].append(len(p["text"]))
    for r in stored.approx_text_length_quantiles(spark, base).collect():
        vals = sorted(lengths[r["lang"]])
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vals
            lo, hi = vals.index(v) + 1, len(vals) - vals[::-1].index(v)
            target = q * len(vals)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(vals) + 1


def test_cooccurrence_and_retweets(spark, base):
    import re
    posts = [p for p in brute.current_posts(base) if p["text"] is not None]
    pairs = collections.Counter()
    for p in posts:
        tags = sorted({"#" + t.lower() for t in re.findall(r"(?:^|(?<=[^\w]))#(\w+)", p["text"])})
        for i in range(len(tags)):
            for j in range(i + 1, len(tags)):
                pairs[(tags[i], tags[j])] += 1
    got = {(r["tag_a"], r["tag_b"]): r["posts"] for r in stored.hashtag_cooccurrence(spark, base).collect()}
    assert got == dict(pairs)
    bases = collections.defaultdict(lambda: [0, 0])
    for p in posts:
        b = re.sub(r"^(RT @[^ \t\n\x0b\x0c\r]+: )+", "", p["text"])
        b = " ".join(x for x in re.split(f"[{brute.WS}]+", b) if x).lower()
        bases[b][0] += 1
        bases[b][1] += p["text"].startswith("RT @")
    got_rt = {r["base"]: (r["posts"], r["retweets"]) for r in stored.retweet_groups(spark, base).collect()}
    assert got_rt == {b: tuple(v) for b, v in bases.items() if v[0] >= 2}


def _homes(base):
    resolve = brute.resolver(base)
    latest = {}
    for p in brute.table(base, "profiles"):
        if p["user_id"] not in latest or p["observed_at"] > latest[p["user_id"]]["observed_at"]:
            latest[p["user_id"]] = p
    homes = {}
    for u, p in latest.items():
        res = resolve(p["location"]) if p["location"] is not None else None
        homes[u] = (p["location"], res[0] if res else None, res[1] if res else None)
    return homes


def test_home_state_joins(spark, base):
    homes = _homes(base)
    got = {r["user_id"]: (r["location"], r["state"], r["country"])
           for r in people.author_home_state(spark, base).collect()}
    assert got == homes
    posts = brute.current_posts(base)
    by = collections.Counter()
    for p in posts:
        h = homes.get(p["author_id"])
        if h and h[1] is not None:
            by[(h[1], p["lang"])] += 1
    totals = collections.Counter()
    for (st, _), n in by.items():
        totals[st] += n
    got_lang = {(r["state"], r["lang"]): (r["posts"], round(r["share"], 12))
                for r in people.lang_by_state(spark, base).collect()}
    assert got_lang == {k: (n, round(n / totals[k[0]], 12)) for k, n in by.items()}
    import re
    tags = collections.Counter()
    for p in posts:
        h = homes.get(p["author_id"])
        if h and h[1] is not None and p["text"] is not None:
            for t in {"#" + t.lower() for t in re.findall(r"(?:^|(?<=[^\w]))#(\w+)", p["text"])}:
                tags[(h[1], t)] += 1
    per_state = collections.defaultdict(list)
    for (st, t), n in tags.items():
        per_state[st].append((-n, t))
    expected = {}
    for st, items in per_state.items():
        for rank, (neg, t) in enumerate(sorted(items)[:5], 1):
            expected[(st, rank)] = (t, -neg)
    got_top = {(r["state"], r["rank"]): (r["tag"], r["posts"])
               for r in people.top_hashtags_per_state(spark, base).collect()}
    assert got_top == expected


def test_place_countries(spark, base):
    places = {p["id"]: p for p in brute.table(base, "places")}
    homes = _homes(base)
    per_country = collections.defaultdict(lambda: [0, set()])
    agree = collections.Counter()
    for p in brute.current_posts(base):
        if p["place_id"] is None:
            continue
        pl = places.get(p["place_id"])
        c = pl["country"] if pl else None
        per_country[c][0] += 1
        if pl:
            per_country[c][1].add(p["place_id"])
        h = homes.get(p["author_id"])
        if pl and pl["country"] is not None and h and h[1] is not None:
            agree[(pl["country"], h[2])] += 1
    got = {r["country"]: (r["posts"], r["places"]) for r in people.posts_per_place_country(spark, base).collect()}
    assert got == {c: (v[0], len(v[1])) for c, v in per_country.items()}
    got_agree = {(r["place_country"], r["home_country"]): (r["posts"], r["agree"])
                 for r in people.place_vs_profile_country(spark, base).collect()}
    assert got_agree == {k: (n, k[0] == k[1]) for k, n in agree.items()}


def test_expand_tweets(spark, base):
    snaps = collections.defaultdict(dict)
    for p in brute.table(base, "profiles"):
        snaps[p["user_id"]][p["observed_at"]] = p
    places = {p["id"]: p for p in brute.table(base, "places")}
    expected = {}
    for post in brute.current_posts(base):
        s = snaps.get(post["author_id"], {})
        chosen = None
        if s:
            times = sorted(s)
            if post["created_at"] is not None:
                before = [t for t in times if t <= post["created_at"]]
                chosen = s[before[-1]] if before else None
            if chosen is None:
                chosen = s[times[0]]
        pl = places.get(post["place_id"]) if post["place_id"] is not None else None
        expected[post["id"]] = (post["text"], post["author_id"],
                                chosen["username"] if chosen else None, chosen["name"] if chosen else None,
                                chosen["location"] if chosen else None, post["place_id"],
                                pl["full_name"] if pl else None, pl["country"] if pl else None,
                                pl["place_type"] if pl else None)
    got = {r["id"]: tuple(r)[1:] for r in people.expand_tweets(spark, base).collect()}
    assert got == expected


def test_rule_match_audit(spark, base):
    import re
    pat = re.compile(r"(?i)(^|[^\w])#covid19($|[^\w])")
    covid_ids = {r["rule_id"] for r in brute.table(base, "feed_rules") if pat.search(r["value"])}
    audit = collections.Counter()
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        env = brute.envelope(r["value"])
        d = brute.data(env)
        if brute.as_text(d.get("id")) is None:
            continue
        rules_ = env.get("matching_rules") if isinstance(env.get("matching_rules"), list) else []
        claimed = any(isinstance(x, dict) and isinstance(x.get("id"), int) and x["id"] in covid_ids for x in rules_)
        text = d.get("text")
        actual = isinstance(text, str) and bool(pat.search(text))
        audit[(claimed, actual)] += 1
    got_audit = {(r["claimed"], r["actual"]): r["records"] for r in feed.rule_match_audit(spark, base).collect()}
    assert got_audit == dict(audit)


def test_gazetteer_conflicts(spark, base):
    best = {}
    for h in brute.table(base, "gazetteer"):
        q = h["query"]
        if q not in best or (h["rank"], h["hit_id"]) < best[q][:2]:
            best[q] = (h["rank"], h["hit_id"], h)
    per_key = collections.defaultdict(dict)
    for q, (_, _, h) in best.items():
        addr = h["address"] or []
        st = next((e["value"] for e in addr if e["key"] == "state"), None)
        co = next((e["value"] for e in addr if e["key"] == "country"), None)
        per_key[brute.key(q)][q] = (st, co)
    expected = {k: (len(v), len(set(v.values()))) for k, v in per_key.items()
                if len(v) >= 2 and len(set(v.values())) >= 2}
    got = {r["key"]: (r["spellings"], r["results"]) for r in geocoder.gazetteer_conflicts(spark, base).collect()}
    assert got == expected


def test_geocode_locations(spark, base):
    resolve = brute.resolver(base)
    expected = {}
    for r in brute.distinct_records(brute.table(base, "location_log")):
        res = resolve(r["value"].decode("utf-8", "replace"))
        if res:
            expected[(r["partition"], r["offset"])] = res
    got = {}
    import json
    for r in state_counts.geocode_locations(spark, base).collect():
        assert json.loads(r["value"]) == {"state": r["state"], "country": r["country"]}
        got[(r["partition"], r["offset"])] = (r["state"], r["country"])
    assert got == expected


def test_select_fields_and_quarantine(spark, base):
    import json
    expected, status = {}, {}
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        v = r["value"]
        env = brute.envelope(v)
        d = brute.data(env)
        if env is not None and brute.as_text(d.get("id")) is not None:
            inc = env.get("includes") if isinstance(env.get("includes"), dict) else {}
            us = inc.get("users") if isinstance(inc.get("users"), list) else None
            pid = brute.as_text((d.get("geo") or {}).get("place_id")) if isinstance(d.get("geo"), dict) else None
            pls = inc.get("places") if isinstance(inc.get("places"), list) else []
            pl = next((p for p in pls if isinstance(p, dict) and pid is not None and brute.as_text(p.get("id")) == pid),
                      None)
            expected[(r["partition"], r["offset"])] = (
                brute.as_text(d.get("lang")), brute.as_text(d.get("source")), pid,
                [brute.as_text(u.get("location")) if isinstance(u, dict) else None for u in us] if us is not None else None,
                brute.as_text(pl.get("country")) if pl else None, brute.as_text(pl.get("place_type")) if pl else None,
                json.dumps(pl["geo"], separators=(",", ":")) if pl and pl.get("geo") is not None else None)
        if v is None:
            s = "null_value"
        else:
            try:
                v.decode("utf-8")
                ok8 = True
            except UnicodeDecodeError:
                ok8 = False
            if not ok8:
                s = "bad_encoding"
            elif env is None:
                s = "malformed"
            elif "disconnect" in env:
                s = "control"
            elif not isinstance(d.get("id"), str):
                s = "no_id"
            elif isinstance(env.get("includes"), dict) and "users" in env["includes"] and \
                    env["includes"]["users"] is not None and not isinstance(env["includes"]["users"], list):
                s = "bad_users"
            else:
                s = "ok"
        status[(r["partition"], r["offset"])] = s
    got = {(r["partition"], r["offset"]): (r["lang"], r["source"], r["place_id"], r["user_locations"],
                                           r["place_country"], r["place_type"], r["place_geo"])
           for r in feed.select_tweet_fields(spark, base).collect()}
    assert got == expected
    got_status = {(r["partition"], r["offset"]): r["status"] for r in feed.quarantine_feed_records(spark, base).collect()}
    assert got_status == status


def test_envelopes_and_values(spark, base):
    expected_values, expected_env = {}, {}
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        rid = (r["partition"], r["offset"])
        expected_values[rid] = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        env = brute.envelope(r["value"])
        d = brute.data(env)
        inc = env.get("includes") if env and isinstance(env.get("includes"), dict) else {}
        us = inc.get("users") if isinstance(inc.get("users"), list) else None
        rules = env.get("matching_rules") if env and isinstance(env.get("matching_rules"), list) else None
        ids = None if rules is None else [
            x.get("id") if isinstance(x, dict) and isinstance(x.get("id"), int) and not isinstance(x.get("id"), bool)
            else None for x in rules]
        expected_env[rid] = (brute.as_text(d.get("id")), brute.as_text(d.get("author_id")),
                             brute.as_text(d.get("text")), len(us) if us is not None else None, ids)
    got_values = {(r["partition"], r["offset"]): r["value"] for r in feed.decode_feed_values(spark, base).collect()}
    assert got_values == expected_values
    got_env = {(r["partition"], r["offset"]): (r["tweet_id"], r["author_id"], r["text"], r["n_users"], r["rule_ids"])
               for r in feed.parse_envelopes(spark, base).collect()}
    assert got_env == expected_env


def test_lang_counts_stream(spark, base):
    from geopulse.plans import streams
    expected = collections.Counter()
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        d = brute.data(brute.envelope(r["value"]))
        if brute.as_text(d.get("id")) is not None:
            expected[brute.as_text(d.get("lang"))] += 1
    got = {r["lang"]: r["count"] for r in streams.lang_counts_stream(spark, base).collect()}
    assert got == dict(expected)


def test_daily_ranks(spark, base):
    daily = collections.Counter((utc(r["event_time"]).date(), r["state"]) for r in brute.resolved_rows(base))
    expected = {}
    for (day, st), n in daily.items():
        higher = sum(1 for (d2, _), m in daily.items() if d2 == day and m > n)
        expected[(day, st)] = (n, higher + 1)
    got = {(r["day"], r["state"]): (r["count"], r["rank"]) for r in resolved.state_rank_daily(spark, base).collect()}
    assert got == expected


def test_hourly_windows_are_whole_hours(spark, base):
    from geopulse.plans import streams
    rows = streams.hourly_feed_volume(spark, base).collect()
    posts = sum(1 for r in brute.distinct_records(brute.table(base, "feed_log"))
                if brute.as_text(brute.data(brute.envelope(r["value"])).get("id")) is not None)
    assert rows and sum(r["posts"] for r in rows) <= posts
    for r in rows:
        assert r["window_end"] - r["window_start"] == dt.timedelta(hours=1)
        assert r["window_start"].minute == 0 and r["window_start"].second == 0


def test_inferred_schema_has_the_language(spark, base):
    fields = {r["field"]: r["type"] for r in stored.infer_stored_schema(spark, base).collect()}
    assert fields["lang"] == "string" and fields["id"] == "string" and "geo.place_id" in fields


def _first_deliveries(base):
    first = {}
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        env = brute.envelope(r["value"])
        tid = brute.as_text(brute.data(env).get("id"))
        if tid is None:
            continue
        k = (utc(r["ts"]), r["partition"], r["offset"])
        if tid not in first or k < first[tid][0]:
            first[tid] = (k, env)
    return first


def test_top_authors_exact(spark, base):
    posts = collections.Counter()
    for _, env in _first_deliveries(base).values():
        a = brute.as_text(brute.data(env).get("author_id"))
        if a is not None:
            posts[a] += 1
    total = sum(posts.values())
    ranked = sorted(posts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    expected = [(i, a, n, n / total) for i, (a, n) in enumerate(ranked, 1)]
    got = [(r["rank"], r["author_id"], r["posts"], r["share"]) for r in feed.top_authors(spark, base).collect()]
    assert sorted(got) == expected


def test_exactly_once_exact(spark, base):
    resolve = brute.resolver(base)
    expected = collections.Counter()
    for _, env in _first_deliveries(base).values():
        for u in brute.users(env):
            loc = brute.as_text(u.get("location")) if isinstance(u, dict) else None
            if loc is not None and loc != "null":
                res = resolve(loc)
                if res:
                    expected[res[0]] += 1
    got = {r["state"]: r["count"] for r in resolved.exactly_once_state_counts(spark, base).collect()}
    assert got == dict(expected)


def test_raw_archive_lines(spark, base):
    from geopulse.plans import streams
    expected = collections.Counter(r["value"].decode("utf-8", "replace")
                                   for r in brute.distinct_records(brute.table(base, "feed_log"))
                                   if r["value"] is not None)
    got = collections.Counter(r["value"] for r in streams.raw_archive(spark, base).collect())
    assert got == expected


def test_post_store(spark, base, tmp_path):
    expected = {}
    records = brute.distinct_records(brute.table(base, "feed_log"))
    for r in sorted(records, key=lambda r: (r["ts"], r["partition"], r["offset"])):
        env = brute.envelope(r["value"])
        d = brute.data(env)
        i, author = brute.as_text(d.get("id")), brute.as_text(d.get("author_id"))
        if i is None or i in expected:
            continue
        geo = d.get("geo") if isinstance(d.get("geo"), dict) else {}
        location = next((brute.as_text(u.get("location")) for u in brute.users(env)
                         if isinstance(u, dict) and author is not None and brute.as_text(u.get("id")) == author), None)
        expected[i] = (utc(brute.iso(d.get("created_at"))), author, brute.as_text(d.get("text")),
                       brute.as_text(d.get("lang")), brute.as_text(geo.get("place_id")), location)
    # The first run stores a part of the feed, the second adds the rest, the third nothing.
    path, feed_rows = f"{tmp_path}/posts", feed.feed_records(spark, base)
    early = sorted(r["ts"] for r in records)[len(records) // 2]
    for part in (feed_rows.where(F.col("ts") < F.lit(early)), feed_rows, feed_rows):
        feed.extend_post_store(part, path)
    for store in (feed.read_post_store(spark, path), feed.post_store(spark, base)):
        rows = store.withColumn("created_at", F.unix_micros("created_at")).collect()
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        assert len(rows) == len(expected)
        assert {r["id"]: tuple(r)[1:] for r in rows} == {
            i: (None if v[0] is None else (v[0] - epoch) // dt.timedelta(microseconds=1), *v[1:])
            for i, v in expected.items()}


def test_hashtag_trend_daily(spark, base):
    rows = stored.hashtag_trend_daily(spark, base).collect()
    by_tag = brute.counter(r["tag"] for r in rows for _ in range(r["posts"]))
    undated = stored.current_posts(spark, base).where("created_at is null").select("id", "text")
    from geopulse.operators.stored import post_hashtags
    by_tag.update(r["tag"] for r in post_hashtags(undated).collect())
    assert by_tag == {r["tag"]: r["posts"] for r in stored.hashtag_counts(spark, base).collect()}
    assert len({(r["day"], r["tag"]) for r in rows}) == len(rows)


def test_place_country_mismatch_authors(spark, base):
    country = {p["id"]: p["country"] for p in brute.table(base, "places")}
    homes = {r["user_id"]: r["country"] for r in people.author_home_state(spark, base).collect()}
    seen = collections.defaultdict(list)
    for p in brute.current_posts(base):
        if country.get(p["place_id"]) is not None and homes.get(p["author_id"]) is not None:
            seen[p["author_id"]].append(country[p["place_id"]] != homes[p["author_id"]])
    expected = {(a, homes[a], len(v), sum(v)) for a, v in seen.items() if 2 * sum(v) > len(v)}
    rows = people.place_country_mismatch_authors(spark, base).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_region_moves(spark, base):
    known = {p["id"]: p for p in brute.table(base, "places")}

    def region(place):
        level, seen = {place}, set()
        while level:
            found = [p for p in level if known[p]["place_type"] == "admin"]
            if found:
                return min(found)
            seen |= level
            level = {q for p in level for q in known[p]["contained_within"] or [] if q in known} - seen
        return None

    tracks = collections.defaultdict(list)
    for p in brute.current_posts(base):
        if p["created_at"] is not None and p["place_id"] in known and region(p["place_id"]):
            tracks[p["author_id"]].append((utc(p["created_at"]), p["id"], region(p["place_id"])))
    moves = collections.defaultdict(list)
    for author, track in tracks.items():
        track.sort()
        for (_, _, a), (t, _, b) in zip(track, track[1:]):
            if a != b:
                moves[t.date().replace(day=1), a, b].append(author)
    rows = people.region_moves(spark, base).collect()
    assert {tuple(r) for r in rows} == {(*k, len(v), len(set(v))) for k, v in moves.items()}
    assert len(rows) == len(moves)


def test_author_influence(spark, base):
    edges = set()
    for r in brute.distinct_records(brute.table(base, "feed_log")):
        env = brute.envelope(r["value"])
        author = brute.as_text(brute.data(env).get("author_id"))
        edges |= {(author, brute.as_text(u.get("id"))) for u in brute.users(env) if isinstance(u, dict)}
    edges = {(a, b) for a, b in edges if a is not None and b is not None and a != b}
    accounts = {a for edge in edges for a in edge}
    out, n = brute.counter(a for a, _ in edges), len(accounts)
    score = dict.fromkeys(accounts, 1 / n)
    for _ in range(200):
        idle = sum(score[a] for a in accounts if a not in out)
        new = dict.fromkeys(accounts, 0.15 / n + 0.85 * idle / n)
        for a, b in edges:
            new[b] += 0.85 * score[a] / out[a]
        score = new
    rows = feed.author_influence(spark, base).collect()
    assert {r["user_id"]: r["mentioned_by"] for r in rows} == {a: sum(b == a for _, b in edges) for a in accounts}
    assert {r["user_id"]: r["score"] for r in rows} == pytest.approx(score, rel=1e-3)
    assert sum(r["score"] for r in rows) == pytest.approx(1)


def test_post_topics(spark, base):
    rows = learning.post_topics(spark, base, k=4).collect()
    months = brute.counter(r["month"] for r in rows)
    assert months and set(months.values()) == {4}
    for month in months:
        assert sum(r["share"] for r in rows if r["month"] == month) == pytest.approx(1)
