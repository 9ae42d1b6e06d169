"""Reports on states, rules and mentions against plain-Python versions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from geopulse.operators import homes, levels, visitors
from geopulse.plans import people, resolved, stored

from . import brute
from .test_text_jobs import nearest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def home_states(base):
    resolve, latest = brute.resolver(base), {}
    for p in brute.table(base, "profiles"):
        if p["user_id"] not in latest or p["observed_at"] > latest[p["user_id"]]["observed_at"]:
            latest[p["user_id"]] = p
    found = {u: resolve(p["location"]) for u, p in latest.items() if p["location"] is not None}
    return {u: r[0] for u, r in found.items() if r}


def mention_edges(base):
    edges = set()
    for record in brute.table(base, "feed_log"):
        envelope = brute.envelope(record["value"])
        author = brute.as_text(brute.data(envelope).get("author_id"))
        for user in brute.users(envelope):
            other = brute.as_text(user.get("id")) if isinstance(user, dict) else None
            if author is not None and other is not None and author != other:
                edges.add((author, other))
    return edges


def plain_spread(edges, held):
    near, held, rows = defaultdict(set), dict(held), []
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    for step in itertools.count(1):
        gained = {}
        for user in near.keys() - held.keys():
            votes = Counter(held[o] for o in near[user] if o in held)
            if votes:
                state = min(votes, key=lambda s: (-votes[s], s))
                gained[user] = state
                rows.append((user, state, step, votes[state], sum(votes.values())))
        if not gained:
            return rows
        held |= gained


def test_spread_states(spark):
    """Made-up accounts on chains, in rings and apart from all others."""
    rng = random.Random(4)
    edges = {(str(a), str(b)) for a, b in ((rng.randrange(120), rng.randrange(120)) for _ in range(90)) if a != b}
    edges |= {(f"c{i}", f"c{i + 1}") for i in range(6)} | {("x", "y"), ("y", "x")}
    held = {str(i): rng.choice("éaB") for i in range(0, 120, 9)} | {"c0": "a"}
    found = homes.spread_states(spark.createDataFrame(sorted(edges), "source string, target string"),
                                spark.createDataFrame(sorted(held.items()), "user_id string, state string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_spread(edges, held))


def test_mentions_between_states(spark, base):
    held, edges = home_states(base), mention_edges(base)
    assert sorted(map(tuple, people.inferred_home_states(spark, base).collect())) == sorted(plain_spread(edges, held))
    ties = Counter((held[a], held[b]) for a, b in edges if a in held and b in held)
    leaving, reaching = Counter(), Counter()
    for (a, b), n in ties.items():
        leaving[a] += n
        reaching[b] += n
    found = {(r["from_state"], r["to_state"]): r for r in people.state_mention_ties(spark, base).collect()}
    assert {k: r["ties"] for k, r in found.items()} == ties
    for (a, b), r in found.items():
        assert r["strength"] == pytest.approx(r["ties"] * sum(ties.values()) / (leaving[a] * reaching[b]))


def test_rule_counts(spark, base):
    held = home_states(base)
    authors = {p["id"]: held.get(p["author_id"]) for p in brute.current_posts(base)}
    totals = Counter(authors.values())
    expected = Counter((r["rule_id"], authors[r["id"]], r["tag"]) for r in stored.feed_rule_matches(spark, base).collect()
                       if authors[r["id"]])
    found = people.rule_counts_by_state(spark, base).collect()
    assert {(r["rule_id"], r["state"], r["tag"]): r["posts"] for r in found} == expected
    assert all(r["share"] == pytest.approx(r["posts"] / totals[r["state"]]) for r in found)


def test_widened_counts(spark, base):
    resolve, held = brute.resolver(base), home_states(base)
    inferred = {user: state for user, state, *_ in plain_spread(mention_edges(base), held)}
    known = {brute.key(h["query"]) for h in brute.table(base, "gazetteer")}
    users = []
    for record in brute.distinct_records(brute.table(base, "feed_log")):
        for user in brute.users(brute.envelope(record["value"])):
            user = user if isinstance(user, dict) else {}
            users.append((brute.as_text(user.get("id")), brute.as_text(user.get("location"))))
    unknown = {brute.key(place) for _, place in users if place not in (None, "null")} - known
    respelt = defaultdict(set)
    for text, other, _ in nearest({k for k in unknown if len(k) < 60}, known):
        if resolve(other):
            respelt[text].add(resolve(other)[0])
    expected = defaultdict(lambda: [0, 0, 0])
    for user, place in users:
        usable = place not in (None, "null")
        if usable and resolve(place):
            expected[resolve(place)[0]][0] += 1
        elif usable and len(respelt.get(brute.key(place), ())) == 1:
            expected[next(iter(respelt[brute.key(place)]))][1] += 1
        elif user in held or user in inferred:
            expected[held.get(user) or inferred[user]][2] += 1
    found = {r["state"]: r for r in people.widened_state_counts(spark, base).collect()}
    assert {s: [r["located"], r["respelt"], r["inferred"]] for s, r in found.items()} == expected
    assert all(r["total"] == r["located"] + r["respelt"] + r["inferred"] for r in found.values())


def test_returning_users(spark, base):
    seen = defaultdict(set)
    for r in brute.resolved_rows(base):
        if r["user_id"] is not None:
            seen[(r["event_time"].date().replace(day=1), r["state"])].add(r["user_id"])
    found = {(r["month"], r["state"]): r for r in resolved.returning_users_by_state(spark, base).collect()}
    assert set(found) == set(seen)
    for (month, state), users in seen.items():
        before = seen.get(((month - dt.timedelta(days=1)).replace(day=1), state), set())
        row = found[(month, state)]
        assert abs(row["users_estimate"] - len(users)) <= 0.08 * len(users)
        assert abs(row["returning_estimate"] - len(users & before)) <= 0.08 * len(users | before)


def test_summaries_answer_any_span(spark):
    """Made-up users, more than a summary holds exactly."""
    days = [dt.date(2020, 3, d) for d in range(1, 6)]
    rows = spark.range(60000).selectExpr("date_add(date'2020-03-01', cast(id % 5 as int)) as day", "'s' as state",
                                         "cast(id div 2 as string) as user_id")
    summaries = visitors.daily_summaries(rows)
    users = {d: {str(i // 2) for i in range(k, 60000, 5)} for k, d in enumerate(days)}
    first, last = visitors.between(summaries, "2020-03-01", "2020-03-02"), visitors.between(summaries, "2020-03-02", "2020-03-05")
    row = first.join(last.withColumnRenamed("users", "others"), "state").select(
        visitors.number("users").alias("n"), visitors.shared("users", "others").alias("both")).first()
    a, b = users[days[0]] | users[days[1]], set().union(*(users[d] for d in days[1:]))
    assert row["n"] == pytest.approx(len(a), rel=0.08) and abs(row["both"] - len(a & b)) <= 0.08 * len(a | b)


def test_best_cut_equals_all_cuts():
    rng = random.Random(9)
    for _ in range(60):
        counts = [rng.choice((0, 1, 5, 30)) for _ in range(rng.randint(1, 9))]
        n = len(counts)

        def value(breaks):
            spans = list(zip([0, *breaks], [*breaks, n]))
            sums = [(sum(counts[a:b]), b - a) for a, b in spans]
            return sum(s * math.log(s / size) for s, size in sums if s) - 2 * math.log(n) * len(breaks)

        best = max(value(breaks) for k in range(n) for breaks in itertools.combinations(range(1, n), k))
        spans = levels.best_cut(np.array(counts))
        assert spans[0][0] == 0 and spans[-1][1] == n and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert value([a for a, _ in spans[1:]]) == pytest.approx(best)


def test_level_changes(spark, base):
    """Planted changes are found, a flat series has none, and counts add up on real days."""
    start = dt.date(2020, 3, 1)
    rows = [("flat", start + dt.timedelta(days=i), 7) for i in range(200)]
    rows += [("step", start + dt.timedelta(days=i), 5 if i < 60 else 50) for i in range(100) if i != 80]
    found = levels.level_changes(spark.createDataFrame(rows, "state string, day date, count bigint")).collect()
    assert [tuple(r)[1:4] for r in found if r["state"] == "flat"] == [(start, start + dt.timedelta(days=199), 1400)]
    assert start + dt.timedelta(days=60) in {r["first_day"] for r in found if r["state"] == "step"}
    totals = Counter(r["state"] for r in brute.resolved_rows(base))
    segments = defaultdict(int)
    for r in resolved.state_trend_segments(spark, base).collect():
        segments[r["state"]] += r["count"]
        assert r["daily_mean"] == pytest.approx(r["count"] / ((r["last_day"] - r["first_day"]).days + 1))
    assert segments == totals
