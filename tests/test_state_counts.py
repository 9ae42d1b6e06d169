"""The state count: batch, fused stream and staged stream agree, and match a
brute-force count written in plain Python."""

import collections
import json

import pyarrow.parquet as pq

from geopulse.plans import state_counts as sc


def brute_force_state_counts(base_dir):
    feed = pq.read_table(f"{base_dir}/feed_log.parquet").to_pylist()
    hits = pq.read_table(f"{base_dir}/gazetteer.parquet").to_pylist()
    best = {}
    for h in hits:
        key = h["query"].strip().lower()
        if key not in best or (h["rank"], h["hit_id"]) < best[key][:2]:
            best[key] = (h["rank"], h["hit_id"], h)

    def resolve(text):
        if text not in best:
            return None
        address = best[text][2]["address"] or []
        state = next((e["value"] for e in address if e["key"] == "state"), None)
        country = next((e["value"] for e in address if e["key"] == "country"), None)
        return state if state is not None and country is not None else None

    seen, counts = set(), collections.Counter()
    for rec in feed:
        rid = (rec["partition"], rec["offset"])
        if rid in seen or rec["value"] is None:
            continue
        seen.add(rid)
        try:
            env = json.loads(rec["value"].decode("utf-8", "replace"))
        except ValueError:
            continue
        users = (env.get("includes") or {}).get("users") if isinstance(env, dict) else None
        if not isinstance(users, list):
            continue
        for user in users:
            loc = user.get("location") if isinstance(user, dict) else None
            if loc is None:
                continue
            loc = loc if isinstance(loc, str) else json.dumps(loc)
            if loc == "null":
                continue
            state = resolve(loc.strip().lower())
            if state is not None:
                counts[state] += 1
    return sorted(counts.items())


def as_pairs(df):
    return sorted((r["state"], r["count"]) for r in df.collect())


def test_batch_matches_brute_force(spark, sf01):
    assert as_pairs(sc.state_counts(spark, sf01)) == brute_force_state_counts(sf01)


def test_fused_equals_staged_equals_batch(spark, sf001):
    batch = as_pairs(sc.state_counts(spark, sf001))
    assert as_pairs(sc.state_counts_fused(spark, sf001)) == batch
    assert as_pairs(sc.state_counts_staged(spark, sf001)) == batch
    assert batch
