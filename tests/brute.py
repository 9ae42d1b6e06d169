"""Plain-Python versions of jobs, written independently of Spark, for tests."""

import collections
import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203),
                               8232, 8233, 8239, 8287, 12288])


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def distinct_records(rows):
    seen, out = set(), []
    for r in rows:
        k = (r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def key(text):
    return text.strip(WS).lower()


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def envelope(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def users(env):
    inc = env.get("includes") if env else None
    us = inc.get("users") if isinstance(inc, dict) else None
    return us if isinstance(us, list) else []


def data(env):
    d = env.get("data") if env else None
    return d if isinstance(d, dict) else {}


def resolver(base):
    best = {}
    for h in table(base, "gazetteer"):
        k = key(h["query"])
        if k not in best or (h["rank"], h["hit_id"]) < best[k][:2]:
            best[k] = (h["rank"], h["hit_id"], h)

    def resolve(text):
        hit = best.get(key(text))
        if hit is None:
            return None
        addr = hit[2]["address"] or []
        st = next((e["value"] for e in addr if e["key"] == "state"), None)
        co = next((e["value"] for e in addr if e["key"] == "country"), None)
        return (st, co) if st is not None and co is not None else None

    return resolve


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")


def iso(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    body = text.rstrip("Z")
    main, _, frac = body.partition(".")
    t = dt.datetime.strptime(main, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return t + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else t


def resolved_rows(base):
    """(record, position, state, country, user_id, lang, event_time, tweet_id) rows."""
    resolve = resolver(base)
    out = []
    for r in distinct_records(table(base, "feed_log")):
        env = envelope(r["value"])
        d = data(env)
        for pos, u in enumerate(users(env)):
            if not isinstance(u, dict):
                continue
            loc = as_text(u.get("location"))
            if loc is None or loc == "null":
                continue
            res = resolve(loc)
            if res:
                t = iso(d.get("created_at")) or r["ts"]
                out.append(dict(partition=r["partition"], offset=r["offset"], position=pos, state=res[0],
                                country=res[1], user_id=as_text(u.get("id")), lang=d.get("lang"),
                                event_time=t, tweet_id=as_text(d.get("id"))))
    return out


def current_posts(base):
    """One row per id: the most retweets (null lowest); ties between differing
    copies go to the greatest row, field by field, nulls lowest."""
    def rank(r):
        coords = ((r["geo"] or {}).get("coordinates") or {}).get("coordinates")
        coords = list(coords) if coords is not None else []
        flat = dict(r, place_id=(r["geo"] or {}).get("place_id"),
                    lon=coords[0] if len(coords) > 0 else None, lat=coords[1] if len(coords) > 1 else None)
        fields = ["created_at", "author_id", "text", "lang", "source", "place_id", "lon", "lat",
                  "possibly_sensitive", "retweet_count"]
        rc = r["retweet_count"] if r["retweet_count"] is not None else -(1 << 63)
        return (rc, *[(0,) if flat[f] is None else (1, flat[f]) for f in fields]), flat

    best = {}
    for r in table(base, "stored_tweets"):
        k, flat = rank(r)
        if r["id"] not in best or k > best[r["id"]][0]:
            best[r["id"]] = (k, flat)
    return [flat for _, flat in best.values()]


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def bbox(geo):
    try:
        g = json.loads(geo) if geo else None
    except ValueError:
        return None
    b = g.get("bbox") if isinstance(g, dict) else None
    if isinstance(b, list) and len(b) == 4 and all(isinstance(x, (int, float)) and not isinstance(x, bool)
                                                    for x in b):
        return b
    return None


def counter(items):
    return collections.Counter(items)
