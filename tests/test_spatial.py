"""Grid-based spatial joins against brute force on made-up points over the globe."""

import math
import random

from geopulse.operators import spatial


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_sites_everywhere(spark):
    rnd = random.Random(3)
    # Sites cluster in two areas (one across the antimeridian) plus a few near the poles.
    sites = [(f"s{i}", rnd.uniform(-179.9, -170) if i % 2 else rnd.uniform(170, 179.9), rnd.uniform(-10, 10))
             for i in range(40)]
    sites += [("n1", 10.0, 89.5), ("p1", -120.0, -88.0), ("m1", 0.5, 0.5)]
    points = [(f"p{i}", rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(300)]
    points += [("edge1", 180.0, 0.0), ("edge2", -180.0, 5.0), ("pole", 0.0, 90.0), ("south", 33.0, -90.0)]
    sdf = spark.createDataFrame(sites, "site_id string, site_lon double, site_lat double")
    pdf = spark.createDataFrame(points, "id string, lon double, lat double")
    got = {r["id"]: (r["site_id"], r["distance_km"]) for r in spatial.nearest_sites(pdf, sdf).collect()}
    assert set(got) == {p[0] for p in points}
    for pid, lon, lat in points:
        d, sid = min((haversine(lat, lon, sl, so), s) for s, so, sl in sites)
        assert got[pid][0] == sid and math.isclose(got[pid][1], d, rel_tol=1e-9, abs_tol=1e-9)


def test_points_in_boxes(spark):
    rnd = random.Random(5)
    boxes = []
    for i in range(60):
        w, s = rnd.uniform(-180, 170), rnd.uniform(-90, 80)
        boxes.append((f"b{i}", w, s, min(180.0, w + rnd.uniform(0, 30)), min(90.0, s + rnd.uniform(0, 20))))
    points = [(f"p{i}", rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(500)]
    points += [(f"c{i}", b[1], b[2]) for i, b in enumerate(boxes[:10])]
    bdf = spark.createDataFrame(boxes, "place_id string, w double, s double, e double, n double")
    pdf = spark.createDataFrame(points, "id string, lon double, lat double")
    got = {(r["id"], r["place_id"]) for r in spatial.points_in_boxes(pdf, bdf).collect()}
    want = {(p, b) for p, lon, lat in points for b, w, s, e, n in boxes if w <= lon <= e and s <= lat <= n}
    assert got == want


def test_nearest_site_across_the_antimeridian(spark):
    """Few sites, so that the coarse grids decide."""
    sites = spark.createDataFrame([("west", -174.0, 8.0), ("east", 152.0, 8.0)], "site_id string, site_lon double, site_lat double")
    rnd = random.Random(8)
    points = [("p", 170.0, 8.0)] + [(str(i), rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(500)]
    found = spatial.nearest_sites(spark.createDataFrame(points, "id string, lon double, lat double"), sites)
    got = {r["id"]: r["site_id"] for r in found.collect()}
    assert got == {p: min((haversine(lat, lon, 8.0, so), s) for s, so in (("west", -174.0), ("east", 152.0)))[1]
                   for p, lon, lat in points}
