"""Address and coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG).
EARTH_RADIUS_KM = 6371.0088

# Address parts that reports pick out of a geocoder hit.
ADDRESS_KEYS = ("city", "county", "state", "postcode", "country", "country_code")


def address_part(address: Column | str, key: str) -> Column:
    """Value of the first element of a key/value address list whose key equals
    ``key``; null when absent or when the list is null or empty. Repeated keys
    never fail, unlike a map conversion."""
    a = F.col(address) if isinstance(address, str) else address
    return F.get(F.filter(a, lambda e: e["key"] == F.lit(key)), 0)["value"]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def bbox(geo_json: Column | str) -> Column:
    """``struct<w, s, e, n>`` from a GeoJSON text with a four-number ``bbox``,
    else null."""
    g = F.col(geo_json) if isinstance(geo_json, str) else geo_json
    v = F.try_parse_json(g)
    box = F.try_variant_get(v, "$.bbox", "array<variant>")
    numeric = F.forall(box, lambda x: F.schema_of_variant(x).rlike("^(TINYINT|SMALLINT|INT|BIGINT|DOUBLE|FLOAT|DECIMAL)"))
    nums = F.transform(box, lambda x: F.try_variant_get(x, "$", "double"))
    ok = (F.size(box) == 4) & numeric
    return F.when(ok, F.struct(nums[0].alias("w"), nums[1].alias("s"),
                               nums[2].alias("e"), nums[3].alias("n")))
