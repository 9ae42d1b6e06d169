"""Author profiles: current snapshot, location history and home state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.operators import geocode, ordered

PROFILE_COLUMNS = ["user_id", "observed_at", "username", "name", "location", "description",
                   "followers_count", "verified", "created_at"]


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """The most recently observed snapshot per user, fields as they are (a later
    snapshot wins even when its fields are null). Merging new snapshots into
    the table is the same maximum, so late old snapshots never win."""
    others = [c for c in PROFILE_COLUMNS if c not in ("user_id", "observed_at")]
    return (snapshots.groupBy("user_id")
            .agg(F.max(F.struct("observed_at", *others)).alias("p"))
            .select("user_id", "p.*"))


def _month(ts: str):
    return F.year(ts) * 12 + F.month(ts)


def location_history(snapshots: DataFrame) -> DataFrame:
    """One interval per run of equal locations (nulls equal) per user:
    ``user_id, location, valid_from, valid_to, snapshots``.

    Ordered steps run per (user, month) so that a user with very many
    snapshots is spread over tasks.
    """
    snaps = (snapshots.select("user_id", "observed_at", "location")
             .distinct()
             .withColumn("_loc", F.struct("location")))
    with_prev = ordered.previous_value(snaps, ["user_id"], "observed_at", "_loc",
                                       _month("observed_at"), "_prev")
    starts = with_prev.withColumn(
        "_start", F.col("_prev").isNull() | ~F.col("_prev.location").eqNullSafe(F.col("location")))
    tagged = ordered.last_marked(starts, ["user_id"], "observed_at", "_start", "observed_at",
                                 _month("observed_at"), "valid_from")
    intervals = (tagged.groupBy("user_id", "valid_from")
                 .agg(F.count(F.lit(1)).alias("snapshots"),
                      F.min(F.struct("observed_at", "location"))["location"].alias("location")))
    # The next interval's start, found as the previous one in reversed time.
    rev = intervals.withColumn("_neg", -F.unix_micros("valid_from"))
    with_next = ordered.previous_value(rev, ["user_id"], "_neg", "valid_from",
                                       -_month("valid_from"), "valid_to")
    return with_next.select("user_id", "location", "valid_from", "valid_to", "snapshots")


def home_states(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each user's current location resolved to ``state`` and ``country``."""
    resolved = geocode.geocode(current.select("user_id", "location"), "location", lookup)
    return resolved.select("user_id", "location", "state", "country")
