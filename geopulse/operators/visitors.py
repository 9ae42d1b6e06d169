"""Distinct users by small mergeable summaries.

A summary (theta sketch) estimates how many distinct users it has seen, is exact
for a few thousand and never larger than some tens of kilobytes. Summaries can be
united and intersected later, so one per state and day answers questions about
any span of days without another look at the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two to this power entries: a standard error of 1.6 percent.
ENTRIES = 12


def daily_summaries(rows: DataFrame, user: str = "user_id") -> DataFrame:
    """``day, state, users`` from rows with ``day``, ``state`` and a user; null users are left out."""
    return (rows.where(F.col(user).isNotNull()).groupBy("day", "state")
            .agg(F.theta_sketch_agg(user, ENTRIES).alias("users")))


def united(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    """One summary for each value of ``keys``, of all users seen in any of theirs."""
    return summaries.groupBy(*keys).agg(F.theta_union_agg("users", ENTRIES).alias("users"))


def between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``state, users`` over a span of days, both ends included."""
    return united(summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))), "state")


def number(users: Column | str) -> Column:
    """Estimated number of users in a summary; 0 for none."""
    return F.coalesce(F.theta_sketch_estimate(users), F.lit(0)).cast("bigint")


def shared(users: Column | str, others: Column | str) -> Column:
    """Estimated number of users that two summaries have in common; 0 if one is missing."""
    return number(F.theta_intersection(users, others))
