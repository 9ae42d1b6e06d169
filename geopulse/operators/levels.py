"""Days on which a series of daily counts moves to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from geopulse.session import ship_package


def best_cut(counts: np.ndarray) -> list[tuple[int, int]]:
    """The series cut into stretches of one level each, as start and end.

    A stretch of L days with total S is worth S ln(S / L), its likelihood under
    a steady rate, and every break costs 2 ln n. The best cut up to each day
    extends the best cut up to an earlier one.
    """
    n = len(counts)
    total = np.r_[0, np.cumsum(counts)].astype(float)
    price = 2 * np.log(n)
    best, cut = np.zeros(n + 1), np.zeros(n + 1, int)
    best[0] = price  # the first stretch follows no break
    for end in range(1, n + 1):
        own = total[end] - total[:end]
        worth = own * np.log(np.where(own > 0, own, 1) / (end - np.arange(end)))
        whole = best[:end] + np.where(own > 0, worth, 0) - price
        cut[end] = whole.argmax()
        best[end] = whole[cut[end]]
    spans, end = [], n
    while end:
        spans.append((int(cut[end]), end))
        end = int(cut[end])
    return spans[::-1]


def _segments(daily: pd.DataFrame) -> pd.DataFrame:
    days = pd.to_datetime(daily["day"])
    series = np.zeros((days.max() - days.min()).days + 1, np.int64)
    series[(days - days.min()).dt.days] = daily["count"]
    rows = [(daily["state"].iloc[0], (days.min() + pd.Timedelta(days=a)).date(), (days.min() + pd.Timedelta(days=b - 1)).date(),
             int(series[a:b].sum()), float(series[a:b].mean())) for a, b in best_cut(series)]
    return pd.DataFrame(rows, columns=["state", "first_day", "last_day", "count", "daily_mean"])


def level_changes(daily: DataFrame) -> DataFrame:
    """``state, first_day, last_day, count, daily_mean`` of each stretch of ``daily(day, state, count)``.

    Missing days count 0. A state's series has one row per day, however large
    the feed, so it fits a task.
    """
    ship_package(daily.sparkSession)
    return daily.select("state", "day", "count").groupBy("state").applyInPandas(
        _segments, "state string, first_day date, last_day date, count bigint, daily_mean double")
