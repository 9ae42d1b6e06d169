"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(_MICROS_PER_DAY))
