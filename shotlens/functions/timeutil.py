"""Calendar cutoffs computed once on the driver and passed as literals.

A literal cutoff is constant-folded by Catalyst and pushed into the Parquet
scan as a row-group filter.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def cutoff(as_of: dt.datetime, days: int = 0, months: int = 0, hours: int = 0,
           minutes: int = 0) -> dt.datetime:
    """``as_of`` minus a calendar lookback; month steps clamp at the month end.

    The time of day is kept (a 24-hour clock, so afternoon runs are not shifted).
    """
    t = as_of
    if months:
        y, m = divmod(t.month - 1 - months, 12)
        year, month = t.year + y, m + 1
        day = min(t.day, calendar.monthrange(year, month)[1])
        t = t.replace(year=year, month=month, day=day)
    return t - dt.timedelta(days=days, hours=hours, minutes=minutes)


def to_timestamp_literal(t: dt.datetime) -> Column:
    """A UTC timestamp literal (the session time zone is UTC)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
