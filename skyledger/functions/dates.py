"""Report dates and the trailing six-month window."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = _dt.date(2017, 11, 15)
WINDOW_MONTHS = 6


def as_date(value: str | _dt.date | None) -> _dt.date:
    """Normalise a report date given as ``date`` or ISO text; ``None`` means the default."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def cutoff_date(as_of: str | _dt.date | None, months: int = WINDOW_MONTHS) -> _dt.date:
    """``as_of`` minus ``months`` calendar months, the day clamped to the month's length."""
    d = as_date(as_of)
    total = d.year * 12 + (d.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = _dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - _dt.timedelta(days=1)).day
    return _dt.date(year, month, min(d.day, last_day))


def cutoff(as_of: str | _dt.date | None, months: int = WINDOW_MONTHS) -> Column:
    """The window's lower bound as a DATE literal, folded into the plan as a constant."""
    return F.lit(cutoff_date(as_of, months))
