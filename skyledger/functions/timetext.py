"""Strict parsing of the leg time texts.

Leg times arrive as local wall-clock text ``yyyy-MM-dd HH:mm:ss`` without a
zone. Anything else (empty text, the word ``null``, zero dates such as
``0000-00-00 00:00:00``, impossible dates, other layouts) becomes NULL instead
of failing the job or being guessed at. The result is ``TIMESTAMP_NTZ`` so the
session time zone never shifts a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_TEXT_LENGTH = 19


def _shaped(c: Column) -> Column:
    # The length test rules out a trailing line break, which a regex end anchor would allow.
    return (F.length(c) == TIME_TEXT_LENGTH) & c.rlike(TIME_TEXT_PATTERN)


def is_time_text(c: Column) -> Column:
    """True when ``c`` is a valid ``yyyy-MM-dd HH:mm:ss`` date-time; NULL for NULL."""
    return _shaped(c) & c.try_cast("timestamp_ntz").isNotNull()


def parse_time_text(c: Column) -> Column:
    """``c`` read strictly as ``yyyy-MM-dd HH:mm:ss``; NULL when it is anything else."""
    return F.when(_shaped(c), c.try_cast("timestamp_ntz"))


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock.

    Computed from calendar days and seconds of the day, so the session time
    zone (and its daylight-saving shifts) never enters the difference.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * F.lit(86400) + (_second_of_day(end) - _second_of_day(start)).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(end), F.to_date(start))
