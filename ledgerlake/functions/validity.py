"""Strict parsing of the feed's date and time text.

A sale's ``date`` must be a real calendar day written exactly ``yyyy-MM-dd`` and its
``time`` a real time of day written exactly ``HH:mm:ss`` (zero-padded, hour 00-23).
Spark's casts alone are too lenient (a cast to timestamp accepts a bare date, single-digit
fields and fractions), so the exact shape is checked with a regular expression first and
the calendar check is left to ``try_cast``.  The result is a ``timestamp_ntz``: the wall
clock as written, independent of the session time zone and of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes; ``\z`` anchors at the very end so a trailing newline does not pass.  The
# year is four digits other than 0000: the calendar has no year zero.
DATE_PATTERN = r"^(?:[0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_day(date="date") -> Column:
    """The date as ``DateType``, or null unless it is a real day written yyyy-MM-dd."""
    d = _col(date)
    return F.when(d.rlike(DATE_PATTERN), d.try_cast("date"))


def valid_time(time="time") -> Column:
    """True when the text is a real time of day written HH:mm:ss; null for null input."""
    return _col(time).rlike(TIME_PATTERN)


def event_time(date="date", time="time") -> Column:
    """Wall-clock ``timestamp_ntz`` of a date and a time, null unless both are valid.

    A null time never becomes midnight and no zone or daylight-saving shift is applied.
    """
    d, t = _col(date), _col(time)
    shaped = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)
    return F.when(shaped, F.concat(d, F.lit(" "), t).try_cast("timestamp_ntz"))
