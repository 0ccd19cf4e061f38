"""Wall-clock time expressions for session timestamps.

Session feeds carry ISO-like text such as ``2021-12-25T07:00:00.000+01:00``.
The business reads them as wall-clock times: characters 1-10 are the date,
characters 12-19 the time of day, and any fraction or UTC offset is ignored.
Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The joined date and time text must look exactly like this before it is cast;
# a plain cast would also accept short forms such as ``2021-12-25 07:00``.
_WALL_CLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT_DATE_TEXT = r"^[0-9]{8}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: str | Column) -> Column:
    """Parse session time text into a ``timestamp_ntz`` wall-clock reading.

    NULL when the text is NULL, too short, or not a valid calendar date with
    a 24-hour time (``2021-02-30`` and ``24:00:00`` are both invalid).
    """
    t = _col(text)
    joined = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))
    return F.when(joined.rlike(_WALL_CLOCK_TEXT), joined.try_cast("timestamp_ntz"))


def whole_seconds(start_ts: str | Column, end_ts: str | Column) -> Column:
    """End minus start in whole seconds; negative when the end is earlier."""
    return F.timestamp_diff("SECOND", _col(start_ts), _col(end_ts))


def text_date(text: str | Column) -> Column:
    """Read the first ten characters as ``yyyy-MM-dd``; NULL when invalid."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(_DATE_TEXT), head.try_cast("date"))


def compact_date(digits: str | Column) -> Column:
    """Read eight digits ``yyyyMMdd`` as a date; NULL when invalid."""
    d = _col(digits)
    iso = F.concat_ws("-", F.substring(d, 1, 4), F.substring(d, 5, 2), F.substring(d, 7, 2))
    return F.when(d.rlike(_COMPACT_DATE_TEXT), iso.try_cast("date"))


def hour_start(ts: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its clock hour."""
    # As text, the wall clock stays; date_trunc would pass through the session time zone.
    return F.concat(F.substring(_col(ts).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def week_start(ts: str | Column) -> Column:
    """Monday on or before the date of ``ts``."""
    return F.date_trunc("week", _col(ts)).cast("date")


def month_start(d: str | Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_col(d).cast("date"), "month")
