"""Event-time expressions.

Feeds carry event time as ISO-8601 text. A value is usable when it has a date,
a time with an optional fraction of up to six digits, and a zone (``Z`` or
``+hh:mm``/``-hh:mm``); anything else (null, empty, no zone, impossible
dates) is unusable. Months are UTC calendar months, computed from the instant
itself so the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# The exact accepted shape: four-digit year, 'T' separator, up to six
# fraction digits, a zone. Behind this check Spark's built-in string-to-
# timestamp cast parses exactly like ISO_INSTANT_PATTERN (impossible dates
# and times give null) at about half the cost of a pattern parser.
ISO_INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a UTC instant, null when the text is not usable."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_SHAPE), t.try_cast("timestamp"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def month_end(ts: Column | str) -> Column:
    """23:59:59.999999 on the last day of the month of a timestamp."""
    next_day = F.date_add(F.last_day(_col(ts)), 1)
    return F.to_timestamp(next_day) - F.expr("INTERVAL 1 MICROSECOND")


def format_cursor(ts: Column | str) -> Column:
    """An instant as cursor text with six fraction digits and ``Z``."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def month_start_instant(month: str | dt.date) -> dt.datetime:
    """'2023-03' or a date to the first instant of that UTC month."""
    if isinstance(month, str):
        year, mon = (int(p) for p in month[:7].split("-"))
    else:
        year, mon = month.year, month.month
    return dt.datetime(year, mon, 1, tzinfo=dt.timezone.utc)


def next_month(start: dt.datetime) -> dt.datetime:
    """First instant of the month after ``start``'s month."""
    if start.month == 12:
        return start.replace(year=start.year + 1, month=1, day=1)
    return start.replace(month=start.month + 1, day=1)


def month_range(first: str, last: str) -> list[dt.datetime]:
    """First instants of every month from ``first`` to ``last``, both included."""
    cur, end = month_start_instant(first), month_start_instant(last)
    out = []
    while cur <= end:
        out.append(cur)
        cur = next_month(cur)
    return out


def parse_instant(text: str | dt.datetime) -> dt.datetime:
    """A parameter instant ('2023-03-10T00:00:00Z' or aware datetime) in UTC."""
    if isinstance(text, dt.datetime):
        return text.astimezone(dt.timezone.utc)
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def text_window(start: dt.datetime, end: dt.datetime) -> tuple[str, str]:
    """Bounds on raw timestamp text that hold every usable value in [start, end].

    Usable text begins with its local date, at most a day from the UTC date, so
    the string range [start - 1 day, end + 2 days) is a superset that Parquet
    can prune row groups with before the exact filter on the parsed instant.
    """
    lo = (start - dt.timedelta(days=1)).strftime("%Y-%m-%d")
    hi = (end + dt.timedelta(days=2)).strftime("%Y-%m-%d")
    return lo, hi
