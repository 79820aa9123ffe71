"""Date and timestamp helpers that never depend on the session time zone.

Raw exports hold dates as text in several layouts.  Parsing goes through
``try_make_timestamp_ntz`` and ``try_to_date``, so wall-clock values are kept
exactly (no daylight-saving shifts) and impossible dates give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds, as exports write it.
_TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)$"

# Day layouts accepted where a report mixes formats.
DAY_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (padding allowed) to ``timestamp_ntz``.

    Any other text, including blanks and placeholders such as ``00/00/0000``,
    and impossible calendar values give null.
    """
    text = _trim(_col(c).cast("string"))

    def part(i: int) -> Column:
        return F.regexp_extract(text, _TIMESTAMP_TEXT, i)

    return F.when(
        text.rlike(_TIMESTAMP_TEXT),
        F.try_make_timestamp_ntz(
            part(1).cast("int"),
            part(2).cast("int"),
            part(3).cast("int"),
            part(4).cast("int"),
            part(5).cast("int"),
            part(6).cast("decimal(8,6)"),
        ),
    )


def parse_day(c: Column | str, formats: tuple[str, ...] = DAY_FORMATS) -> Column:
    """Text to ``date`` trying each layout in order; null when none fits."""
    text = _trim(_col(c).cast("string"))
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def parse_day_or_timestamp(c: Column | str, formats: tuple[str, ...] = DAY_FORMATS) -> Column:
    """Text holding a day or a ``yyyy-MM-dd HH:mm:ss`` instant, as ``timestamp_ntz``."""
    return F.coalesce(
        parse_timestamp_text(c), parse_day(c, formats).cast("timestamp_ntz")
    )


def midnight(d: Column | str) -> Column:
    """The ``timestamp_ntz`` at 00:00 of a date."""
    return _col(d).cast("date").cast("timestamp_ntz")


def whole_days_between(start_ts: Column | str, end_day: Column | str) -> Column:
    """Whole days elapsed from a timestamp to 00:00 of a day, rounded down.

    Jan 1 10:00 to Jan 8 is 6 days (``datediff`` would say 7).  Negative when the
    day comes first.  Exact integer arithmetic, free of time zones.
    """
    start = _col(start_ts).cast("timestamp_ntz")
    start_day = F.to_date(start)
    has_time = start != start_day.cast("timestamp_ntz")
    return (F.datediff(_col(end_day).cast("date"), start_day) - has_time.cast("int")).cast(
        "int"
    )


def first_day_on_or_after(ts: Column | str) -> Column:
    """The first date whose midnight is at or after ``ts``.

    An instant at 00:00 belongs to its own day; any later time first applies on the
    next day.
    """
    t = _col(ts).cast("timestamp_ntz")
    day = F.to_date(t)
    return F.when(t == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Weekday (Monday 0), English day and month names, month, quarter, ISO week, weekend."""
    day = _col(d).cast("date")
    weekday = F.weekday(day)
    return {
        "day_of_week": weekday.cast("int"),
        "day_name": F.date_format(day, "EEEE"),
        "month": F.month(day).cast("int"),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day).cast("int"),
        "iso_week": F.weekofyear(day).cast("int"),
        "is_weekend": weekday >= 5,
    }


def day_range(start: Column | str, end: Column | str) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive; empty when start > end."""
    s, e = _col(start).cast("date"), _col(end).cast("date")
    return F.when(s <= e, F.sequence(s, e, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )
