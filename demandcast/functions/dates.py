"""Calendar column expressions.

All of them work on ``TIMESTAMP_NTZ`` or ``DATE`` values, so the session
time zone never changes a result.  Month arithmetic clamps to the last day
of the target month (31 March less one month is 28 February).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a feed date-time: yyyy-MM-dd HH:mm:ss with an optional fraction.
DATETIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"

# A date as written in free text: four digits, then two parts of one or two
# digits, separated by a slash or a hyphen; and the year-month prefix of it.
LOOSE_DATE_PATTERN = r"[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}"
LOOSE_YEAR_MONTH_PATTERN = r"[0-9]{4}[/-][0-9]{1,2}"

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_literal(value: dt.date) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'")


def month_start(ts: Column) -> Column:
    """First day of the value's calendar month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def parse_datetime_text(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` text to ``TIMESTAMP_NTZ``.

    Anything else, including impossible dates such as 30 February or hour
    24, gives null rather than an error or a rolled-over value.
    """
    return F.when(text.rlike(DATETIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_millis_to_ntz(millis: Column) -> Column:
    """UTC wall-clock time of milliseconds since the epoch, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", millis, F.expr(EPOCH_NTZ))


def days_before(day: Column, days: int) -> Column:
    return F.date_sub(day, days)


def months_before(day: Column, months: int) -> Column:
    """Same day ``months`` earlier, clamped to the target month's last day."""
    return F.add_months(day, -months)


def shift_time(ts: Column, amount: int, unit: str) -> Column:
    """``ts`` moved ``amount`` units back (forward when negative).

    ``unit`` is any of YEAR, QUARTER, MONTH, WEEK, DAY, HOUR, MINUTE, SECOND,
    MILLISECOND or MICROSECOND; month-based units clamp to the month's end.
    """
    return F.timestamp_add(unit.upper(), F.lit(-amount), ts)


def previous_week_start(day: Column, weeks: int = 1) -> Column:
    """Monday of the week ``weeks`` before the value's week (weeks run Monday to Sunday)."""
    return F.date_sub(F.trunc(day, "week"), 7 * weeks)


def previous_month_end(day: Column, months: int = 1) -> Column:
    """Last day of the month ``months`` before the value's month."""
    return F.last_day(F.add_months(F.trunc(day, "month"), -months))


def days_in_month(day: Column) -> Column:
    return F.dayofmonth(F.last_day(day))


def quarter_start(day: Column) -> Column:
    return F.trunc(day, "quarter")


def first_loose_date(text: Column) -> Column:
    """Leftmost loose date in the text, unvalidated; empty string when none."""
    return F.regexp_extract(text, LOOSE_DATE_PATTERN, 0)


def first_loose_year_month(text: Column) -> Column:
    """Leftmost loose year-month in the text, unvalidated; empty string when none."""
    return F.regexp_extract(text, LOOSE_YEAR_MONTH_PATTERN, 0)


def format_datetime(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
