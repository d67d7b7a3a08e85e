"""Column expressions for the date and time text found in bank, card, till and payroll exports.

Exports mix ISO dates with US-style dates and carry a small share of malformed text. A value is a
date only when it matches one of the accepted patterns exactly and names a real day; everything
else becomes null instead of failing the job, so a later audit can count what was lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date patterns, tried in this order: ISO with two-digit month and day, then US month/day/year
# with one- or two-digit month and day and a four-digit year.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "M/d/yyyy")

# The exact shape of each format's text: the parser alone would take signs and extra zeros.
DATE_SHAPES = {
    "yyyy-MM-dd": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "M/d/yyyy": r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
}

# A clock time is H:mm:ss or HH:mm:ss with hour 0-23 and minute and second 0-59.
CLOCK_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse date text strictly: the first accepted format that yields a real day wins, else null.

    ``try_to_date`` never raises under ANSI mode and rejects padding, time parts and impossible
    days such as 2/30, so no value can stop a job.
    """
    col = _col(c)
    return F.coalesce(*[F.when(col.rlike(DATE_SHAPES[fmt]), F.try_to_date(col, fmt)) for fmt in formats])


def month_key(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date; null for a null date."""
    return F.date_format(_col(d), "yyyy-MM")


def date_key(d: Column | str, start: str, end: str) -> Column:
    """Integer ``yyyyMMdd`` key of a date inside the calendar bounds (inclusive), else null.

    Equivalent to a lookup in a dense calendar dimension, without a join.
    """
    col = _col(d)
    key = F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)
    return F.when(col.between(F.lit(start).cast("date"), F.lit(end).cast("date")), key)


def first_day_of_month(mk: Column | str) -> Column:
    """The first day of a ``yyyy-MM`` month key as a date; null for a null key."""
    return F.try_to_date(F.concat(_col(mk), F.lit("-01")), "yyyy-MM-dd")


def clock_parts(c: Column | str) -> tuple[Column, Column]:
    """Hour and zero-padded ``HH:mm:ss`` text of a clock-time string.

    Both are null unless the text is H:mm:ss or HH:mm:ss with hour 0-23 and minute and second 0-59.
    """
    col = _col(c)
    valid = col.rlike(CLOCK_PATTERN)
    return F.when(valid, F.substring_index(col, ":", 1).try_cast("int")), F.when(valid, F.lpad(col, 8, "0"))


def is_valid_clock(c: Column | str) -> Column:
    """True when a clock-time string is a valid H:mm:ss or HH:mm:ss time; false for null or bad text."""
    hour, _ = clock_parts(c)
    return F.coalesce(hour.isNotNull(), F.lit(False))
