"""Lenient parsing of text cells into typed values.

Landed files carry every cell as text, and bad cells are common: ``abc`` where a
number belongs, ``2,50`` with a decimal comma, ``31/02/2024``. With ANSI mode on,
plain casts raise on such input, so every parser here returns NULL instead, and
does so with built-in expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits and an optional point followed by digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Day/month/year with one- or two-digit day and month and a four-digit year.
DAY_MONTH_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# A time of day written HH:mm:ss.
TIME_OF_DAY = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text to DOUBLE when it is a plain decimal number after trimming, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.cast("double"))


def parse_int_truncated(c) -> Column:
    """Text to INT, read as a plain decimal number and truncated toward zero."""
    t = F.trim(_col(c))
    ok = t.rlike(PLAIN_NUMBER)
    # Truncate on the text itself so huge values do not overflow a double first.
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(ok, whole.try_cast("int"))


def parse_day_month_year(c) -> Column:
    """``d/M/yyyy`` text to DATE when it names a real calendar day, else NULL."""
    t = _col(c)
    ok = t.rlike(DAY_MONTH_YEAR)
    return F.when(ok, F.try_to_date(t, "d/M/yyyy"))


def date_at_midnight(c) -> Column:
    """A DATE as a zone-less timestamp at midnight, as documents store dates."""
    return F.to_timestamp_ntz(F.date_format(_col(c), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def timestamp_from_parts(date_col, time_col) -> Column:
    """Combine a DATE and ``HH:mm:ss`` text into a zone-less timestamp.

    NULL when either part is NULL, the time is ``\\N`` or it is not a valid time.
    """
    d = _col(date_col)
    t = _col(time_col)
    ok = t.rlike(TIME_OF_DAY)
    h = F.regexp_extract(t, TIME_OF_DAY, 1).try_cast("int")
    m = F.regexp_extract(t, TIME_OF_DAY, 2).try_cast("int")
    s = F.regexp_extract(t, TIME_OF_DAY, 3).try_cast("int")
    return F.when(
        ok & d.isNotNull(),
        F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, m, s),
    )


def drop_date_text(c) -> Column:
    """A delivery folder name (``yyyy-MM-dd``) read as a DATE, NULL if not one."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")
