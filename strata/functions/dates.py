"""Date expressions: integer dates, repair reasons, months and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.keys import ColumnLike, col

def int_date_text(c: ColumnLike) -> Column:
    """Decimal text of an integer date, minus sign included."""
    return col(c).cast("string")


def _int_date_parts(v: Column) -> tuple[Column, Column, Column]:
    year = (v / 10000).cast("int")
    month = (v / 100).cast("int") % 100
    day = v % 100
    return year, month, day


def _calendar_date(v: Column) -> Column:
    """The date of a positive 8-digit ``yyyyMMdd`` integer, NULL when it is no real date.

    Integer arithmetic and ``make_date`` (only ever called on a valid date)
    instead of formatting and parsing text: several times faster, and
    independent of the session's ANSI setting.
    """
    year, month, day = _int_date_parts(v)
    plausible = month.between(1, 12) & day.between(1, 31)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= month_end, F.make_date(year, month, day)))


def _eight_characters(v: Column) -> Column:
    # Decimal text of exactly 8 characters, a minus sign counting as one.
    return v.between(10_000_000, 99_999_999) | v.between(-9_999_999, -1_000_000)


def parse_int_date(c: ColumnLike, strict: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL, 0, a decimal text that is not 8 characters long (a minus sign
    counts) and impossible calendar dates (a 30th of February, a negative
    value) give NULL. With ``strict=True`` an 8-character value that is no
    real date raises instead.
    """
    v = col(c)
    parsed = F.when(v > 0, _calendar_date(v))
    if strict:
        parsed = F.when(parsed.isNull(), F.raise_error(F.concat(F.lit("not a date: "), int_date_text(v)))).otherwise(parsed)
    return F.when(v.isNotNull() & (v != 0) & _eight_characters(v), parsed)


def int_date_problem(c: ColumnLike) -> Column:
    """Why ``parse_int_date`` gives NULL: 'null', 'zero', 'bad_length', 'not_a_date'; NULL when valid."""
    v = col(c)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v == 0, F.lit("zero"))
        .when(~_eight_characters(v), F.lit("bad_length"))
        .when((v < 0) | _calendar_date(v).isNull(), F.lit("not_a_date"))
    )


def month_start(c: ColumnLike) -> Column:
    """First day of a date's month."""
    return F.trunc(col(c), "month")


def month_index(c: ColumnLike) -> Column:
    """Months since year 0: year * 12 + month, for month arithmetic."""
    c = col(c)
    return F.year(c) * 12 + F.month(c)


def age_in_years(birth: ColumnLike, on: ColumnLike) -> Column:
    """Whole years from ``birth`` to ``on``; a birthday counts on its date.

    A 29 February birthday counts on 1 March in other years, which is what
    comparing (month, day) pairs gives.
    """
    b, d = col(birth), col(on)
    had_birthday = (F.month(d) > F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) >= F.dayofmonth(b))
    )
    return F.year(d) - F.year(b) - F.when(had_birthday, 0).otherwise(1)
