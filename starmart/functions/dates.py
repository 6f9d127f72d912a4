"""Calendar expressions.

Stamps are ``timestamp_ntz``: taking their date drops the time of day with no
time-zone shift, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions._col import as_col


def date_from_timestamp(c: "str | Column") -> Column:
    """Calendar date of a stamp (or of a date literal string)."""
    return F.to_date(as_col(c))


def date_diff_days(end: "str | Column", start: "str | Column") -> Column:
    """Calendar days from ``start`` to ``end`` (23:59 to 00:01 next day is 1).

    Negative when ``end`` is earlier; NULL when either side is NULL.
    """
    return F.datediff(F.to_date(as_col(end)), F.to_date(as_col(start))).cast("bigint")


def date_key(c: "str | Column") -> Column:
    """YYYYMMDD integer key of a date: year*10000 + month*100 + day."""
    d = F.to_date(as_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_key_year(key: "str | Column") -> Column:
    return F.floor(as_col(key) / 10000).cast("bigint")


def date_key_month(key: "str | Column") -> Column:
    return F.pmod(F.floor(as_col(key) / 100), F.lit(100)).cast("bigint")


def date_week_sunday(c: "str | Column") -> Column:
    """Week of the year, weeks starting on Sunday, 0 to 53.

    Days before the year's first Sunday are week 0 (the C ``%U`` rule), unlike
    Spark's ISO ``weekofyear``.
    """
    d = as_col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def date_parts(c: "str | Column") -> dict[str, Column]:
    """Year, quarter, month, day of month, day of week (1 = Sunday) and weekend flag."""
    d = as_col(c)
    dow = F.dayofweek(d)
    return {
        "year": F.year(d).cast("bigint"),
        "quarter": F.quarter(d).cast("bigint"),
        "month": F.month(d).cast("bigint"),
        "day_of_month": F.dayofmonth(d).cast("bigint"),
        "day_of_week": dow.cast("bigint"),
        "is_weekend": dow.isin(1, 7),
    }


def date_names(c: "str | Column") -> dict[str, Column]:
    """Full English month and weekday names ('January', 'Sunday')."""
    d = as_col(c)
    return {"month_name": F.date_format(d, "MMMM"), "day_name": F.date_format(d, "EEEE")}


def flag_late(actual: "str | Column", promised: "str | Column") -> Column:
    """True only when both dates exist and the actual date is later; never NULL.

    A delivery later on the promised day is on time, because only dates are
    compared.
    """
    return F.coalesce(F.to_date(as_col(actual)) > F.to_date(as_col(promised)), F.lit(False))
