"""Calendar buckets: months, Monday and Sunday weeks, October-September seasons, epidemiological weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_

OPEN_END = "9999-12-31"


def month_start(d) -> Column:
    return F.trunc(col_(d), "month")


def monday_week(d) -> Column:
    """Monday on or before the date."""
    return F.trunc(col_(d), "week")


def sunday_week(d) -> Column:
    """Sunday on or before the date (Spark's ``dayofweek`` is 1 for Sunday)."""
    d = col_(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def dow_sunday_zero(d) -> Column:
    """Day number with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(col_(d)) - 1


def season_start_year(week_start) -> Column:
    """Flu season (October to September) of a Sunday week, judged by its Wednesday."""
    mid = F.date_add(col_(week_start), 3)
    return F.when(F.month(mid) >= 10, F.year(mid)).otherwise(F.year(mid) - 1)


def epiweek_sunday(epiweek) -> Column:
    """Sunday starting an epidemiological week ``YYYYWW``; week 1 is the Sunday week holding 4 January."""
    e = col_(epiweek).cast("int")
    jan4 = F.make_date((e / 100).cast("int"), F.lit(1), F.lit(4))
    first = F.date_sub(jan4, F.dayofweek(jan4) - 1)
    return F.date_add(first, (e % 100 - 1) * 7)


def iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` parse of trimmed text; raises on bad input under ANSI mode."""
    return F.to_date(F.trim(col_(c)), "yyyy-MM-dd")


def try_iso_date(c) -> Column:
    """Lenient ``yyyy-MM-dd`` parse: NULL when the text is not a real calendar date."""
    return F.try_to_date(F.trim(col_(c)), "yyyy-MM-dd")


def is_quiet_month(week_start, months=(6, 7, 8, 9)) -> Column:
    """True for weeks starting in the off-season months used for baselines."""
    return F.month(col_(week_start)).isin(*months)
