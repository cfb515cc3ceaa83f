"""ISO week column functions.

A week is addressed by ``week_idx``: whole weeks since the Monday of the first study week. Every
week attribute (ISO year and number, ``yyyyww``, Monday, Sunday, lookback start) is plain date
arithmetic on that index, so week membership of a date or an interval is computed without joining
a calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def monday_of(year_week: int) -> dt.date:
    """Monday of ISO week ``yyyyww``."""
    return dt.date.fromisocalendar(year_week // 100, year_week % 100, 1)


def week_start(day: Column) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.date_sub(day, F.weekday(day))


def iso_year(day: Column) -> Column:
    """ISO week-numbering year of ``day``: the calendar year of its week's Thursday."""
    return F.year(F.date_add(week_start(day), 3))


def iso_week(day: Column) -> Column:
    return F.weekofyear(day)


def year_week(day: Column) -> Column:
    return iso_year(day) * 100 + iso_week(day)


def iso_monday(iso_year_col: Column, iso_week_col: Column) -> Column:
    """Monday of ISO week (year, week): week 1 is the week holding 4 January."""
    jan4 = F.make_date(iso_year_col, F.lit(1), F.lit(4))
    return F.date_add(F.date_sub(jan4, F.weekday(jan4)), (iso_week_col - 1) * 7)


def week_exists(iso_year_col: Column, iso_week_col: Column) -> Column:
    """Whether the ISO year has a week of that number; extracts can carry week 0 or a 53rd too many."""
    monday = iso_monday(iso_year_col, iso_week_col)
    return (iso_year(monday) == iso_year_col) & (iso_week(monday) == iso_week_col)


def day_offset(day: Column, base: dt.date) -> Column:
    """Days from ``base`` to ``day``."""
    return F.datediff(day, F.lit(base))


def floor_div7(days: Column) -> Column:
    return F.floor(days / 7).cast("int")


def ceil_div7(days: Column) -> Column:
    return F.ceil(days / 7).cast("int")


def week_columns(idx: Column, base: dt.date, lookback_days: int) -> dict[str, Column]:
    """Calendar attributes of week ``idx``."""
    ws = F.date_add(F.lit(base), idx * 7)
    return {
        "iso_year": iso_year(ws),
        "iso_week": iso_week(ws),
        "year_week": year_week(ws),
        "week_start": ws,
        "week_end": F.date_add(ws, 6),
        "lookback_start": F.date_sub(ws, lookback_days),
    }
