"""Column functions that normalise codes and free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.spec import AGE_BANDS, SMOKING_RANKS


def folded(label: Column) -> Column:
    """Label compared without case and trailing spaces."""
    return F.lower(F.rtrim(label))


def smoking_rank(status: Column) -> Column:
    """Rank of a recorded smoking status; NULL for unrecognised text."""
    key = folded(status)
    expr = None
    for label, rank in SMOKING_RANKS:
        expr = (F.when(key == label, F.lit(rank)) if expr is None
                else expr.when(key == label, F.lit(rank)))
    return expr


def local_code_key(local_code: Column) -> Column:
    """Supplier-local drug code as matched: trailing spaces removed, case kept."""
    return F.rtrim(local_code)


def product_code_key(product_code: Column) -> Column:
    """National product code as a canonical decimal string, or NULL.

    Only a whole number written in decimal digits (after trimming spaces) is a code; blank text,
    ``n/a`` and ``123.0``-style values never match.
    """
    text = F.trim(product_code)
    value = F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    return value.cast("string")


def age_in_years(birth: Column, on: Column) -> Column:
    """Completed years from ``birth`` to ``on``; a 29 February birthday counts from 1 March."""
    def yyyymmdd(d: Column) -> Column:
        return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)

    return F.floor((yyyymmdd(on) - yyyymmdd(birth)) / 10000).cast("int")


def birthday(birth: Column, years: int) -> Column:
    """The first day on which ``age_in_years`` is ``years``."""
    # Adding months takes 29 February back to the 28th; the second date takes it on to 1 March.
    return F.greatest(F.add_months(birth, 12 * years), F.date_add(F.add_months(F.date_sub(birth, 1), 12 * years), 1))


def age_band(age: Column) -> Column:
    expr = None
    for label, low, high in AGE_BANDS:
        cond = (age >= low) if high is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
