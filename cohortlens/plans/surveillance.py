"""The weekly respiratory report: how common each infection is, against the same season of earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import day_offset, floor_div7
from cohortlens.functions.numeric import round_double
from cohortlens.operators.temporal import WeekSet, week_span
from cohortlens.plans.cohort import SPAN
from cohortlens.plans.study import Study
from cohortlens.spec import INFECTIONS, Z95

EVERYONE = "All"
PER = 100_000
YEAR_WEEKS = 52
FOUND = {f"infection_{i}": category for i, category in enumerate(INFECTIONS)}


def infection_spans(indicators: DataFrame, weeks: WeekSet) -> DataFrame:
    """The week of each respiratory infection, with a flag for its kind."""
    week = floor_div7(day_offset(F.col("indicator_date"), weeks.base))
    rows = indicators.where(F.col("category").isin(list(INFECTIONS)))
    return week_span(rows, weeks, week, week).select(
        *SPAN, *[F.when(F.col("category") == category, True).alias(name) for name, category in FOUND.items()])


def weekly_cases(patient_weeks: DataFrame) -> DataFrame:
    """Patients and cases of each infection by week and age band, and for all ages together.

    Patient-weeks are counted once, by band. The total is added up from the few rows that leaves.
    """
    by_band = patient_weeks.groupBy("week_idx", "age_band").agg(
        F.count(F.lit(1)).alias("patients"), *[F.count_if(name).alias(name) for name in FOUND])
    both = by_band.withColumn("age_band", F.explode(F.array("age_band", F.lit(EVERYONE))))
    totals = both.groupBy("week_idx", "age_band").agg(*[F.sum(c).alias(c) for c in ("patients", *FOUND)])
    infections = F.explode(F.array(*[
        F.struct(F.lit(category).alias("infection"), F.col(name).alias("cases")) for name, category in FOUND.items()]))
    return totals.select("week_idx", "age_band", "patients", infections.alias("i")).select(
        "week_idx", "age_band", "patients", "i.*")


def against_season(cases: DataFrame, weeks: WeekSet, either_side: int = 2) -> DataFrame:
    """Add each row's rate, the rate expected from earlier years, the alert threshold and the alert.

    The reference is the same infection and band a whole number of 52-week years earlier, with
    ``either_side`` weeks around it. Each row is sent to the later weeks that it is a reference of, which
    makes this an equi-join. Values are rounded last; the alert compares what is shown.
    """
    key = ["infection", "age_band", "week_idx"]
    rated = cases.withColumn("rate", F.col("cases") * F.lit(float(PER)) / F.col("patients"))
    later = [YEAR_WEEKS * year + shift for year in range(1, weeks.n_weeks // YEAR_WEEKS + 2)
             for shift in range(-either_side, either_side + 1)]
    reference = rated.select(
        "infection", "age_band", "rate", F.explode(F.array(*[F.col("week_idx") + n for n in later])).alias("week_idx"),
    ).groupBy(*key).agg(F.avg("rate").alias("expected"), F.stddev_samp("rate").alias("spread"))
    shown = rated.join(reference, key, "left").withColumns({
        "rate": round_double(F.col("rate"), 4), "expected": round_double(F.col("expected"), 4),
        "threshold": round_double(F.col("expected") + F.lit(Z95) * F.col("spread"), 4)})
    return shown.withColumn("alert", F.col("rate") > F.col("threshold"))


def weekly_respiratory_report(study: Study) -> DataFrame:
    """One row per week, infection and age band with registered patients, also where nobody fell ill."""
    weeks = study.weeks
    patients = study.patient_weeks(spans=[infection_spans(study.indicators, weeks)],
                                   extra={name: ("boolean", F.bool_or) for name in FOUND})
    rows = weeks.with_week_columns(against_season(weekly_cases(patients), weeks), "iso_year", "iso_week")
    return rows.select("iso_year", "iso_week", "infection", "age_band", "patients", "cases", "rate", "expected",
                       "threshold", "alert")
