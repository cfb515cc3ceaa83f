"""Asthma patients to call in: what is missing in each one's care at the latest complete week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import day_offset, floor_div7
from cohortlens.operators.temporal import WeekSet, week_span
from cohortlens.plans.cohort import SPAN
from cohortlens.plans.patient_weeks import PATIENT
from cohortlens.plans.study import Study
from cohortlens.spec import PREVENTER, RELIEVERS, REVIEW

LAST_DAYS = {"last_review": (REVIEW,), "last_preventer": (PREVENTER,), "last_reliever": RELIEVERS}
VACCINATION_AGE = 65


def last_day_spans(indicators: DataFrame, weeks: WeekSet) -> DataFrame:
    """Days of reviews and inhalers, for all weeks from theirs on."""
    rows = indicators.where(F.col("category").isin([c for categories in LAST_DAYS.values() for c in categories]))
    week = floor_div7(day_offset(F.col("indicator_date"), weeks.base))
    return week_span(rows, weeks, week, F.lit(weeks.hi)).select(*SPAN, *[
        F.when(F.col("category").isin(list(categories)), F.col("indicator_date")).alias(name)
        for name, categories in LAST_DAYS.items()])


def patient_recall_list(study: Study, inhaler_weeks: int = 12) -> DataFrame:
    """One row per patient and gap: Review, ManagementPlan, PneumococcalVaccine or Preventer.

    A preventer is missing when relievers were issued in the week or the ``inhaler_weeks`` before it, but no
    preventer. ``last_date`` is the day of the last review or preventer, if there was one.
    """
    last = study.all_weeks.subset(study.all_weeks.indices[-1:])
    now = Study(study.spark, study.folder, study.params, week_subset=last, stored_indicators=study.indicators)
    patients = now.cohort_weeks(
        "plans", "reviews", "vaccinations", spans=[last_day_spans(study.indicators, last)],
        extra={name: ("date", F.max) for name in LAST_DAYS})
    since = F.date_sub(last.week_start(), 7 * inhaler_weeks)
    gaps = {
        "Review": (~F.col("reviewed"), F.col("last_review")),
        "ManagementPlan": (F.col("plan_date").isNull(), None),
        "PneumococcalVaccine": ((F.col("age") >= VACCINATION_AGE) & ~F.col("vaccinated"), None),
        "Preventer": ((F.col("last_reliever") >= since)
                      & (F.col("last_preventer").isNull() | (F.col("last_preventer") < since)), F.col("last_preventer")),
    }
    found = F.array_compact(F.array(*[
        F.when(missing, F.struct(F.lit(gap).alias("gap"), (F.lit(None) if day is None else day).cast("date").alias("last_date")))
        for gap, (missing, day) in gaps.items()]))
    return patients.select(*PATIENT, F.explode(found).alias("g")).select(*PATIENT, "g.*")
