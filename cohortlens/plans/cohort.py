"""Spans of the asthma cohort's register data: registrations, episodes, smoking and vaccinations.

Each function turns one input table into rows of (patient, ``first_week``, ``last_week``) and what
they say about the patient in those weeks, for ``plans.patient_weeks`` to merge. A patient is the
pair (practice_id, patient_id). Spans are split where what follows from them changes: a patient's age band,
or whether an episode is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import day_offset, floor_div7
from cohortlens.functions.codes import birthday, folded, smoking_rank
from cohortlens.operators.temporal import (
    WeekSet,
    asof_weeks,
    split_spans,
    week_ending_from,
    week_span,
    weeks_covered,
    weeks_overlapped,
)
from cohortlens.plans.patient_weeks import PATIENT, gather_records, pack_person
from cohortlens.spec import AGE_BANDS, ASTHMA_GROUP

SPAN = [*PATIENT, "first_week", "last_week"]


def registration_spans(registrations: DataFrame, weeks: WeekSet) -> DataFrame:
    """Weeks a patient is registered in, with birth date and sex; all weeks of an opted-out patient.

    A spell covers week w when it starts on or before the lookback start and ends (if at all) on
    or after the Sunday. Spells without a birth date say nothing. With several covering spells, the
    least (birth date, sex) counts.
    """
    opted = registrations.where(F.col("opted_out")).select(
        *PATIENT, F.lit(weeks.lo).alias("first_week"), F.lit(weeks.hi).alias("last_week"),
        F.lit(True).alias("opted_out"),
    ).where("first_week <= last_week")
    spells = registrations.where("birth_date IS NOT NULL AND start_date IS NOT NULL")
    covered = weeks_covered(spells, weeks, F.col("start_date"), F.col("end_date"),
                            start_lag_days=weeks.lookback_days)
    ages = [week_ending_from(birthday(F.col("birth_date"), lowest), weeks) for _, lowest, _ in AGE_BANDS]
    people = split_spans(covered, *ages).select(*SPAN, pack_person(F.col("birth_date"), F.col("sex")).alias("person"))
    return people.unionByName(opted, allowMissingColumns=True)


def episode_spans(episodes: DataFrame, weeks: WeekSet) -> DataFrame:
    """Weeks that an asthma episode overlaps, with its start.

    A patient-week is prevalent when any episode overlaps it, and incident when the earliest of these
    started within [lookback start, week end]. Episodes that ended before the week are ignored, so a
    relapse counts as new.
    """
    asthma = episodes.where(
        (folded(F.col("risk_group")) == ASTHMA_GROUP) & (F.col("start_date") <= F.col("end_date")))
    overlapping = weeks_overlapped(asthma, weeks, F.col("start_date"), F.col("end_date"))
    known = floor_div7(day_offset(F.col("start_date"), weeks.base) + weeks.lookback_days) + 1
    return split_spans(overlapping, known).select(*SPAN, F.col("start_date").alias("episode_start"))


def smoking_day_rank(smoking: DataFrame) -> DataFrame:
    """One ranked status per patient and day; the most active recognised status wins."""
    ranked = smoking.select(*PATIENT, "status_date", smoking_rank(F.col("status")).alias("rank"))
    return ranked.where(F.col("rank").isNotNull() & F.col("status_date").isNotNull()).groupBy(
        *PATIENT, "status_date"
    ).agg(F.min("rank").alias("day_rank"))


def smoking_spans(smoking: DataFrame, weeks: WeekSet) -> DataFrame:
    """Smoking status by the latest ranked day on or before the lookback start.

    A non-smoker day becomes ex-smoker when an earlier day ranked active or ex-smoker. Patients
    with no ranked day by then have no span and are of unknown status.
    """
    history = Window.partitionBy(*PATIENT).orderBy("status_date").rowsBetween(Window.unboundedPreceding, -1)
    smoked_before = F.coalesce(F.bool_or(F.col("day_rank").isin(1, 3)).over(history), F.lit(False))
    status = F.when((F.col("day_rank") == 2) & smoked_before, 3).otherwise(F.col("day_rank"))
    days = smoking_day_rank(gather_records(smoking)).withColumn("smoking", status)
    return asof_weeks(days, weeks, PATIENT, "status_date", -weeks.lookback_days).select(*SPAN, "smoking")


def vaccination_spans(vaccinations: DataFrame, weeks: WeekSet) -> DataFrame:
    """All weeks from the one holding a dose on: a dose on or before the week's end."""
    doses = vaccinations.where("vaccination_date IS NOT NULL")
    lo = week_ending_from(F.col("vaccination_date"), weeks)
    return week_span(doses, weeks, lo, F.lit(weeks.hi)).select(*SPAN, F.lit(True).alias("vaccinated"))
