"""Exacerbation episodes: a patient's attacks and steroid courses, joined while they follow each other.

The weekly labels count one exacerbation in each of the five weeks that see it. An episode counts it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.temporal import WeekSet
from cohortlens.plans.features import anchor_links
from cohortlens.plans.patient_weeks import PATIENT, severity_label
from cohortlens.spec import DEFAULT_PARAMS, EXACERBATION, PREDNISOLONE, StudyParams


def week_runs(patient_weeks: DataFrame) -> DataFrame:
    """Runs of successive weeks of each patient: (patient, first_week, last_week)."""
    by_week = Window.partitionBy(*PATIENT).orderBy("week_idx")
    runs = patient_weeks.select(*PATIENT, "week_idx", (F.col("week_idx") - F.row_number().over(by_week)).alias("run"))
    return runs.groupBy(*PATIENT, "run").agg(
        F.min("week_idx").alias("first_week"), F.max("week_idx").alias("last_week")).drop("run")


def cohort_anchors(indicators: DataFrame, cohort: DataFrame, weeks: WeekSet,
                   params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Anchors that some cohort week of the patient sees: from ``anchor_days`` before its Monday to its Sunday.

    The cohort's weeks meet the anchors as runs, a row or two for each patient.
    """
    monday = F.date_add(F.lit(weeks.base), F.col("first_week") * 7)
    sunday = F.date_add(F.lit(weeks.base), F.col("last_week") * 7 + 6)
    runs = week_runs(cohort).select(*PATIENT, F.date_sub(monday, params.anchor_days).alias("sees_from"),
                                    sunday.alias("sees_to"))
    anchors, seen = anchor_links(indicators, params).alias("a"), runs.alias("r")
    # Runs lie at least a week apart and each sees the four weeks before it, which leaves no hole inside a run.
    return anchors.join(seen, [F.col(f"a.{c}") == F.col(f"r.{c}") for c in PATIENT] + [
        F.col("a.indicator_date").between(F.col("r.sees_from"), F.col("r.sees_to"))], "left_semi")


def exacerbation_episodes(anchors: DataFrame, gap_days: int = 28) -> DataFrame:
    """Anchors chained into episodes: one that comes more than ``gap_days`` after the last starts a new one.

    ``anchors`` has one row per patient, date and category, with the acute care around it. An episode is
    as long as its chain; its severity is that of its worst anchor.
    """
    by_date = Window.partitionBy(*PATIENT).orderBy("indicator_date", "category")
    chained = anchors.withColumn("gap", F.datediff("indicator_date", F.lag("indicator_date").over(by_date)))
    numbered = chained.withColumn(
        "episode", F.count_if(F.col("gap").isNull() | (F.col("gap") > gap_days)).over(by_date))
    episodes = numbered.groupBy(*PATIENT, "episode").agg(
        F.min("indicator_date").alias("start_date"), F.max("indicator_date").alias("end_date"),
        F.count_if(F.col("gap").isNull() | (F.col("gap") > 0)).alias("anchor_days"),
        F.bool_or("casualty").alias("casualty"), F.bool_or("admission").alias("admission"),
        F.bool_or(F.col("category") == PREDNISOLONE).alias("has_prednisolone"),
        F.bool_or(F.col("category") == EXACERBATION).alias("has_attack"))
    previous_end = F.lag("end_date").over(Window.partitionBy(*PATIENT).orderBy("start_date"))
    return episodes.select(
        *PATIENT, "start_date", "end_date", "anchor_days", severity_label().alias("severity"),
        F.datediff("start_date", previous_end).alias("days_since_previous"))
