"""Spans of the indicator-based weekly features of the asthma cohort.

Every function reads the merged indicator table (one row per patient, day and category), restricted
to the categories it needs, for ``plans.patient_weeks`` to merge:

* exacerbation anchors: coded attacks and prednisolone in [week start − 28 days, week end], with the
  admissions and casualty visits within ±7 days of an anchor;
* inhalers: reliever and preventer class-days of the week;
* management plan: latest plan or no-plan code on or before the week's end;
* reviews: the latest on or before the week's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import day_offset, floor_div7
from cohortlens.operators.temporal import (
    WeekSet,
    asof_weeks,
    expand_weeks,
    split_spans,
    week_ending_from,
    week_span,
    weeks_of_day,
)
from cohortlens.plans.cohort import SPAN
from cohortlens.plans.patient_weeks import PATIENT, PATIENT_WEEK, gather_records
from cohortlens.spec import (
    ACUTE_CATEGORIES,
    ADMISSION,
    ANCHOR_CATEGORIES,
    CASUALTY,
    DEFAULT_PARAMS,
    EXACERBATION,
    NO_PLAN,
    PLAN,
    PREDNISOLONE,
    PREVENTER,
    RELIEVERS,
    REVIEW,
    StudyParams,
)


def _of(indicators: DataFrame, categories) -> DataFrame:
    return indicators.where(F.col("category").isin(list(categories))).select(
        *PATIENT, "indicator_date", "category"
    )


def anchor_links(indicators: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Each anchor (patient, date, category) with ``admission`` / ``casualty`` within ±7 days.

    One window over each patient's days finds the linked care, so nothing is joined.
    """
    near = Window.partitionBy(*PATIENT).orderBy(F.unix_date("indicator_date")).rangeBetween(
        -params.link_days, params.link_days)
    category = F.col("category")
    return gather_records(_of(indicators, (*ANCHOR_CATEGORIES, *ACUTE_CATEGORIES))).select(
        "*", F.bool_or(category == ADMISSION).over(near).alias("admission"),
        F.bool_or(category == CASUALTY).over(near).alias("casualty"),
    ).where(category.isin(list(ANCHOR_CATEGORIES)))


def anchor_spans(indicators: DataFrame, weeks: WeekSet, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """The weeks each anchor counts in (five, by default), with its kind and linked care."""
    spans = weeks_of_day(anchor_links(indicators, params), weeks, F.col("indicator_date"),
                         before=params.anchor_days, after=0)
    return spans.select(*SPAN, (F.col("category") == PREDNISOLONE).alias("has_prednisolone"),
                        (F.col("category") == EXACERBATION).alias("has_attack"), "admission", "casualty")


def exacerbation_anchors(cohort: DataFrame, indicators: DataFrame, weeks: WeekSet,
                         params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Cohort patient-weeks with each anchor dated in [week start − 28 days, week end]."""
    spans = weeks_of_day(_of(indicators, ANCHOR_CATEGORIES), weeks, F.col("indicator_date"),
                         before=params.anchor_days, after=0)
    return expand_weeks(spans, weeks).join(cohort.select(*PATIENT_WEEK), PATIENT_WEEK, "left_semi")


def inhaler_spans(indicators: DataFrame, weeks: WeekSet, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Each reliever or preventer class-day, for the ``ratio_weeks`` weeks that count it."""
    rows = _of(indicators, (*RELIEVERS, PREVENTER))
    week = floor_div7(day_offset(F.col("indicator_date"), weeks.base))
    preventer = (F.col("category") == PREVENTER).cast("bigint")
    return week_span(rows, weeks, week, week + (params.ratio_weeks - 1)).select(
        *SPAN, (1 - preventer).alias("relievers"), preventer.alias("preventers"))


def plan_spans(indicators: DataFrame, weeks: WeekSet) -> DataFrame:
    """The weeks whose latest plan-status day this is; a plan code wins a same-day tie with no plan."""
    days = gather_records(_of(indicators, (PLAN, NO_PLAN))).groupBy(*PATIENT, "indicator_date").agg(
        F.bool_or(F.col("category") == PLAN).alias("has_plan"))
    return asof_weeks(days, weeks, PATIENT, "indicator_date", 6).select(
        *SPAN, F.col("indicator_date").alias("plan_date"), "has_plan")


def review_spans(indicators: DataFrame, weeks: WeekSet, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """The weeks whose latest review this is, split where it no longer counts.

    It counts for twelve calendar months: up to the same day a year later, or that month's last day
    when the day does not exist.
    """
    days = gather_records(_of(indicators, (REVIEW,)).select(*PATIENT, "indicator_date"))
    day, months = F.col("indicator_date"), params.review_months
    # The later of the two also holds at the end of February.
    expired = F.greatest(F.date_add(F.add_months(day, months), 1), F.add_months(F.date_add(day, 1), months))
    return split_spans(asof_weeks(days, weeks, PATIENT, "indicator_date", 6), week_ending_from(expired, weeks)).select(
        *SPAN, day.alias("review_date"))
