"""Registered patient-weeks with their features, from one shuffle of unexpanded rows.

Every input of the weekly features (a registration spell, a register episode, a dated status, an
indicator) says something about one patient for a run of weeks. Here each input is a table of such
*spans*: the patient, ``first_week``, ``last_week`` and one or more of the columns in ``MERGE``.
``patient_weeks`` puts all spans of a patient into one partition while they are single rows, expands
them to weeks there and merges them by (patient, week). Expanded rows are never shuffled, and a
feature costs a few more rows instead of a join.

Most weeks of a patient are like the week before. ``patient_runs`` has one row for all weeks in a row that are
the same, for callers that count patients and do not list their weeks.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.codes import age_band, age_in_years
from cohortlens.operators.temporal import WeekSet, expand_runs, expand_weeks
from cohortlens.spec import (
    DEFAULT_PARAMS,
    NO_EXACERBATION,
    SEVERITY_LABELS,
    SMOKING_LABELS,
    UNKNOWN_SMOKING,
    StudyParams,
)

PATIENT = ["practice_id", "patient_id"]
PATIENT_WEEK = ["practice_id", "patient_id", "week_idx"]
# Registered patient-weeks for one task to expand and merge, on average.
WEEKS_PER_PARTITION = 1_000_000
# Dated records for one task to put in order by patient, on average.
RECORDS_PER_PARTITION = 250_000

# What spans can say: column, type, and how the spans that meet in a week are merged. All types have
# a fixed width, so that Spark can merge by hashing.
MERGE = {
    "person": ("bigint", F.min),
    "opted_out": ("boolean", F.bool_or),
    "episode_start": ("date", F.min),
    "smoking": ("int", F.max),
    "vaccinated": ("boolean", F.bool_or),
    "has_prednisolone": ("boolean", F.bool_or),
    "has_attack": ("boolean", F.bool_or),
    "admission": ("boolean", F.bool_or),
    "casualty": ("boolean", F.bool_or),
    "relievers": ("bigint", F.sum),
    "preventers": ("bigint", F.sum),
    "plan_date": ("date", F.max),
    "has_plan": ("boolean", F.bool_or),
    "review_date": ("date", F.max),
}

FEATURE_COLUMNS = [
    "practice_id", "patient_id", "iso_year", "iso_week", "sex", "age", "age_band", "prevalent",
    "incident", "label", "relievers", "preventers", "ratio", "smoking_status", "plan_status",
    "reviewed", "vaccinated",
]


def pack_person(birth_date: Column, sex: Column) -> Column:
    """Birth date and sex code as one number that sorts by birth date, then code.

    Codes are single letters, which the number keeps as they are (an empty code as 1, none as 0). A longer
    code would come out as another one, so it stops the job: the extract's coding has changed.
    """
    code = (F.when(sex.isNull(), 0).when(sex == "", 1).when(F.octet_length(sex) == 1, F.ascii(sex))
            .otherwise(F.raise_error(F.concat(F.lit("sex code is not a single letter: "), sex)).cast("int")))
    return F.unix_date(birth_date).cast("bigint") * 256 + code


def birth_date_of(person: Column) -> Column:
    """The birth date that ``pack_person`` packed."""
    return F.date_from_unix_date(F.shiftright(person, 8).cast("int"))


def sex_of(person: Column) -> Column:
    """The sex code that ``pack_person`` packed."""
    code = F.pmod(person, F.lit(256))
    return F.when(code == 1, "").when(code > 0, F.char(code))


def severity_label() -> Column:
    """First match: casualty, admission, prednisolone, coded attack; else None."""
    emergency, admission, prednisolone, attack = SEVERITY_LABELS
    return (
        F.when(F.col("casualty"), emergency)
        .when(F.col("admission"), admission)
        .when(F.col("has_prednisolone"), prednisolone)
        .when(F.col("has_attack"), attack)
        .otherwise(NO_EXACERBATION)
    )


def partitions_for(rows: DataFrame, amount: int, share: int) -> int:
    """Partitions that leave a task about ``share`` of ``amount``, and not fewer than Spark is set to make."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-amount // share))


def gather_records(records: DataFrame) -> DataFrame:
    """Dated records with each patient's in one partition, for windows and groupings by patient.

    The number of partitions follows from the number of records, so that what one task sorts does not grow with
    the tables; adaptive execution would size partitions by bytes, which hold millions of such short rows.
    """
    return records.repartition(partitions_for(records, records.count(), RECORDS_PER_PARTITION), *PATIENT)


def deal_by_patient(spans: list[DataFrame]) -> DataFrame:
    """All spans in one table, with a patient's rows in one partition and neighbouring patients together.

    The number of partitions follows from the weeks that people are registered in, so that what one task
    expands and merges does not grow with the tables; adaptive execution would size partitions by the spans.
    Partitions are ranges of (practice, patient): each holds few practices, whose counts are therefore small
    before they are shuffled, however many partitions there are.
    """
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), spans)
    length = F.col("last_week") - F.col("first_week") + 1
    weeks = sum(s.agg(F.sum(length)).first()[0] or 0 for s in spans if "person" in s.columns)
    return rows.repartitionByRange(partitions_for(rows, weeks, WEEKS_PER_PARTITION), *PATIENT)


def merge_spans(spans: list[DataFrame], weeks: WeekSet, extra: dict[str, tuple] | None = None) -> DataFrame:
    """One row per (patient, week) that any span covers, with all columns of ``MERGE`` and ``extra``."""
    return _merge(expand_weeks(deal_by_patient(spans), weeks), PATIENT_WEEK, MERGE | (extra or {}))


def merge_runs(spans: list[DataFrame]) -> DataFrame:
    """One row per patient and run of weeks, ``week_idx`` to ``last_week``, that the same spans cover."""
    return _merge(expand_runs(deal_by_patient(spans), PATIENT), [*PATIENT_WEEK, "last_week"], MERGE)


def _merge(rows: DataFrame, keys: list[str], columns: dict[str, tuple]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[
        how(F.col(name) if name in rows.columns else F.lit(None).cast(kind)).alias(name)
        for name, (kind, how) in columns.items()
    ])


def patient_weeks(spans: list[DataFrame], weeks: WeekSet, params: StudyParams = DEFAULT_PARAMS,
                  extra: dict[str, tuple] | None = None) -> DataFrame:
    """One row per registered patient-week, with every feature.

    ``spans`` must hold the registrations, and whatever the features that the caller reads need. A
    feature without its spans has the value of a patient without records. Features of the asthma
    cohort are NULL outside it. Patients who opted out and negative ages are left out. ``extra`` names
    further columns that spans have, as in ``MERGE``; they are returned as they are merged.
    """
    return _with_features(merge_spans(spans, weeks, extra), weeks, params, extra or ())


def patient_runs(spans: list[DataFrame], weeks: WeekSet, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """``patient_weeks`` with one row for all weeks from ``week_idx`` to ``last_week``.

    Dates and the age in years are those of the first week; every other feature holds in all of them. Runs
    also cover weeks between the selected ones.
    """
    return _with_features(merge_runs(spans), weeks, params, ["last_week"])


def _with_features(merged: DataFrame, weeks: WeekSet, params: StudyParams, more: Iterable[str]) -> DataFrame:
    known = merged.where("person IS NOT NULL AND opted_out IS NULL")
    people = weeks.with_week_columns(known, "iso_year", "iso_week").withColumns({
        "birth_date": birth_date_of(F.col("person")), "sex": sex_of(F.col("person")),
        "prevalent": F.col("episode_start").isNotNull(),
    })
    aged = people.withColumn("age", age_in_years(F.col("birth_date"), weeks.week_end())).where("age >= 0")

    in_cohort = F.col("prevalent")
    anchored = in_cohort & (F.col("has_prednisolone") | F.col("has_attack"))
    both = in_cohort & (F.col("relievers") > 0) & (F.col("preventers") > 0)
    ratio = F.round(F.col("relievers").cast("decimal(20,0)") / F.col("preventers").cast("decimal(20,0)"), 8)
    smoking = F.coalesce(
        *[F.when(F.col("smoking") == rank, label) for rank, label in SMOKING_LABELS.items()],
        F.lit(UNKNOWN_SMOKING))
    reviewed_since = F.add_months(weeks.week_end(), -params.review_months)
    return aged.select(
        *PATIENT_WEEK, "iso_year", "iso_week", "birth_date", "sex", "age",
        age_band(F.col("age")).alias("age_band"), "prevalent",
        (in_cohort & F.col("episode_start").between(weeks.lookback_start(), weeks.week_end())).alias("incident"),
        F.coalesce(anchored, F.lit(False)).alias("anchored"),
        *[F.when(in_cohort, F.col(c)).alias(c)
          for c in ("has_prednisolone", "has_attack", "admission", "casualty")],
        F.when(in_cohort, severity_label()).alias("label"),
        F.when(both, F.col("relievers")).alias("relievers"),
        F.when(both, F.col("preventers")).alias("preventers"),
        F.when(both, ratio.cast("double")).alias("ratio"),
        smoking.alias("smoking_status"),
        F.when(in_cohort, F.col("plan_date")).alias("plan_date"),
        F.when(in_cohort, F.when(F.col("has_plan"), "Given").when(~F.col("has_plan"), "Declined")).alias("plan_status"),
        F.when(in_cohort, F.coalesce(F.col("review_date") >= reviewed_since, F.lit(False))).alias("reviewed"),
        F.coalesce("vaccinated", F.lit(False)).alias("vaccinated"),
        "person", *more,
    )
