"""Corrections of stored tables: practice-weeks that late records changed, patients who opted out.

Both jobs work out what the whole table should hold, write that as a new version and let it take over
once it is complete (``sources.store``). A run that stops on the way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import refresh
from cohortlens.plans.patient_weeks import PATIENT
from cohortlens.plans.study import Study
from cohortlens.session import cut_lineage
from cohortlens.sources import store
from cohortlens.spec import COUNT_COLUMNS, DEFAULT_PARAMS, StudyParams

PRACTICE_WEEK = ["practice_id", "iso_year", "iso_week"]
RESTATED = "practice_id string, iso_year int, iso_week int, measure string, stored_value bigint, new_value bigint"


def changed_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Every count that differs between two states of the practice-week table, one row per measure.

    A practice-week that one state lacks has NULL there, which differs from any number.
    """
    both = stored.alias("s").join(new.alias("n"), PRACTICE_WEEK, "full")
    measures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"s.{m}").alias("stored_value"), F.col(f"n.{m}").alias("new_value"))
        for m in COUNT_COLUMNS])).alias("m")
    return both.select(*PRACTICE_WEEK, measures).select(*PRACTICE_WEEK, "m.*").where(
        ~F.col("stored_value").eqNullSafe(F.col("new_value")))


def restate_weeks(spark: SparkSession, folder: str, root: str, params: StudyParams = DEFAULT_PARAMS,
                  stored_indicators: DataFrame | None = None) -> DataFrame:
    """Compute all stored weeks again from today's records, replace the table and list what changed.

    Weeks that are not stored are left to the increment; stored weeks outside the study are kept as they
    are. All weeks switch together, so each is either old or new at any time. Where nothing changed,
    nothing is written.
    """
    stored = store.read_if_exists(spark, f"{root}/practice_week", refresh.PRACTICE_WEEK_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], RESTATED)
    s = Study(spark, folder, params, stored_indicators=stored_indicators)
    index = {r.year_week: r.week_idx for r in s.all_weeks.calendar(spark).select("year_week", "week_idx").collect()}
    known = [r[0] for r in stored.select("year_week").distinct().collect() if r[0] in index]
    if not known:
        return spark.createDataFrame([], RESTATED)
    weeks = s.all_weeks.subset([index[w] for w in known])
    new = refresh.compute_weeks(spark, folder, weeks, params, s.indicators)
    old = stored.where(F.col("year_week").isin(known)).select(new.columns)
    if not old.exceptAll(new).isEmpty() or not new.exceptAll(old).isEmpty():
        others = stored.where(~F.col("year_week").isin(known))
        store.replace_table(f"{root}/practice_week", new.unionByName(others), partition_by=("year_week",))
    return changed_counts(old, new)


def purge_opted_out(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Remove the indicators of patients who opted out, and report per practice what went and what stays.

    One registration with an opt-out is enough, whatever the patient's other ones say. Rows of patients
    without a registration stay. The versions before the purge keep the removed rows until their owner
    deletes them: ``store.superseded_folders`` names them.
    """
    table = f"{root}/indicators"
    stored = store.read_or_empty(spark, table, refresh.INDICATOR_SCHEMA)
    opted_out = cut_lineage(Study(spark, folder).t.registrations.where("opted_out").select(*PATIENT).distinct(),
                            "opted-out")
    patients = stored.groupBy(*PATIENT).agg(F.count(F.lit(1)).alias("n")).join(
        opted_out.withColumn("gone", F.lit(True)), PATIENT, "left")
    gone = F.col("gone").isNotNull()
    report = cut_lineage(patients.groupBy("practice_id").agg(
        F.count_if(gone).alias("patients_removed"), F.sum(F.when(gone, F.col("n")).otherwise(0)).alias("rows_removed"),
        F.count_if(~gone).alias("patients_left"), F.sum(F.when(gone, 0).otherwise(F.col("n"))).alias("rows_left"),
    ), "purge-report")
    if not report.where("rows_removed > 0").isEmpty():
        store.replace_table(table, stored.join(opted_out, PATIENT, "left_anti"), partition_by=("indicator_month",))
    return report
