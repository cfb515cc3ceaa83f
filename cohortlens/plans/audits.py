"""Data-quality and load audits over the extracts, the lookup tables and the indicator feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import iso_week, iso_year, week_exists, week_start
from cohortlens.plans.indicators import INDICATOR_KEY, drug_code_present, feed_rank, with_source_info
from cohortlens.plans.weeks import practice_sources
from cohortlens.sources.store import constraint_violations
from cohortlens.spec import DEFAULT_PARAMS, StudyParams

REJECT_COLUMNS = ["table_name", "source", "practice_id", "patient_id", "record_date", "reason"]


def _first_failure(rows: DataFrame, date_col: str, code_ok, floor, params: StudyParams) -> DataFrame:
    """Rows with their first failing load rule, or NULL when every rule passes."""
    age = F.col("age")
    reason = (
        F.when(F.col("_listed").isNull(), "unlisted_source")
        .when(age.isNull() | (age < params.min_age) | (age > params.max_age), "age_invalid")
        .when(~code_ok, "code_blank")
        .when(F.col(date_col) < F.lit(floor), "before_floor")
        .when(F.col(date_col) > F.col("extract_date"), "after_extract")
    )
    return rows.withColumn("reason", reason)


def _with_listing(df: DataFrame, usage: DataFrame) -> DataFrame:
    listed = practice_sources(usage).withColumn("_listed", F.lit(True))
    return df.join(listed, ["source", "practice_id"], "left")


def rejected_records(events: DataFrame, rx: DataFrame, usage: DataFrame,
                     params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Every extract row failing a load rule, with its first failing reason; repeats each count."""
    ev = _first_failure(
        _with_listing(events, usage), "event_date",
        F.col("concept_id").isNotNull() & (F.col("concept_id") != 0), params.event_floor, params,
    ).select(F.lit("clinical_events").alias("table_name"), "source", "practice_id", "patient_id",
             F.col("event_date").alias("record_date"), "reason")
    pr = _first_failure(
        _with_listing(rx, usage), "issue_date", drug_code_present(), params.prescription_floor, params,
    ).select(F.lit("prescriptions").alias("table_name"), "source", "practice_id", "patient_id",
             F.col("issue_date").alias("record_date"), "reason")
    return ev.unionByName(pr).where(F.col("reason").isNotNull())


def rejection_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def usage_duplicate_weeks(usage: DataFrame) -> DataFrame:
    """Practice-weeks listed more than once in practice usage."""
    return usage.groupBy("practice_id", "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source").alias("sources"),
        F.max(F.col("is_part_week").cast("int")).cast("boolean").alias("any_part_week"),
    ).where(F.col("row_count") >= 2).select(
        "practice_id", "iso_year", "iso_week", F.col("row_count").cast("long"),
        F.col("sources").cast("long"), "any_part_week",
    )


def key_violation_report(usage: DataFrame, practices: DataFrame, terms: DataFrame,
                         registrations: DataFrame) -> DataFrame:
    """Repeated keys and missing required values that would abort loads of the lookup tables."""
    def tagged(df: DataFrame, table: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), "violation", "key_value", "row_count")

    usage_dup = tagged(constraint_violations(usage, ["practice_id", "iso_year", "iso_week"]),
                       "practice_usage")
    practice_dup = tagged(constraint_violations(practices, ["practice_id"]), "practices")
    preferred = terms.where(F.col("term_kind") == "preferred")
    pref_dup = tagged(
        constraint_violations(preferred, ["concept_id"]).withColumn("violation", F.lit("duplicate_preferred")),
        "concept_terms",
    )
    reg_null = registrations.where(F.col("birth_date").isNull()).groupBy("practice_id", "patient_id").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    ).select(
        F.lit("registrations").alias("table_name"), F.lit("null_required").alias("violation"),
        F.concat_ws("|", F.coalesce("practice_id", F.lit("")),
                    F.coalesce(F.col("patient_id").cast("string"), F.lit(""))).alias("key_value"),
        "row_count",
    )
    return usage_dup.unionByName(practice_dup).unionByName(pref_dup).unionByName(reg_null)


def late_arrival_summary(feeds: DataFrame) -> DataFrame:
    """Per source, ISO week and category: feed rows, late rows and the longest delay.

    A row is late when its extract date is after the Monday following its week.
    """
    ws = week_start(F.col("indicator_date"))
    we = F.date_add(ws, 6)
    late = F.col("extract_date") > F.date_add(we, 1)
    delay = F.datediff(F.col("extract_date"), we)
    rows = feeds.select(
        "source", iso_year(F.col("indicator_date")).alias("iso_year"),
        iso_week(F.col("indicator_date")).alias("iso_week"), "category",
        late.alias("late"), F.when(late, delay).alias("delay"),
    )
    return rows.groupBy("source", "iso_year", "iso_week", "category").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("late").alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    ).select("source", "iso_year", "iso_week", "category", F.col("row_count").cast("long"),
             F.col("late_rows").cast("long"), "max_delay_days")


def source_overlap_report(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per source: keys offered, keys won in the merged table, keys lost, and lost keys whose age differs.

    Each source's own age for a key is its earliest feed's; the winner is the earliest source's.
    One aggregation per (source, key) and one per key, then a join on the key.
    """
    ranked = with_source_info(feeds, catalog).withColumn("feed_rank", feed_rank())
    per_source = ranked.groupBy("source", *INDICATOR_KEY).agg(
        F.min(F.struct("source_order", "feed_rank", "age")).alias("b")
    )
    winner = per_source.groupBy(*INDICATOR_KEY).agg(
        F.min(F.struct(F.col("b.source_order").alias("o"), F.col("b.feed_rank").alias("f"),
                       F.col("b.age").alias("age"), F.col("source").alias("source"))).alias("w")
    )
    j = per_source.join(winner, INDICATOR_KEY)
    won = F.col("w.source") == F.col("source")
    differs = ~won & ~F.col("b.age").eqNullSafe(F.col("w.age"))
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("offered"), F.count_if(won).alias("won"),
        F.count_if(~won).alias("lost"), F.count_if(differs).alias("age_differs"),
    ).select("source", *[F.col(c).cast("long").alias(c) for c in ("offered", "won", "lost", "age_differs")])


def patient_indicator_timeline(indicators: DataFrame) -> DataFrame:
    """Each indicator with the previous date of the same patient and category, the gap and the sequence."""
    w = Window.partitionBy("practice_id", "patient_id", "category").orderBy("indicator_date")
    prev = F.lag("indicator_date").over(w)
    return indicators.select(
        "practice_id", "patient_id", "category", "indicator_date", prev.alias("previous_date"),
    ).select(
        "*", F.datediff("indicator_date", "previous_date").alias("gap_days"),
        F.row_number().over(w).cast("int").alias("sequence"),
    )


def practice_week_completeness(usage: DataFrame, patient_weeks: DataFrame, first_year_week: int,
                               latest_year_week: int | None) -> DataFrame:
    """Practice-weeks of the usage table in which no patient is aggregated, and the first reason why.

    ``part_week`` tells whether every usage row of the practice-week is a part week. That alone never
    explains a missing row, as part weeks are aggregated too.
    """
    key = ["practice_id", "iso_year", "iso_week"]
    reported = usage.groupBy(*key).agg(
        F.bool_and(F.coalesce("is_part_week", F.lit(False))).alias("part_week"))
    missing = reported.join(patient_weeks.select(*key).distinct(), key, "left_anti")
    year_week = F.col("iso_year") * 100 + F.col("iso_week")
    reason = (F.when(~week_exists(F.col("iso_year"), F.col("iso_week")), "no_such_week")
              .when(year_week < first_year_week, "before_start")
              .when(year_week > (latest_year_week or 0), "after_watermark")
              .otherwise("no_patients"))
    return missing.select(*key, reason.alias("reason"), "part_week")
