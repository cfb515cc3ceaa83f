"""Calendar and incremental control: ISO weeks, the watermark week and the pending work.

Only two things ever reach the Spark driver here: the newest complete week (one scalar) and the
list of week indices still to compute. Everything else stays a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.calendar import iso_monday, week_exists
from cohortlens.operators.temporal import WeekSet
from cohortlens.spec import DEFAULT_PARAMS, FEEDS, StudyParams

CALENDAR_COLUMNS = ("iso_year", "iso_week", "year_week", "week_start", "week_end", "lookback_start")


def latest_complete_week(usage: DataFrame, runs: DataFrame) -> DataFrame:
    """One row: the newest complete week, or NULLs when no week qualifies.

    A week is complete when some practice reported it in full and its Sunday, taken at 00:00, is
    strictly before the end of some usage run. "Before some run's end" is "before the latest
    run's end", so the theta join collapses to one aggregate. Weeks that their year does not have never
    count.
    """
    last_finished = runs.where(F.col("run_kind") == "usage").agg(F.max("finished_at")).scalar()
    full = (
        usage.where(~F.col("is_part_week") & week_exists(F.col("iso_year"), F.col("iso_week")))
        .select("iso_year", "iso_week").distinct()
        .withColumn("week_end", F.date_add(iso_monday(F.col("iso_year"), F.col("iso_week")), 6))
    )
    done = full.where(F.col("week_end").cast("timestamp_ntz") < last_finished)
    best = done.agg(
        F.max(F.struct((F.col("iso_year") * 100 + F.col("iso_week")).alias("year_week"),
                       "iso_year", "iso_week")).alias("w")
    )
    return best.select(
        F.col("w.iso_year").alias("iso_year"),
        F.col("w.iso_week").alias("iso_week"),
        F.col("w.year_week").alias("year_week"),
    )


def latest_complete_year_week(usage: DataFrame, runs: DataFrame) -> int | None:
    """The watermark as a driver-side scalar (one row, one value)."""
    row = latest_complete_week(usage, runs).first()
    return None if row is None else row["year_week"]


def pending_weeks(spark: SparkSession, weeks: WeekSet, stored: DataFrame | None) -> DataFrame:
    """Weeks of ``weeks`` that have no stored row; gaps are refilled as well as the tail.

    ``stored`` has a ``year_week`` column (for example the stored practice-week table).
    """
    cal = weeks.calendar(spark)
    if stored is not None:
        done = stored.select("year_week").distinct()
        cal = cal.join(done, "year_week", "left_anti")
    return cal


def pending_week_set(spark: SparkSession, weeks: WeekSet, stored: DataFrame | None) -> WeekSet:
    """The pending weeks as a week set; the index list is the only thing collected."""
    rows = pending_weeks(spark, weeks, stored).select("week_idx").collect()
    return weeks.subset([r[0] for r in rows])


def practice_sources(usage: DataFrame) -> DataFrame:
    """Distinct (source, practice) pairs: the only pairs whose rows the load accepts."""
    return usage.select("source", "practice_id").distinct()


def source_catalog(runs: DataFrame, latest_year_week: int | None) -> DataFrame:
    """Extract sources with their kind, load week and load priority.

    Bulk extracts come first in name order, then the differential extract: ``source_order`` is a
    struct that sorts that way, so "earliest source" is a plain ``min`` in any aggregate. A bulk
    source's load week is the last week it covers; the differential source takes the latest
    complete week.
    """
    src = runs.where(F.col("run_kind").isin("bulk", "differential")).select(
        F.col("run_name").alias("source"),
        F.col("run_kind").alias("source_type"),
        F.when(F.col("run_kind") == "bulk", F.col("iso_year_week"))
        .otherwise(F.lit(latest_year_week).cast("int")).alias("load_week"),
    )
    return src.withColumn(
        "source_order",
        F.struct((F.col("source_type") != "bulk").alias("late"), F.col("source").alias("name")),
    )


def feed_table_column() -> Column:
    """Array of (feed, feed_rank) structs in load priority order, for ``explode``."""
    return F.array(*[
        F.struct(F.lit(f).alias("feed"), F.lit(i).alias("feed_rank")) for i, f in enumerate(FEEDS)
    ])


def pending_loads(runs: DataFrame, ledger: DataFrame | None, latest_year_week: int | None) -> DataFrame:
    """(source, feed, week) loads not yet recorded in the ledger; each feed is judged alone."""
    todo = source_catalog(runs, latest_year_week).select(
        "source", F.col("load_week").alias("iso_year_week"), "source_order",
        F.explode(feed_table_column()).alias("f"),
    ).select("source", "iso_year_week", "source_order", "f.feed", "f.feed_rank")
    if ledger is not None:
        todo = todo.join(
            ledger.select("source", "feed", "iso_year_week").distinct(),
            ["source", "feed", "iso_year_week"],
            "left_anti",
        )
    return todo.select("source", "feed", "iso_year_week", "source_order", "feed_rank")
