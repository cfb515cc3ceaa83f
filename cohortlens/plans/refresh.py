"""The weekly refresh: code lists, incremental indicator load, weekly aggregates, publication.

A store is one folder holding the job's tables:

``rule_snapshot``, ``clinical_code_list``, ``local_drug_list``, ``national_drug_list``,
``unlabelled_codes``, ``rates``, ``ratios``
    replaced as a whole on every run (versioned, see ``sources.store``);
``indicators``
    insert-if-absent, one row per (patient, day, category), partitioned by month;
``load_ledger``
    one row per finished (source, feed, iso_year_week) load, written after its rows: the run that did it,
    how many rows the feed offered and how many of them were new;
``practice_week``
    partitioned by ``year_week``; only missing weeks are ever computed and appended.

Each stage can be rerun from any state an earlier, stopped run left, and ends in the same tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.temporal import WeekSet
from cohortlens.plans import aggregate, codelists, indicators, rates, ratios, weeks
from cohortlens.plans.study import Study
from cohortlens.session import cut_lineage
from cohortlens.sources import store
from cohortlens.spec import COUNT_COLUMNS, DEFAULT_PARAMS, FEEDS, StudyParams

INDICATOR_SCHEMA = (
    "practice_id string, patient_id bigint, indicator_date date, age int, category string, "
    "kind string, source string, source_type string, load_week int, feed string, run int, indicator_month int"
)
LEDGER_SCHEMA = "source string, feed string, iso_year_week int"
LEDGER_ENTRY = f"run int, {LEDGER_SCHEMA}, offered_rows bigint, added_rows bigint"
PRACTICE_WEEK_SCHEMA = ", ".join(
    ["iso_year int", "iso_week int", "year_week int", "week_start date", "week_end date",
     "practice_id string"] + [f"{c} bigint" for c in COUNT_COLUMNS] + ["sd_network double", "sd_rest double"]
)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# ---------------------------------------------------------------------------- code lists

def build_code_lists(spark: SparkSession, folder: str, root: str, study: Study | None = None) -> DataFrame:
    """Replace the rule snapshot, the three code lists and the unlabelled-code report.

    Returns the three lists in one table (list_name, condition_id, condition_name, code, term).
    """
    s = study or Study(spark, folder)
    store.replace_table(_path(root, "rule_snapshot"), codelists.snapshot_rules(s.t.code_rules))
    store.replace_table(_path(root, "clinical_code_list"), s.clinical_list)
    store.replace_table(_path(root, "local_drug_list"), s.local_list)
    store.replace_table(_path(root, "national_drug_list"), s.national_list)
    store.replace_table(_path(root, "unlabelled_codes"),
                        codelists.unlabelled_codes(s.clinical_list, s.national_list, s.t.concept_terms))
    return codelists.code_lists(
        store.read_current(spark, _path(root, "clinical_code_list")),
        store.read_current(spark, _path(root, "local_drug_list")),
        store.read_current(spark, _path(root, "national_drug_list")),
    )


# ---------------------------------------------------------------------------- indicators

def read_indicators(spark: SparkSession, root: str, latest_year_week: int | None) -> DataFrame | None:
    """The stored indicator table, differential rows restamped to the latest complete week.

    The restamp is applied on read, so stored history is never rewritten.
    """
    rows = store.read_if_exists(spark, _path(root, "indicators"), INDICATOR_SCHEMA)
    if rows is None:
        return None
    load_week = F.when(F.col("source_type") == "differential", F.lit(latest_year_week).cast("int")) \
        .otherwise(F.col("load_week"))
    return rows.withColumn("load_week", load_week).select(*indicators.INDICATOR_COLUMNS)


def _pending_feed_filter(pending: Sequence[tuple[str, str]]):
    cond = F.lit(False)
    for source, feed in pending:
        cond = cond | ((F.col("source") == source) & (F.col("feed") == feed))
    return cond


def resume_indicator_load(spark: SparkSession, folder: str, root: str,
                          params: StudyParams = DEFAULT_PARAMS, study: Study | None = None,
                          sources: Sequence[str] | None = None) -> DataFrame:
    """Load every (source, feed) not yet in the ledger; return the whole stored indicator table.

    All pending feeds are computed in one plan: the earliest source, then feed, wins among them,
    and keys already stored are left alone (stored rows were written by earlier, higher-priority
    loads). Extract scans are narrowed to the pending sources, so the filter reaches Parquet.
    ``sources`` limits the run to the extracts that have arrived.

    Stored rows carry the number of the run that added them, and the ledger's counts are taken from them. A
    run that stopped before its ledger entry is repeated under the same number, so its rows are counted too.
    """
    s = study or Study(spark, folder, params)
    latest = s.latest_year_week
    ledger = store.read_or_empty(spark, _path(root, "load_ledger"), LEDGER_ENTRY)
    pending = weeks.pending_loads(s.t.extract_runs, ledger, latest)
    if sources is not None:
        pending = pending.where(F.col("source").isin(list(sources)))
    todo = pending.select("source", "feed", "iso_year_week").collect()
    if todo:
        run = 1 + (ledger.agg(F.max("run")).first()[0] or 0)
        ranks = {r["source"]: r["source_rank"] for r in
                 indicators.source_ranks(s.catalog).select("source", "source_rank").collect()}
        pairs = [(r["source"], r["feed"]) for r in todo]
        event_sources = sorted({src for src, feed in pairs if feed == "event_indicators"})
        drug_sources = sorted({src for src, feed in pairs if feed != "event_indicators"})
        events = s.t.clinical_events.where(F.col("source").isin(event_sources))
        issues = s.t.prescriptions.where(F.col("source").isin(drug_sources))
        matches = indicators.all_matches(
            events, issues, s.t.practice_usage, s.clinical_codes, s.drug_codes, params,
        ).where(_pending_feed_filter(pairs))
        records = events.count() + issues.count()
        merged = cut_lineage(indicators.merge_indicators(matches, s.catalog, len(ranks), records).withColumn(
            "indicator_month", (F.year("indicator_date") * 100 + F.month("indicator_date")).cast("int")), "load")
        store.append_new_rows(
            _path(root, "indicators"), merged.drop("offers").withColumn("run", F.lit(run)),
            indicators.INDICATOR_KEY, partition_by=("indicator_month",))
        offered = merged.agg(*[F.count_if(indicators.offered(
            indicators.offer_bit(ranks[source], FEEDS.index(feed)))) for source, feed in pairs]).first()
        added = {(r["source"], r["feed"]): r["n"] for r in
                 store.read_or_empty(spark, _path(root, "indicators"), INDICATOR_SCHEMA)
                 .where(F.col("run") == run).groupBy("source", "feed").agg(F.count(F.lit(1)).alias("n")).collect()}
        entries = [(run, r["source"], r["feed"], r["iso_year_week"], n, added.get((r["source"], r["feed"]), 0))
                   for r, n in zip(todo, offered)]
        spark.createDataFrame(entries, LEDGER_ENTRY).coalesce(1).write.mode("append").parquet(
            _path(root, "load_ledger"))
    out = read_indicators(spark, root, latest)
    if out is None:
        out = spark.createDataFrame([], INDICATOR_SCHEMA).select(*indicators.INDICATOR_COLUMNS)
    return out


def indicator_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each run of the indicator load was offered and added, by source and feed."""
    return store.read_or_empty(spark, _path(root, "load_ledger"), LEDGER_ENTRY)


# ---------------------------------------------------------------------------- weekly aggregate

def _chunks(weekset: WeekSet, size: int) -> list[WeekSet]:
    if size <= 0 or len(weekset.indices) <= size:
        return [weekset]
    idx = weekset.indices
    return [weekset.subset(idx[i:i + size]) for i in range(0, len(idx), size)]


def aggregate_weeks(spark: SparkSession, folder: str, target: str, weekset: WeekSet,
                    params: StudyParams = DEFAULT_PARAMS, stored_indicators: DataFrame | None = None) -> None:
    """Compute and store the practice-week rows of ``weekset``, in chunks of weeks.

    Weeks are independent, so chunking only bounds the patient-week rows in flight; the indicator
    table is built (or read) once and shared by every chunk.
    """
    for rows in _week_chunks(spark, folder, weekset, params, stored_indicators):
        store.append_weeks(target, rows)


def compute_weeks(spark: SparkSession, folder: str, weekset: WeekSet, params: StudyParams = DEFAULT_PARAMS,
                  stored_indicators: DataFrame | None = None) -> DataFrame:
    """The practice-week rows of ``weekset``, materialised but not stored."""
    return reduce(DataFrame.unionByName, _week_chunks(spark, folder, weekset, params, stored_indicators))


def _week_chunks(spark: SparkSession, folder: str, weekset: WeekSet, params: StudyParams,
                 stored_indicators: DataFrame | None) -> Iterator[DataFrame]:
    if not weekset.indices:
        return
    if stored_indicators is None:
        stored_indicators = Study(spark, folder, params).indicators
    for chunk in _chunks(weekset, params.weeks_per_chunk):
        yield Study(spark, folder, params, week_subset=chunk,
                    stored_indicators=stored_indicators).practice_week.drop("week_idx")


def read_practice_weeks(spark: SparkSession, target: str) -> DataFrame:
    """The stored practice-weeks; none before a week is complete."""
    stored = store.read_if_exists(spark, target, PRACTICE_WEEK_SCHEMA)
    return spark.createDataFrame([], PRACTICE_WEEK_SCHEMA) if stored is None else stored


def weekly_aggregate_backfill(spark: SparkSession, folder: str, root: str,
                              params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Compute every week from the first study week to the latest complete week and store it."""
    s = Study(spark, folder, params)
    target = _path(root, "practice_week")
    aggregate_weeks(spark, folder, target, s.all_weeks, params)
    return read_practice_weeks(spark, target)


def weekly_aggregate_increment(spark: SparkSession, folder: str, root: str,
                               params: StudyParams = DEFAULT_PARAMS,
                               stored_indicators: DataFrame | None = None) -> DataFrame:
    """Append only the weeks missing from the stored practice-week table; return the appended rows."""
    s = Study(spark, folder, params)
    target = _path(root, "practice_week")
    stored = store.read_if_exists(spark, target, PRACTICE_WEEK_SCHEMA)
    pending = weeks.pending_week_set(spark, s.all_weeks, stored)
    aggregate_weeks(spark, folder, target, pending, params, stored_indicators)
    year_weeks = [int(r[0]) for r in pending.calendar(spark).select("year_week").collect()] if pending.indices else []
    return read_practice_weeks(spark, target).where(F.col("year_week").isin(year_weeks)).select(*aggregate.PRACTICE_WEEK_COLUMNS)


# ---------------------------------------------------------------------------- publication

def publish(spark: SparkSession, folder: str, root: str, practice_week: DataFrame) -> tuple[str, str]:
    """Compute rates and ratios fully, then replace both published tables.

    If either cannot be computed, both earlier tables stay current.
    """
    t = Study(spark, folder).t
    rate_rows = cut_lineage(rates.publish_rates(t.practice_usage, practice_week, t.practices), "rates")
    ratio_rows = cut_lineage(ratios.publish_ratios(t.practice_usage, practice_week, t.practices), "ratios")
    return (store.replace_table(_path(root, "rates"), rate_rows),
            store.replace_table(_path(root, "ratios"), ratio_rows))


def weekly_refresh(spark: SparkSession, folder: str, root: str,
                   params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Run every stage in order and report the row count of each written table.

    A failed stage raises before anything later is written; the published tables are replaced
    only after the practice-week table holds every complete week.
    """
    s = Study(spark, folder, params)
    build_code_lists(spark, folder, root, s)
    stored = resume_indicator_load(spark, folder, root, params, s)
    weekly_aggregate_increment(spark, folder, root, params, stored_indicators=stored)
    practice_week = read_practice_weeks(spark, _path(root, "practice_week"))
    publish(spark, folder, root, practice_week)
    counts = []
    for name in ("rule_snapshot", "clinical_code_list", "local_drug_list", "national_drug_list"):
        counts.append((name, store.read_current(spark, _path(root, name)).count()))
    counts.append(("indicators", read_indicators(spark, root, s.latest_year_week).count()))
    counts.append(("practice_week", practice_week.count()))
    for name in ("rates", "ratios"):
        counts.append((name, store.read_current(spark, _path(root, name)).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
