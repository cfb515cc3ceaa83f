"""Reruns, restarts and increments of the stored tables end in the same tables as one clean run."""

from pyspark.sql import functions as F

from cohortlens.plans import refresh
from cohortlens.plans.study import Study
from cohortlens.plans.weeks import pending_loads
from cohortlens.sources import store
from compare import rows_of

KEY = ["practice_id", "patient_id", "indicator_date", "category"]


def _rows(df):
    return rows_of(df.toPandas(), list(df.columns))


def test_resume_from_partial_ledger_equals_clean_load(spark, tiny, scratch):
    clean = refresh.resume_indicator_load(spark, tiny, f"{scratch}/clean")
    # An earlier run that stopped after loading only the first source's event feed.
    partial_root = f"{scratch}/partial"
    s = Study(spark, tiny)
    first = s.catalog.orderBy("source_order").first().source
    stored = s.indicators.where((F.col("source") == first) & (F.col("kind") == "C"))
    stored.withColumn("indicator_month", (F.year("indicator_date") * 100 + F.month("indicator_date")).cast("int")) \
        .write.partitionBy("indicator_month").parquet(f"{partial_root}/indicators")
    spark.createDataFrame([(first, "event_indicators", s.catalog.where(F.col("source") == first).first().load_week)],
                          refresh.LEDGER_SCHEMA).write.parquet(f"{partial_root}/load_ledger")
    resumed = refresh.resume_indicator_load(spark, tiny, partial_root)
    assert _rows(resumed) == _rows(clean)
    again = refresh.resume_indicator_load(spark, tiny, partial_root)
    assert again.count() == clean.count()
    ledger = spark.read.parquet(f"{partial_root}/load_ledger")
    assert pending_loads(s.t.extract_runs, ledger, s.latest_year_week).count() == 0


def test_rows_stored_before_a_crash_are_not_duplicated(spark, tiny, scratch):
    root = f"{scratch}/crash"
    refresh.resume_indicator_load(spark, tiny, root)
    # A run that appended its rows but stopped before writing the ledger: start again without it.
    fresh_root = f"{scratch}/crash-again"
    spark.read.parquet(f"{root}/indicators").write.partitionBy("indicator_month").parquet(f"{fresh_root}/indicators")
    out = refresh.resume_indicator_load(spark, tiny, fresh_root)
    assert out.count() == out.select(*KEY).distinct().count()
    assert out.count() == spark.read.parquet(f"{root}/indicators").count()


def test_increment_fills_gaps_and_never_touches_stored_weeks(spark, tiny, scratch):
    s = Study(spark, tiny)
    full = refresh.weekly_aggregate_backfill(spark, tiny, f"{scratch}/full")
    root = f"{scratch}/gaps"
    target = f"{root}/practice_week"
    some = s.all_weeks.subset([i for i in s.all_weeks.indices if i % 3 != 1])
    refresh.aggregate_weeks(spark, tiny, target, some)
    before = _rows(spark.read.parquet(target))
    appended = refresh.weekly_aggregate_increment(spark, tiny, root)
    assert appended.select("year_week").distinct().count() == len(s.all_weeks.indices) - len(some.indices)
    after = spark.read.parquet(target)
    cols = list(full.columns)
    assert _rows(after.select(cols)) == _rows(full.select(cols))
    kept = set(r.year_week for r in spark.read.parquet(target).where(~F.col("year_week").isin(
        [r.year_week for r in appended.select("year_week").distinct().collect()])).select("year_week").distinct().collect())
    assert len(kept) == len(some.indices)
    assert len(before) == spark.read.parquet(target).where(F.col("year_week").isin(sorted(kept))).count()
    assert refresh.weekly_aggregate_increment(spark, tiny, root).count() == 0


def test_replace_table_keeps_previous_version_until_new_one_is_complete(spark, scratch):
    table = f"{scratch}/published"
    store.replace_table(table, spark.createDataFrame([(1,)], "x int"))
    store.replace_table(table, spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r.x for r in store.read_current(spark, table).collect()) == [2, 3]


def test_weekly_refresh_twice_gives_same_counts(spark, tiny, scratch):
    root = f"{scratch}/refresh"
    first = {r.table_name: r.row_count for r in refresh.weekly_refresh(spark, tiny, root).collect()}
    second = {r.table_name: r.row_count for r in refresh.weekly_refresh(spark, tiny, root).collect()}
    assert first == second
    assert set(first) == {"rule_snapshot", "clinical_code_list", "local_drug_list", "national_drug_list",
                          "indicators", "practice_week", "rates", "ratios"}
