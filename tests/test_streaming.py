"""Streamed extracts end in the same indicator table as the batch load, whatever the arrival order."""

from pyspark.sql import functions as F

from cohortlens.plans.study import Study
from cohortlens.streaming import ingest as streams
from compare import rows_of


def _rows(df):
    return rows_of(df.toPandas(), list(df.columns))


def _split_by_source(spark, folder, table, target, sources):
    """Write one file per source into ``target``, in the given order (arrival order of the stream)."""
    rows = spark.read.parquet(f"{folder}/{table}.parquet")
    for i, src in enumerate(sources):
        rows.where(F.col("source") == src).coalesce(1).write.parquet(f"{target}/part={i:02d}-{src}")


def _stage(spark, folder, base, sources):
    events, rx = f"{base}/events", f"{base}/rx"
    _split_by_source(spark, folder, "clinical_events", events, sources)
    _split_by_source(spark, folder, "prescriptions", rx, sources)
    return events, rx


def test_late_earlier_source_replaces_winner_and_restart_is_exact(spark, tiny, scratch):
    study = Study(spark, tiny)
    expected = _rows(study.indicators)
    order = [r.source for r in study.catalog.orderBy(F.col("source_order").desc()).collect()]
    root = f"{scratch}/stream"
    # First run sees only the differential extract.
    events, rx = _stage(spark, tiny, f"{scratch}/in", order[:1])
    streams.stream_indicators(spark, study, events + "/*", rx + "/*", root)
    partial = streams.current_indicators(spark, study, root)
    assert partial.select("source").distinct().count() == 1
    # The bulk extracts arrive later; the query restarts on the same checkpoint.
    _split_by_source(spark, tiny, "clinical_events", f"{scratch}/in/events", order[1:])
    _split_by_source(spark, tiny, "prescriptions", f"{scratch}/in/rx", order[1:])
    streams.stream_indicators(spark, study, events + "/*", rx + "/*", root)
    assert _rows(streams.current_indicators(spark, study, root)) == expected
    # A restart with nothing new changes nothing.
    streams.stream_indicators(spark, study, events + "/*", rx + "/*", root)
    assert _rows(streams.current_indicators(spark, study, root)) == expected


def test_weekly_counts_stream_matches_indicator_table(spark, tiny, scratch):
    study = Study(spark, tiny)
    order = [r.source for r in study.catalog.orderBy(F.col("source_order").desc()).collect()]
    events, rx = _stage(spark, tiny, f"{scratch}/in", order[:1])
    root = f"{scratch}/counts"
    streams.stream_weekly_counts(spark, study, events + "/*", rx + "/*", root)
    first = streams.current_weekly_counts(spark, root)
    columns = [*streams.COUNT_KEY, "slice", "indicator_rows", "patients"]
    before = {tuple(r)[:5]: tuple(r)[5:] for r in spark.read.parquet(f"{root}/weekly_counts").select(columns).collect()}
    assert {k[:4] for k in before} == {tuple(r)[:4] for r in first.collect()}
    # Records of the same weeks arrive late, after a restart.
    _split_by_source(spark, tiny, "clinical_events", f"{scratch}/in/events", order[1:])
    _split_by_source(spark, tiny, "prescriptions", f"{scratch}/in/rx", order[1:])
    streams.stream_weekly_counts(spark, study, events + "/*", rx + "/*", root)
    emitted = spark.read.parquet(f"{root}/weekly_counts").where("batch_id > 0").select(columns).collect()
    assert any(tuple(r)[:5] in before and before[tuple(r)[:5]] != tuple(r)[5:] for r in emitted)
    got = streams.current_weekly_counts(spark, root)
    ind = study.indicators.select(
        "practice_id", "patient_id", "category",
        F.year(F.date_add(F.date_sub("indicator_date", F.weekday("indicator_date")), 3)).alias("iso_year"),
        F.weekofyear("indicator_date").alias("iso_week"))
    expected = ind.groupBy("practice_id", "iso_year", "iso_week", "category").agg(
        F.count(F.lit(1)).alias("indicator_rows"), F.count_distinct("patient_id").alias("patients"))
    cols = ["practice_id", "iso_year", "iso_week", "category", "indicator_rows", "patients"]
    assert _rows(got.select(cols)) == _rows(expected.select(cols))
