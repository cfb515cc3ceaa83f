"""Tables that are folders of part files, and stores that an earlier run left unfinished or empty."""

import os

import pytest

from cohortlens import jobs
from cohortlens.plans import ratios, refresh
from cohortlens.sources import store
from cohortlens.streaming import ingest
from compare import rows_of


def _rows(df):
    return rows_of(df.toPandas(), list(df.columns))


@pytest.fixture(scope="module")
def folders(spark, tiny, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("clinical_events", "prescriptions", "registrations", "risk_episodes", "smoking_events", "vaccinations",
                 "practice_usage", "practices", "extract_runs", "code_rules", "concept_relations", "concept_terms"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_streams_read_every_part_file(spark, folders, scratch):
    streamed = ingest.stream_indicator_ingest(spark, folders, f"{scratch}/a")
    assert _rows(streamed) == _rows(jobs.ingest_indicators(spark, folders).select(streamed.columns))
    counts = ingest.weekly_indicator_counts_stream(spark, folders, f"{scratch}/b")
    assert counts.agg({"indicator_rows": "sum"}).first()[0] == streamed.count()


def test_a_stopped_first_write_counts_as_nothing_stored(spark, tmp_path):
    os.makedirs(tmp_path / "table/_temporary/0")
    target, batch = str(tmp_path / "table"), spark.createDataFrame([(1, "a")], "k int, v string")
    assert store.read_if_exists(spark, target) is None
    store.append_new_rows(target, batch, ["k"])
    store.append_new_rows(target, batch, ["k"])
    assert spark.read.parquet(target).count() == 1


def test_no_complete_week(spark, folders, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(folders):
        if name != "extract_runs.parquet":
            os.symlink(f"{folders}/{name}", tables / name)
    runs = spark.read.parquet(f"{folders}/extract_runs.parquet")
    runs.where("run_kind <> 'usage'").write.parquet(f"{tables}/extract_runs.parquet")
    assert refresh.weekly_aggregate_backfill(spark, str(tables), f"{tmp_path}/store").count() == 0
    counts = dict(refresh.weekly_refresh(spark, str(tables), f"{tmp_path}/store").collect())
    assert counts["practice_week"] == 0


def test_failed_ratios_leave_both_published_tables(spark, folders, tmp_path, monkeypatch):
    root = str(tmp_path)
    for name in ("rates", "ratios"):
        store.replace_table(f"{root}/{name}", spark.range(3))

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ratios, "publish_ratios", fail)
    with pytest.raises(RuntimeError):
        refresh.publish(spark, folders, root, refresh.read_practice_weeks(spark, f"{root}/practice_week"))
    assert store.read_current(spark, f"{root}/rates").count() == store.read_current(spark, f"{root}/ratios").count() == 3
