"""Stored tables that are corrected later: whole replacements that a stopped run cannot damage."""

from cohortlens import jobs
from cohortlens.plans import audits, corrections, refresh
from cohortlens.plans.study import Study
from cohortlens.session import cut_lineage
from cohortlens.sources import store
from cohortlens.spec import COUNT_COLUMNS
from small_study import D, patient, write_study


def _values(spark, table):
    return sorted(r.x for r in store.read_or_empty(spark, table, "x int, part int").collect())


def test_appends_follow_a_replaced_table(spark, scratch):
    table = f"{scratch}/numbers"

    def rows(*values):
        return spark.createDataFrame([(v, v % 2) for v in values], "x int, part int")

    store.append_new_rows(table, rows(1, 2, 3), ["x"], partition_by=("part",))
    assert store.superseded_folders(spark, table) == []
    # The replacement is read from the very rows it replaces.
    kept = store.read_if_exists(spark, table, "x int, part int").where("x <> 2")
    store.replace_table(table, kept, partition_by=("part",))
    assert _values(spark, table) == [1, 3]
    store.append_new_rows(table, rows(3, 4), ["x"], partition_by=("part",))
    assert _values(spark, table) == [1, 3, 4]
    assert [f.rsplit("/", 1)[1] for f in store.superseded_folders(spark, table)] == ["part=0", "part=1"]
    # A replacement that stopped before it finished changes nothing.
    rows(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        store.new_version_path(table))
    assert _values(spark, table) == [1, 3, 4]


def test_quarantine_of_clean_extracts_is_empty(spark, tiny, monkeypatch):
    monkeypatch.setattr(audits, "rejected_records", lambda *tables: spark.createDataFrame(
        [], "table_name string, source string, practice_id string, patient_id long, record_date date, reason string"))
    assert jobs.validate_input_extracts(spark, tiny).collect() == []


def test_restated_weeks_list_every_changed_count(spark, scratch):
    late = D(2019, 3, 20)
    folder = write_study(
        spark, f"{scratch}/in", [patient("P", 1), patient("P", 2, sex="M"), patient("Q", 3)],
        [("P", 1, D(2019, 2, 20), "AsthmaExacerbation"),
         # Known only after the weeks were stored; the repeated delivery of the first record changes nothing.
         ("P", 2, D(2019, 2, 25), "AsthmaExacerbation", "rolling", late),
         ("P", 1, D(2019, 2, 20), "AsthmaExacerbation", "rolling", late)])
    root = f"{scratch}/store"
    then = Study(spark, folder, delivered_by=D(2019, 3, 1))
    weeks = then.all_weeks
    target = f"{root}/practice_week"
    # Weeks 8 and 9 are stored; the record of 25 February falls in week 9 and counts in the weeks after it too.
    refresh.aggregate_weeks(spark, folder, target, weeks.subset([7, 8]), stored_indicators=then.indicators)
    changes = sorted(tuple(r) for r in corrections.restate_weeks(spark, folder, root).collect())
    assert changes == [("P", 2019, 9, m, a, b) for m, a, b in [
        ("AsthmaAttack", 1, 2), ("AsthmaAttackMale", 0, 1), ("AsthmaExacerbations", 1, 2), ("NoExacerbations", 1, 0)]]
    stored = refresh.read_practice_weeks(spark, target)
    clean = Study(spark, folder, week_subset=weeks.subset([7, 8])).practice_week.select(stored.columns)
    assert stored.exceptAll(clean).isEmpty() and clean.exceptAll(stored).isEmpty()
    versions = store.superseded_folders(spark, target)
    assert corrections.restate_weeks(spark, folder, root).isEmpty()
    assert store.superseded_folders(spark, target) == versions
    # The increment goes on in the corrected table.
    assert refresh.weekly_aggregate_increment(spark, folder, root).select("iso_week").distinct().count() == 8


def test_practice_weeks_that_come_and_go(spark):
    def state(*rows):
        return spark.createDataFrame([(p, 2019, 1, *[n] * len(COUNT_COLUMNS)) for p, n in rows], ", ".join(
            ["practice_id string, iso_year int, iso_week int", *[f"{c} bigint" for c in COUNT_COLUMNS]]))

    got = corrections.changed_counts(state(("P", 0), ("Q", 1)), state(("Q", 1), ("R", 0))).collect()
    assert len(got) == 2 * len(COUNT_COLUMNS)
    assert {(r.practice_id, r.stored_value, r.new_value) for r in got} == {("P", 0, None), ("R", None, 0)}


def test_purge_of_opted_out_patients(spark, scratch):
    folder = write_study(
        spark, f"{scratch}/in",
        [patient("P", 1), patient("P", 1, start=D(1990, 1, 1), end=D(1995, 1, 1), opted_out=True), patient("P", 2),
         patient("Q", 1), patient("R", 4, opted_out=True)],
        [("P", 1, D(2019, 2, 1), "AsthmaReview"), ("P", 1, D(2019, 1, 1), "AsthmaReview", "bulk_a"),
         ("P", 2, D(2019, 2, 1), "AsthmaReview"), ("P", 9, D(2019, 2, 1), "AsthmaReview"),
         ("Q", 1, D(2019, 2, 1), "AsthmaReview"), ("R", 4, D(2019, 2, 1), "Prednisolone", "bulk_a")])
    root, study = f"{scratch}/store", Study(spark, folder)

    def purge():
        return {r.practice_id: tuple(r)[1:] for r in corrections.purge_opted_out(spark, folder, root).collect()}

    refresh.resume_indicator_load(spark, folder, root, sources=["bulk_a"])
    assert purge() == {"P": (1, 1, 0, 0), "R": (1, 1, 0, 0)}
    # A later load brings rows of an opted-out patient back, and they go again.
    refresh.resume_indicator_load(spark, folder, root)
    assert purge() == {"P": (1, 1, 2, 2), "Q": (0, 0, 1, 1)}
    assert purge() == {"P": (0, 0, 2, 2), "Q": (0, 0, 1, 1)}
    left = refresh.read_indicators(spark, root, study.latest_year_week)
    kept = study.indicators.where("NOT (practice_id = 'P' AND patient_id = 1) AND practice_id <> 'R'")
    assert left.exceptAll(kept).isEmpty() and kept.exceptAll(left).isEmpty()


def test_load_ledger_counts_offered_and_added_rows(spark, scratch):
    day = D(2019, 2, 1)
    folder = write_study(
        spark, f"{scratch}/in", [patient("P", 1)],
        [("P", 1, day, "AsthmaReview", "bulk_a"), ("P", 1, day, "AsthmaReview", "bulk_b"),
         ("P", 1, day, "AsthmaReview", "bulk_b"), ("P", 2, day, "AsthmaReview", "bulk_b"),
         ("P", 2, day, "Antimuscarinics", "rolling")])
    got = {(r.run, r.source, r.feed): (r.offered_rows, r.added_rows)
           for r in jobs.indicator_load_audit(spark, folder).collect()}
    assert len(got) == 15
    assert {k: v for k, v in got.items() if v != (0, 0)} == {
        (1, "bulk_a", "event_indicators"): (1, 1), (2, "bulk_b", "event_indicators"): (2, 1),
        (3, "rolling", "inhaler_indicators_local"): (1, 1)}

    # A run that stored its rows but stopped before its ledger entry: the next one counts those rows.
    root = f"{scratch}/stopped"
    refresh.resume_indicator_load(spark, folder, root)
    again = f"{scratch}/again"
    spark.read.parquet(f"{root}/indicators").write.partitionBy("indicator_month").parquet(f"{again}/indicators")
    refresh.resume_indicator_load(spark, folder, again)
    entries = [sorted(tuple(r) for r in refresh.indicator_load_audit(spark, r).collect()) for r in (root, again)]
    assert entries[0] == entries[1] and sum(e[-1] for e in entries[0]) == 3


def test_weekly_load_reads_only_the_months_it_touches(spark, scratch, monkeypatch):
    def rows(*days):
        return spark.createDataFrame([(d, d.month) for d in days], "d date, month int")

    table = f"{scratch}/days"
    store.append_new_rows(table, rows(D(2019, 1, 1), D(2019, 2, 1), D(2019, 3, 1)), ["d"], partition_by=("month",))
    plans = []
    monkeypatch.setattr(store, "cut_lineage", lambda df, label: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or cut_lineage(df, label))
    store.append_new_rows(table, rows(D(2019, 3, 1), D(2019, 3, 2)), ["d"], partition_by=("month",))
    assert len(plans) == 1 and "PartitionFilters: [isnotnull(month" in plans[0] and "= 3)" in plans[0]
    assert spark.read.parquet(table).count() == 4
    store.append_new_rows(table, rows(D(2019, 3, 3)), ["d"], partition_by=("month",))
    store.compact_table(spark, table, ("month",))
    assert len(list(spark.read.parquet(store.location(spark, table)).inputFiles())) <= 3
    assert store.read_if_exists(spark, table).count() == 5
