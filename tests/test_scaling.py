"""Work per task stays bounded when tables grow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.temporal import WeekSet
from cohortlens.plans import aggregate, cohort, features, indicators, patient_weeks, rates, refresh
from cohortlens.plans.study import Study
from cohortlens.spec import COUNT_COLUMNS, PLAN, PREDNISOLONE, PREVENTER, RELIEVERS, REVIEW

WEEKS = WeekSet.between(202001, 202010)


def _registered(spark, practices, patients):
    return spark.range(practices * patients).selectExpr(
        f"concat('P', id div {patients}) practice_id", "id patient_id", "0 first_week", "9 last_week", "256L person")


def test_more_patient_weeks_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(patient_weeks, "WEEKS_PER_PARTITION", 500)
    merged = patient_weeks.merge_spans([_registered(spark, 20, 50)], WEEKS)
    rows = merged.selectExpr("spark_partition_id() task", "practice_id").groupBy("task").agg(
        {"*": "count", "practice_id": "approx_count_distinct"}).collect()
    assert sum(r["count(1)"] for r in rows) == 10_000
    # 10,000 weeks make 20 tasks. Each holds patients of few practices, not of all 20.
    assert len(rows) >= 18 and max(r["count(1)"] for r in rows) <= 2_000
    assert max(r["approx_count_distinct(practice_id)"] for r in rows) <= 5


def test_more_dated_records_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(patient_weeks, "RECORDS_PER_PARTITION", 100)
    # 1,000 patients with a record every fourteen days, four each.
    days = spark.range(4000).selectExpr("concat('P', id div 1000) practice_id", "id div 4 patient_id", "int(id % 4) * 14 day")
    smoking = days.selectExpr("practice_id", "patient_id", "date_add(date'2019-08-01', day) status_date", "'activesmoker' status")

    def found(category):
        return days.selectExpr("practice_id", "patient_id", "date_add(date'2020-01-01', day) indicator_date",
                               f"'{category}' category")

    for spans in (cohort.smoking_spans(smoking, WEEKS), features.plan_spans(found(PLAN), WEEKS),
                  features.review_spans(found(REVIEW), WEEKS), features.anchor_spans(found(PREDNISOLONE), WEEKS)):
        tasks = spans.selectExpr("spark_partition_id() task").groupBy("task").count().collect()
        # 4,000 records make 40 tasks.
        assert len(tasks) >= 35 and max(r["count"] for r in tasks) <= 300


def test_more_coded_records_get_more_merging_tasks(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(indicators, "RECORDS_PER_MERGE", 300)
    merge, merged = indicators.merge_indicators, []
    monkeypatch.setattr(indicators, "merge_indicators", lambda *a, **k: merged.append(merge(*a, **k)) or merged[-1])
    study = Study(spark, tiny)
    assert study.indicators.count() > 0
    refresh.resume_indicator_load(spark, tiny, str(tmp_path / "store"), study=study)
    records = study.t.clinical_events.count() + study.t.prescriptions.count()
    assert len(merged) == 2 and records > 9_000
    for rows in merged:
        tasks = rows.groupBy(F.spark_partition_id()).count().collect()
        # One task for each 300 records read, of which some are indicators; the load leaves out no source.
        assert len(tasks) >= 0.9 * records / 300 and max(r["count"] for r in tasks) <= 300


def test_rates_are_worked_out_by_many_tasks(spark):
    usage = spark.range(400).selectExpr("concat('P', id) practice_id", "2020 iso_year", "1 iso_week", "false is_part_week")
    counts = usage.selectExpr("practice_id", "iso_year", "iso_week", *[f"1L {c}" for c in COUNT_COLUMNS])
    practices = usage.selectExpr("practice_id", "practice_id practice_key")
    rows = rates.publish_rates(usage, counts, practices)
    tasks = rows.selectExpr("scope", "measure", "spark_partition_id() task").groupBy("scope", "measure").agg(
        {"task": "approx_count_distinct", "*": "count"}).collect()
    assert len(tasks) == 42 and {r["count(1)"] for r in tasks} == {400}
    assert min(r["approx_count_distinct(task)"] for r in tasks) >= 4


def test_counts_work_on_runs_of_equal_weeks(spark):
    # Made-up patients with birthdays, reviews and episodes around the end of February.
    day = dt.date
    born = [day(y, 2, 26) + dt.timedelta(i % 5) for i, y in enumerate([1955, 1956, 2003, 2004, 2015, 2016, 2019, 2020] * 5)]
    people = spark.createDataFrame(
        [(f"P{i % 2}", i, b, "MF"[i % 2], max(b, day(2018, 1, 1)), None if i % 3 else day(2021, 3, 1 + i % 28), i == 7)
         for i, b in enumerate(born)],
        "practice_id string, patient_id long, birth_date date, sex string, start_date date, end_date date, opted_out boolean")
    episodes = spark.createDataFrame(
        [(f"P{i % 2}", i, "Asthma", day(2019, 1, 1) + dt.timedelta(37 * i), day(2020, 1, 1) + dt.timedelta(31 * i))
         for i in range(40)], "practice_id string, patient_id long, risk_group string, start_date date, end_date date")
    found = spark.createDataFrame(
        [(f"P{i % 2}", i, day(2019, 2, 26) + dt.timedelta(i % 5 + 366 * k), c)
         for i in range(40) for k, c in enumerate([REVIEW, PREDNISOLONE, PLAN])]
        + [(f"P{i % 2}", i, day(2019, 3, 15) + dt.timedelta(37 * i), c) for i in range(40) for c in (PREVENTER, RELIEVERS[0])],
        "practice_id string, patient_id long, indicator_date date, category string")
    every = WeekSet.between(201901, 202252)
    for weeks in (every, every.subset([8, 9, 40, 60, 61, 112, 113, 114])):
        spans = [cohort.registration_spans(people, weeks), cohort.episode_spans(episodes, weeks),
                 features.anchor_spans(found, weeks), features.inhaler_spans(found, weeks),
                 features.plan_spans(found, weeks), features.review_spans(found, weeks)]
        runs = patient_weeks.patient_runs(spans, weeks).localCheckpoint()
        single = patient_weeks.patient_weeks(spans, weeks).localCheckpoint()
        by_run = aggregate.practice_week_counts(runs, weeks).orderBy("practice_id", "week_idx").collect()
        assert by_run == aggregate.practice_week_counts(single, weeks).orderBy("practice_id", "week_idx").collect()
        assert len(by_run) == 2 * len(weeks.indices)
        if weeks is every:
            assert sum(r.Preventers for r in by_run) > 0 and runs.count() * 5 < single.count()


def test_practice_weeks_are_counted_from_runs(spark, tiny):
    study = Study(spark, tiny)
    seen = []
    count = aggregate.practice_week_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(aggregate, "practice_week_counts", lambda rows, weeks: seen.append(rows) or count(rows, weeks))
        assert study.practice_week.count() > 0
    # Most weeks of a patient repeat the week before, so counting must not see each of them.
    assert seen[0].count() * 3 < study.patient_week.count()
