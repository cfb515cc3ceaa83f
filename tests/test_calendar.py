"""ISO week arithmetic and the week-span operators."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions.calendar import iso_monday, monday_of, year_week
from cohortlens.operators.temporal import (
    WeekSet,
    asof_weeks,
    expand_weeks,
    weeks_covered,
    weeks_of_day,
    weeks_overlapped,
)
from cohortlens.plans.audits import practice_week_completeness
from cohortlens.plans.weeks import latest_complete_week, pending_weeks


def test_iso_year_week_at_year_edges(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),)], "d date")
    got = [r[0] for r in df.select(year_week(F.col("d"))).collect()]
    assert got == [201901, 202053, 202101]


def test_iso_monday_matches_python(spark):
    df = spark.createDataFrame([(2020, 53), (2021, 1), (2019, 1)], "y int, w int")
    got = [r[0] for r in df.select(iso_monday(F.col("y"), F.col("w"))).collect()]
    assert got == [monday_of(202053), monday_of(202101), monday_of(201901)]


def test_week_set_calendar(spark):
    weeks = WeekSet.between(202052, 202102)
    rows = weeks.calendar(spark).orderBy("week_idx").collect()
    assert [r.year_week for r in rows] == [202052, 202053, 202101, 202102]
    w = rows[2]
    assert (w.week_start, w.week_end, w.lookback_start) == (
        dt.date(2021, 1, 4), dt.date(2021, 1, 10), dt.date(2020, 10, 12))


def test_weeks_covered_boundaries(spark):
    weeks = WeekSet.between(202101, 202101)
    df = spark.createDataFrame(
        [("in", dt.date(2020, 10, 12), None), ("late", dt.date(2020, 10, 13), None),
         ("ended", dt.date(2019, 1, 1), dt.date(2021, 1, 9))], "k string, s date, e date")
    got = {r.k for r in weeks_covered(df, weeks, F.col("s"), F.col("e"), start_lag_days=84).collect()}
    assert got == {"in"}


def test_weeks_overlapped_boundaries(spark):
    weeks = WeekSet.between(202101, 202101)
    df = spark.createDataFrame(
        [("ends_monday", dt.date(2020, 1, 1), dt.date(2021, 1, 4)),
         ("ends_sunday_before", dt.date(2020, 1, 1), dt.date(2021, 1, 3))], "k string, s date, e date")
    got = {r.k for r in weeks_overlapped(df, weeks, F.col("s"), F.col("e")).collect()}
    assert got == {"ends_monday"}


def test_weeks_of_day_five_week_window(spark):
    weeks = WeekSet.between(202050, 202105)
    df = spark.createDataFrame([(dt.date(2020, 12, 7),)], "d date")
    spans = weeks_of_day(df, weeks, F.col("d"), before=28, after=0)
    got = sorted(r.week_idx for r in expand_weeks(spans, weeks).collect())
    assert [weeks.index_of(y) for y in (202050, 202051, 202052, 202053, 202101)] == got


def test_asof_weeks_takes_latest_state(spark):
    weeks = WeekSet.between(202101, 202103)
    df = spark.createDataFrame(
        [("p", dt.date(2020, 12, 1), "a"), ("p", dt.date(2021, 1, 12), "b")], "k string, d date, v string")
    got = {(r.week_idx, r.v) for r in expand_weeks(asof_weeks(df, weeks, ["k"], "d", 6), weeks).collect()}
    assert got == {(0, "a"), (1, "b"), (2, "b")}


def test_latest_complete_week_strictly_before_run_end(spark):
    usage = spark.createDataFrame(
        [("s", "P", 2020, 53, False), ("s", "P", 2021, 1, False)],
        "source string, practice_id string, iso_year int, iso_week int, is_part_week boolean")

    def runs(ts):
        return spark.createDataFrame([("u", "usage", 202101, ts)],
                                     "run_name string, run_kind string, iso_year_week int, finished_at timestamp_ntz")

    at_midnight = latest_complete_week(usage, runs(dt.datetime(2021, 1, 10, 0, 0))).first()
    after = latest_complete_week(usage, runs(dt.datetime(2021, 1, 10, 0, 1))).first()
    assert at_midnight.year_week == 202053
    assert after.year_week == 202101


def test_weeks_that_a_year_does_not_have_never_count(spark):
    usage = spark.createDataFrame(
        [("s", "P", 2021, 1, False), ("s", "P", 2021, 53, False), ("s", "P", 2022, 0, False)],
        "source string, practice_id string, iso_year int, iso_week int, is_part_week boolean")
    runs = spark.createDataFrame([("u", "usage", 202201, dt.datetime(2022, 3, 1))],
                                 "run_name string, run_kind string, iso_year_week int, finished_at timestamp_ntz")
    assert latest_complete_week(usage, runs).first().year_week == 202101
    nobody = spark.createDataFrame([], "practice_id string, iso_year int, iso_week int")
    why = practice_week_completeness(usage, nobody, 201901, 202101).collect()
    assert {(r.iso_year, r.iso_week): r.reason for r in why} == {
        (2021, 1): "no_patients", (2021, 53): "no_such_week", (2022, 0): "no_such_week"}


def test_latest_complete_week_none_gives_null_row(spark):
    usage = spark.createDataFrame([("s", "P", 2021, 1, True)],
                                  "source string, practice_id string, iso_year int, iso_week int, is_part_week boolean")
    runs = spark.createDataFrame([("u", "usage", 202101, dt.datetime(2022, 1, 1))],
                                 "run_name string, run_kind string, iso_year_week int, finished_at timestamp_ntz")
    rows = latest_complete_week(usage, runs).collect()
    assert len(rows) == 1 and rows[0].year_week is None


def test_pending_weeks_fill_gaps_and_tail(spark):
    weeks = WeekSet.between(202052, 202102)
    stored = spark.createDataFrame([(202053,)], "year_week int")
    got = sorted(r.year_week for r in pending_weeks(spark, weeks, stored).collect())
    assert got == [202052, 202101, 202102]
