"""Approximate weekly summaries against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from cohortlens.plans import approx
from cohortlens.plans.study import Study


def test_distinct_patients_within_five_percent_and_exact_when_small(spark, tiny):
    s = Study(spark, tiny)
    from cohortlens.plans.indicators import valid_clinical_records

    valid = valid_clinical_records(s.t.clinical_events, s.t.practice_usage)
    # Repeated rows must not inflate the estimate.
    doubled = valid.unionByName(valid)
    got = approx.approx_weekly_distinct_patients(doubled)
    exact = approx.approx_weekly_distinct_patients(valid).select("practice_id", "iso_year", "iso_week").join(
        valid.select("practice_id", "patient_id",
                     F.year(F.date_add(F.date_sub("event_date", F.weekday("event_date")), 3)).alias("iso_year"),
                     F.weekofyear("event_date").alias("iso_week"))
        .groupBy("practice_id", "iso_year", "iso_week").agg(F.count_distinct("patient_id").alias("n")),
        ["practice_id", "iso_year", "iso_week"])
    rows = got.join(exact, ["practice_id", "iso_year", "iso_week"]).collect()
    assert rows and len(rows) == got.count()
    for r in rows:
        if r.n <= 100:
            assert r.approx_patients == r.n
        else:
            assert abs(r.approx_patients - r.n) <= 0.05 * r.n


def test_synthetic_large_group_within_five_percent(spark):
    df = spark.range(0, 50_000).select(
        F.lit("P").alias("practice_id"), F.col("id").alias("patient_id"),
        F.date_add(F.lit("2021-01-04").cast("date"), (F.col("id") % 7).cast("int")).alias("event_date"))
    n = approx.approx_weekly_distinct_patients(df).first().approx_patients
    assert abs(n - 50_000) <= 0.05 * 50_000


def test_many_small_groups_are_all_counted_exactly(spark):
    df = spark.range(0, 2_000_000).select(
        (F.col("id") % 20_000).cast("string").alias("practice_id"), F.col("id").alias("patient_id"),
        F.lit("2021-01-04").cast("date").alias("event_date"))
    counts = approx.approx_weekly_distinct_patients(df).groupBy("approx_patients").count().collect()
    assert [(r.approx_patients, r["count"]) for r in counts] == [(100.0, 20_000)]


def test_ratio_quantiles_within_rank_tolerance(spark):
    ratios = [i % 97 / 8 for i in range(5_000)]
    df = spark.createDataFrame([(2021, 1, r) for r in ratios] + [(2021, 2, 0.5)],
                               "iso_year int, iso_week int, ratio double")
    got = {r.iso_week: r for r in approx.approx_network_ratio_quantiles(df).collect()}
    assert (got[1].n, got[2].n, got[2].ratio_p50, got[2].ratio_p90) == (5_000, 1, 0.5, 0.5)
    assert _within_rank(ratios, got[1].ratio_p50, 0.5) and _within_rank(ratios, got[1].ratio_p90, 0.9)


def _within_rank(values, answer, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == answer]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_cohort_age_quantiles_within_rank_tolerance(spark, tiny):
    s = Study(spark, tiny)
    got = {(r.iso_year, r.iso_week): r for r in approx.approx_cohort_age_quantiles(s.cohort_weeks()).collect()}
    ages = {}
    for r in s.cohort_weeks().select("iso_year", "iso_week", "age").collect():
        ages.setdefault((r.iso_year, r.iso_week), []).append(r.age)
    assert set(got) == set(ages)
    for key, values in ages.items():
        assert got[key].n == len(values)
        assert _within_rank(values, got[key].age_p50, 0.5)
        assert _within_rank(values, got[key].age_p90, 0.9)
