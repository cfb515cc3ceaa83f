"""Approximate weekly summaries from mergeable sketches.

Distinct patients use HyperLogLog sketches (``hll_sketch_agg``) with about 1% error; small groups are
counted exactly. Quantiles use
``percentile_approx``, whose per-group summaries are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import iso_week, iso_year

# log2 of the HLL sketch's register count: relative standard error about 1.04 / sqrt(2**14).
HLL_LG_K = 14
# Groups of up to this many patients are counted exactly.
EXACT_UP_TO = 100
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_weekly_distinct_patients(valid_events: DataFrame) -> DataFrame:
    """Patients per practice and ISO week: exact up to ``EXACT_UP_TO``, estimated beyond.

    Only the rows of groups that the sketch finds small are shuffled to be counted.
    """
    group = ["practice_id", "iso_year", "iso_week"]
    rows = valid_events.select(
        "practice_id", iso_year(F.col("event_date")).alias("iso_year"),
        iso_week(F.col("event_date")).alias("iso_week"), "patient_id",
    )
    estimates = rows.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", HLL_LG_K)).cast("double").alias("estimate"))
    small = estimates.where(F.col("estimate") <= EXACT_UP_TO * 1.1).select(*group)
    counted = rows.join(small, group, "left_semi").groupBy(*group).agg(F.count_distinct("patient_id").alias("exact"))
    return estimates.join(counted, group, "left").select(
        *group, F.coalesce(F.col("exact").cast("double"), F.col("estimate")).alias("approx_patients"))


def weekly_quantiles(df: DataFrame, value: str, out_type: str, names: tuple[str, str]) -> DataFrame:
    """Per week: exact row count and approximate median and 90th percentile of ``value``."""
    q = F.percentile_approx(value, [0.5, 0.9], QUANTILE_ACCURACY)
    return df.groupBy("iso_year", "iso_week").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "iso_year", "iso_week", F.col("n").cast("long"),
        F.col("q")[0].cast(out_type).alias(names[0]), F.col("q")[1].cast(out_type).alias(names[1]),
    )


def approx_cohort_age_quantiles(cohort: DataFrame) -> DataFrame:
    """Age quantiles of the cohort's patient-weeks of each week."""
    return weekly_quantiles(cohort, "age", "int", ("age_p50", "age_p90"))


def approx_network_ratio_quantiles(ratios: DataFrame) -> DataFrame:
    return weekly_quantiles(ratios, "ratio", "double", ("ratio_p50", "ratio_p90"))
