"""Published reliever-to-preventer ratios, practice against the rest of the network, with limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_quotient, ratio_limits, round_double
from cohortlens.plans.rates import full_practice_weeks, keyed, week_labels
from cohortlens.spec import PRACTICE_SCOPE, REST_SCOPE

WEEK = ["iso_year", "iso_week"]
PRACTICE_WEEK = ["practice_id", "iso_year", "iso_week"]
INPUT_COLUMNS = [*PRACTICE_WEEK, "relievers", "preventers", "sd_network", "sd_rest"]


def ratio_inputs_reporting(usage: DataFrame, practice_week: DataFrame,
                           first_year_week: int = 201901) -> DataFrame:
    """Full practice-weeks with aggregated data; a missing leave-one-out spread falls back to the network's."""
    fpw = full_practice_weeks(usage, first_year_week, drop_blank=False)
    pw = practice_week.select(*PRACTICE_WEEK, F.col("InhaledRelievers").alias("relievers"),
                              F.col("Preventers").alias("preventers"), "sd_network", "sd_rest")
    return fpw.join(pw, PRACTICE_WEEK).select(
        *PRACTICE_WEEK, "relievers", "preventers", "sd_network",
        F.coalesce("sd_rest", "sd_network").alias("sd_rest"),
    )


def ratio_inputs_missing(usage: DataFrame, practice_week: DataFrame,
                         first_year_week: int = 201901) -> DataFrame:
    """Full practice-weeks without data, in weeks where some practice has data; spread = network's."""
    fpw = full_practice_weeks(usage, first_year_week, drop_blank=False)
    missing = fpw.join(practice_week.select(*PRACTICE_WEEK), PRACTICE_WEEK, "left_anti")
    week_sd = practice_week.groupBy(*WEEK).agg(F.max("sd_network").alias("week_sd"))
    return missing.join(week_sd, WEEK).select(
        *PRACTICE_WEEK,
        F.lit(None).cast("long").alias("relievers"), F.lit(None).cast("long").alias("preventers"),
        F.lit(None).cast("double").alias("sd_network"), F.col("week_sd").alias("sd_rest"),
    )


def ratio_inputs(usage: DataFrame, practice_week: DataFrame) -> DataFrame:
    return ratio_inputs_reporting(usage, practice_week).select(INPUT_COLUMNS).unionByName(
        ratio_inputs_missing(usage, practice_week).select(INPUT_COLUMNS)
    )


def ratio_practice_vs_rest(inputs: DataFrame) -> DataFrame:
    """Two rows per input: the practice's own totals with the network spread, and the rest of the
    network (week totals minus own, own NULL as 0) with the leave-one-out spread."""
    totals = inputs.groupBy(*WEEK).agg(F.sum("relievers").alias("tr"), F.sum("preventers").alias("tp"))
    j = inputs.join(totals, WEEK)
    practice = j.select(*PRACTICE_WEEK, F.lit(PRACTICE_SCOPE).alias("scope"), "relievers",
                        "preventers", F.col("sd_network").alias("sd"))
    rest = j.select(
        *PRACTICE_WEEK, F.lit(REST_SCOPE).alias("scope"),
        (F.col("tr") - F.coalesce("relievers", F.lit(0))).cast("long").alias("relievers"),
        (F.col("tp") - F.coalesce("preventers", F.lit(0))).cast("long").alias("preventers"),
        F.col("sd_rest").alias("sd"),
    )
    return practice.unionByName(rest)


def ratio_intervals(rows: DataFrame) -> DataFrame:
    """Add ratio = relievers / preventers and approximate 95% limits ``ratio ± 1.96·sd/√preventers``."""
    ok = F.col("relievers").isNotNull() & F.col("preventers").isNotNull() & (F.col("preventers") != 0)
    raw = F.when(ok, F.col("relievers").cast("double") / F.col("preventers").cast("double"))
    lci, uci = ratio_limits(raw, F.col("sd"), F.col("preventers"))
    return rows.select(
        "*", F.when(ok, exact_quotient(F.col("relievers"), F.col("preventers"), 8)).alias("ratio"),
        lci.alias("lci"), uci.alias("uci"),
    )


RATIO_OUTPUT = ["iso_year", "iso_week", "week_start", "week_end", "date_range", "practice_id",
                "scope", "practice_key", "relievers", "preventers", "sd", "ratio", "lci", "uci"]


def publish_ratios(usage: DataFrame, practice_week: DataFrame, practices: DataFrame) -> DataFrame:
    rows = ratio_intervals(ratio_practice_vs_rest(ratio_inputs(usage, practice_week)))
    rows = rows.withColumn("sd", round_double(F.col("sd"), 8))
    return keyed(week_labels(rows), practices).select(*RATIO_OUTPUT)
