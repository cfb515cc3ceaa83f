"""Practice-week aggregation: 42 counts of patient-weeks plus the two inhaler-ratio spreads.

One ``groupBy(practice, week).agg(count_if...)``: every count is algebraic, so Spark combines it
map-side before the shuffle and a practice holding a third of the rows costs no more than the
others. The network and leave-one-out spreads come from exact per-practice moments (see
``operators.spread``), never from pairing practices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_quotient
from cohortlens.operators.spread import leave_one_out_sd, moment_columns, network_sd, with_spreads
from cohortlens.operators.temporal import WeekSet, expand_weeks
from cohortlens.spec import AGE_BANDS, COUNT_COLUMNS, NO_EXACERBATION, SEVERITY_LABELS

WEEK = ["iso_year", "iso_week"]
# Stored column order of the practice-week table.
PRACTICE_WEEK_COLUMNS = ["iso_year", "iso_week", "year_week", "week_start", "week_end", "practice_id",
                         *COUNT_COLUMNS, "sd_network", "sd_rest"]


def count_expressions(sign: Column | None = None) -> dict[str, Column]:
    """Each of the 42 practice-week counts as an aggregate over patient-week features.

    With ``sign`` (1 or -1), rows with -1 are taken off instead of counted.
    """
    def number(which: Column) -> Column:
        return F.count_if(which) if sign is None else F.coalesce(F.sum(F.when(which, sign)), F.lit(0))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value if sign is None else value * sign), F.lit(0))

    prev = F.col("prevalent")
    sex_m = F.col("sex") == "M"
    sex_f = F.col("sex") == "F"
    label = F.col("label")
    smoke = F.col("smoking_status")
    c: dict[str, Column] = {
        "TotalDenominator": number(F.lit(True)),
        "AsthmaPrevalence": number(prev),
        "AsthmaIncidence": number(prev & F.col("incident")),
        "AsthmaMale": number(prev & sex_m),
        "AsthmaFemale": number(prev & sex_f),
    }
    for band, _, _ in AGE_BANDS:
        c[f"Asthma{band}"] = number(prev & (F.col("age_band") == band))
    c["AsthmaExacerbations"] = number(prev & (label != NO_EXACERBATION))
    for lab in SEVERITY_LABELS:
        c[lab] = number(prev & (label == lab))
    c["NoExacerbations"] = number(prev & (label == NO_EXACERBATION))
    for lab in SEVERITY_LABELS:
        c[f"{lab}Male"] = number(prev & (label == lab) & sex_m)
        c[f"{lab}FeMale"] = number(prev & (label == lab) & sex_f)
    c["AsthmaManagementPlanGiven"] = number(prev & (F.col("plan_status") == "Given"))
    c["NoAsthmaManagementPlan"] = number(prev & (F.col("plan_status") == "Declined"))
    c["AsthmaReviewInLast12Months"] = number(prev & F.col("reviewed"))
    c["AsthmaActiveSmoker"] = number(prev & (smoke == "ActiveSmoker"))
    c["AsthmaNonSmoker"] = number(prev & (smoke == "Non-smoker"))
    c["AsthmaExSmoker"] = number(prev & (smoke == "Ex-Smoker"))
    c["AsthmaUnknownSmokerStatus"] = number(prev & (smoke == "Unknown"))
    c["PopulationMale"] = number(sex_m)
    c["PopulationFemale"] = number(sex_f)
    for band, _, _ in AGE_BANDS:
        c[f"Population{band}"] = number(F.col("age_band") == band)
    c["PopulationActiveSmoker"] = number(smoke == "ActiveSmoker")
    c["PopulationNonSmoker"] = number(smoke == "Non-smoker")
    c["PopulationExSmoker"] = number(smoke == "Ex-Smoker")
    c["AsthmaPneumoVaccine65Plus"] = number(prev & F.col("vaccinated") & (F.col("age_band") == "65Plus"))
    c["InhaledRelievers"] = total(F.when(prev, F.col("relievers")))
    c["Preventers"] = total(F.when(prev, F.col("preventers")))
    assert tuple(c) == COUNT_COLUMNS
    return c


def network_ratio_sd(ratios: DataFrame) -> DataFrame:
    """Per week: number of patient ratios in the network and their sample standard deviation."""
    sd = network_sd(ratios, ["week_idx"], "ratio")
    return sd.select("week_idx", F.col("n_values").alias("n_ratios"), F.col("sd").alias("sd_network"))


def leave_one_out_ratio_sd(ratios: DataFrame) -> DataFrame:
    """Per (practice, week) with own ratios: spread of the ratios of all other practices."""
    return leave_one_out_sd(ratios, ["week_idx"], "practice_id", "ratio")


def _counts(features: DataFrame, sign: Column | None = None) -> DataFrame:
    return features.groupBy("practice_id", "week_idx").agg(
        *[e.cast("long").alias(n) for n, e in count_expressions(sign).items()],
        *moment_columns(F.col("ratio"), sign=sign))


def _run_counts(runs: DataFrame, weeks: WeekSet) -> DataFrame:
    """Counts of practice-weeks from runs of weeks.

    A run adds its patient in its first week and takes them off after its last. The counts of a week are the
    sum of a practice's changes up to then, and hold until its next change.
    """
    ends = F.array(F.struct(F.col("week_idx").alias("week"), F.lit(1).alias("sign")),
                   F.struct((F.col("last_week") + 1).alias("week"), F.lit(-1).alias("sign")))
    ends = runs.withColumn("_end", F.explode(ends)).withColumns({"week_idx": F.col("_end.week"), "_sign": F.col("_end.sign")})
    changes = _counts(ends, F.col("_sign"))
    practice = Window.partitionBy("practice_id").orderBy("week_idx")
    so_far = practice.rowsBetween(Window.unboundedPreceding, 0)
    levels = changes.select(
        "practice_id", F.col("week_idx").alias("first_week"),
        F.coalesce(F.lead("week_idx").over(practice) - 1, F.lit(weeks.hi)).alias("last_week"),
        *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in changes.dtypes if c not in ("practice_id", "week_idx")])
    return expand_weeks(levels.where("TotalDenominator > 0"), weeks)


def practice_week_counts(features: DataFrame, weeks: WeekSet) -> DataFrame:
    """One row per practice-week with a registered patient: 42 counts, ``sd_network``, ``sd_rest``.

    ``features`` is the patient-week table (with ``week_idx``), or that of runs of weeks (with ``last_week``
    too). It is read and aggregated once: both spreads follow from each practice-week's count, sum and sum of
    squares of the patients' ratios.
    """
    counts = _run_counts(features, weeks) if "last_week" in features.columns else _counts(features)
    out = with_spreads(counts, ["week_idx"]).withColumnRenamed("sd", "sd_network")
    out = weeks.with_week_columns(out, "iso_year", "iso_week", "year_week", "week_start", "week_end")
    return out.select("week_idx", *PRACTICE_WEEK_COLUMNS)


def prevalence_vs_network(practice_week: DataFrame) -> DataFrame:
    """Each practice-week's prevalence against the prevalence of all other practices that week."""
    pw = practice_week.select("practice_id", *WEEK, F.col("AsthmaPrevalence").alias("prevalent"),
                              F.col("TotalDenominator").alias("population"))
    totals = pw.groupBy(*WEEK).agg(F.sum("prevalent").alias("tp"), F.sum("population").alias("tn"))
    j = pw.join(totals, WEEK)
    rest_prev = (F.col("tp") - F.col("prevalent")).cast("long")
    rest_pop = (F.col("tn") - F.col("population")).cast("long")
    return j.select(
        "practice_id", *WEEK, "prevalent", "population",
        exact_quotient(F.col("prevalent"), F.col("population"), 8).alias("rate"),
        rest_prev.alias("rest_prevalent"), rest_pop.alias("rest_population"),
        exact_quotient(rest_prev, rest_pop, 8).alias("rest_rate"),
    )


def rolling_prevalence(practice_week: DataFrame, weeks_back: int = 12) -> DataFrame:
    """Each practice's prevalence over a week and the ``weeks_back`` before it, against all others'.

    Sums run over calendar weeks, so a missing week is not replaced by an older one. The network's sums
    come from one total per week, each of which counts in the windows that hold it.
    """
    pw = practice_week.select("practice_id", "week_idx", *WEEK, F.col("AsthmaPrevalence").alias("cases"),
                              F.col("TotalDenominator").alias("people"))
    totals = pw.groupBy("week_idx").agg(F.sum("cases").alias("cases"), F.sum("people").alias("people"))
    network = totals.select(
        F.explode(F.sequence("week_idx", F.col("week_idx") + weeks_back)).alias("week_idx"), "cases", "people",
    ).groupBy("week_idx").agg(F.sum("cases").alias("all_cases"), F.sum("people").alias("all_people"))
    window = Window.partitionBy("practice_id").orderBy("week_idx").rangeBetween(-weeks_back, 0)
    own = pw.select(
        "practice_id", "week_idx", *WEEK, F.count(F.lit(1)).over(window).alias("weeks"),
        F.sum("cases").over(window).alias("prevalent"), F.sum("people").over(window).alias("population"))
    return own.join(network, "week_idx").withColumns({
        "rest_prevalent": F.col("all_cases") - F.col("prevalent"),
        "rest_population": F.col("all_people") - F.col("population"),
    }).select(
        "practice_id", *WEEK, "weeks", "prevalent", "population",
        exact_quotient(F.col("prevalent"), F.col("population"), 8).alias("rate"),
        "rest_prevalent", "rest_population",
        exact_quotient(F.col("rest_prevalent"), F.col("rest_population"), 8).alias("rest_rate"),
    )
