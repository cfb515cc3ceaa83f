"""The annual dataset of the asthma cohort, and how practices compare on it.

Indicators count for a patient only in the weeks that the patient belongs to the cohort. Each indicator is
therefore a span of one week that joins the patient's other spans (``plans.patient_weeks``); the years are
rolled up where the weeks were merged, so that no patient-week is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import day_offset, floor_div7
from cohortlens.functions.codes import age_band, age_in_years
from cohortlens.functions.numeric import round_double, wilson_limits
from cohortlens.operators.temporal import WeekSet, week_span
from cohortlens.plans.cohort import SPAN
from cohortlens.plans.patient_weeks import PATIENT, birth_date_of, sex_of
from cohortlens.plans.study import Study
from cohortlens.spec import AGE_BANDS, ANNUAL_COUNTS

# Patient-weeks have columns of the same names for the weekly ratio, hence the prefix.
WEEKLY = {f"week_{name}": ("bigint", F.sum) for name in ANNUAL_COUNTS}
BANDS = [band for band, _, _ in AGE_BANDS]


def indicator_week_spans(indicators: DataFrame, weeks: WeekSet) -> DataFrame:
    """Each indicator as one week's count of what it is."""
    week = floor_div7(day_offset(F.col("indicator_date"), weeks.base))
    counted = [c for categories in ANNUAL_COUNTS.values() for c in categories]
    return week_span(indicators.where(F.col("category").isin(counted)), weeks, week, week).select(
        *SPAN, *[F.when(F.col("category").isin(list(categories)), F.lit(1).cast("bigint")).alias(f"week_{name}")
                 for name, categories in ANNUAL_COUNTS.items()])


def annual_patients(study: Study) -> DataFrame:
    """One row per asthma patient and ISO year: weeks in the cohort, and what happened in those weeks.

    Sex and age are those of the year's last week in the cohort. A day belongs to the ISO year of its week.
    """
    weeks = study.weeks
    cohort = study.cohort_weeks(spans=[indicator_week_spans(study.indicators, weeks)], extra=WEEKLY)
    years = cohort.groupBy(*PATIENT, "iso_year").agg(
        F.count(F.lit(1)).alias("cohort_weeks"), F.max("week_idx").alias("week_idx"),
        F.max_by("person", "week_idx").alias("person"),
        *[F.coalesce(F.sum(f"week_{name}"), F.lit(0)).alias(name) for name in ANNUAL_COUNTS])
    return years.select(
        *PATIENT, "iso_year", sex_of(F.col("person")).alias("sex"),
        age_in_years(birth_date_of(F.col("person")), weeks.week_end()).alias("age"), "cohort_weeks", *ANNUAL_COUNTS)


def _standardised(affected: Mapping[str, Column], patients: Mapping[str, Column],
                  weights: Mapping[str, Column]) -> Column:
    """Weighted sum of the bands' shares; bands without patients drop out without reweighting."""
    rate = F.lit(0.0)
    for band in BANDS:
        rate = rate + F.when(patients[band] > 0, affected[band] / patients[band] * weights[band]).otherwise(0.0)
    return F.when(sum(patients.values()) > 0, rate)


def practice_comparison(annual: DataFrame, practices: DataFrame,
                        weights: Mapping[str, float] | None = None) -> DataFrame:
    """Each practice's yearly share of patients with at least one event of a kind, against all others.

    Shares are standardised to the age bands of the year's whole cohort, or to ``weights``. One
    aggregation counts patients by practice, year and band; everything after it has a row per practice and
    year. The rest of the network is the year's total without the practice. Practices that may not be
    published count there, and are dropped at the end.
    """
    band = age_band(F.col("age"))
    counts = {f"patients_{b}": F.count_if(band == b) for b in BANDS} | {
        f"{m}_{b}": F.count_if((band == b) & (F.col(m) > 0)) for m in ANNUAL_COUNTS for b in BANDS}
    own = annual.groupBy("practice_id", "iso_year").agg(*[c.alias(n) for n, c in counts.items()])
    network = own.groupBy("iso_year").agg(*[F.sum(n).alias(f"all_{n}") for n in counts])
    both = own.join(network, "iso_year").join(
        practices.where("practice_key IS NOT NULL").select("practice_id", "practice_key"), "practice_id")

    def column(prefix: str) -> dict[str, Column]:
        return {b: F.col(f"{prefix}_{b}") for b in BANDS}

    def rest(prefix: str) -> dict[str, Column]:
        return {b: F.col(f"all_{prefix}_{b}") - F.col(f"{prefix}_{b}") for b in BANDS}

    everyone = sum(column("all_patients").values())
    weight = {b: F.lit(float(weights.get(b, 0))) if weights else F.col(f"all_patients_{b}") / everyone for b in BANDS}
    measures = F.explode(F.array(*[F.struct(
        F.lit(m).alias("measure"), sum(column(m).values()).alias("affected"),
        _standardised(column(m), column("patients"), weight).alias("rate"),
        _standardised(rest(m), rest("patients"), weight).alias("rest_rate")) for m in ANNUAL_COUNTS])).alias("m")
    rows = both.select("practice_id", "practice_key", "iso_year", sum(column("patients").values()).alias("patients"),
                       measures).select("*", "m.*")
    lower, upper = wilson_limits(F.col("rate"), F.col("patients"))
    return rows.select(
        "practice_id", "practice_key", "iso_year", "measure", "patients", "affected",
        round_double(F.col("rate")).alias("rate"), lower.alias("lci"), upper.alias("uci"),
        round_double(F.col("rest_rate")).alias("rest_rate"))
