"""Published rates: crude and age-standardised rates with Wilson limits, practice against the rest.

The reporting scaffold is every full practice-week from the first study week, including weeks not
yet aggregated, crossed with the measures. Counts travel wide (one row per practice-week with the
count columns) through the joins and the network totals, and are turned into one row per measure
only at the end with a single ``explode``; the rest of the network is the week's total minus the
practice's own counts (own NULL taken as 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import iso_monday
from cohortlens.functions.numeric import exact_quotient, round_double, wilson_limits
from cohortlens.spec import (
    AGE_BANDS,
    DENOMINATOR_COLUMNS,
    PRACTICE_SCOPE,
    RATE_MEASURES,
    REST_SCOPE,
    STANDARD_WEIGHTS,
    STANDARDISED_MEASURE,
)

WEEK = ["iso_year", "iso_week"]
PRACTICE_WEEK = ["practice_id", "iso_year", "iso_week"]
MEASURE_NAMES = [m for m, _ in RATE_MEASURES]
RATE_COUNT_COLUMNS = list(dict.fromkeys([*MEASURE_NAMES, *DENOMINATOR_COLUMNS]))


def _year_week() -> Column:
    return F.col("iso_year") * 100 + F.col("iso_week")


def reportable(practice_week: DataFrame, first_year_week: int = 201901) -> DataFrame:
    """Practice-week rows from the first study week on, with a non-blank practice id."""
    return practice_week.where(
        (_year_week() >= first_year_week) & (F.trim(F.col("practice_id")) != "")
    )


def unpivot_denominators(practice_week: DataFrame, first_year_week: int = 201901) -> DataFrame:
    """The nine denominator columns of each practice-week as (name, value) rows; NULLs kept."""
    rows = reportable(practice_week, first_year_week).select(*PRACTICE_WEEK, *DENOMINATOR_COLUMNS)
    return rows.unpivot(PRACTICE_WEEK, list(DENOMINATOR_COLUMNS), "name", "value")


def unpivot_numerators(practice_week: DataFrame, first_year_week: int = 201901) -> DataFrame:
    """The twenty rate numerators as rows, each tagged with the name of its denominator."""
    rows = reportable(practice_week, first_year_week)
    items = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("numerator"),
                 F.lit(d).alias("denominator_name"))
        for m, d in RATE_MEASURES
    ])
    return rows.select(*PRACTICE_WEEK, F.inline(items))


def full_practice_weeks(usage: DataFrame, first_year_week: int = 201901,
                        drop_blank: bool = True) -> DataFrame:
    """Distinct practice-weeks reported in full, from the first study week on."""
    rows = usage.where(~F.col("is_part_week") & (_year_week() >= first_year_week))
    if drop_blank:
        rows = rows.where(F.trim(F.col("practice_id")) != "")
    return rows.select(*PRACTICE_WEEK).distinct()


def reporting_scaffold(usage: DataFrame, first_year_week: int = 201901) -> DataFrame:
    """Every full practice-week crossed with the twenty crude measures."""
    return full_practice_weeks(usage, first_year_week).select(
        *PRACTICE_WEEK, F.explode(F.array(*[F.lit(m) for m in MEASURE_NAMES])).alias("measure")
    )


def own_counts_wide(usage: DataFrame, practice_week: DataFrame,
                    first_year_week: int = 201901) -> DataFrame:
    """Scaffold practice-weeks with their own count columns; NULL where the practice has no row."""
    fpw = full_practice_weeks(usage, first_year_week)
    counts = reportable(practice_week, first_year_week).select(*PRACTICE_WEEK, *RATE_COUNT_COLUMNS)
    return fpw.join(counts, PRACTICE_WEEK, "left")


def rest_counts_wide(own: DataFrame) -> DataFrame:
    """The rest of the network: the week's totals over scaffold practices minus the own counts.

    A practice without data gets the whole network; a week whose totals are NULL stays NULL.
    """
    totals = own.groupBy(*WEEK).agg(*[F.sum(c).alias(f"_t_{c}") for c in RATE_COUNT_COLUMNS])
    joined = own.join(totals, WEEK)
    return joined.select(
        *PRACTICE_WEEK,
        *[(F.col(f"_t_{c}") - F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in RATE_COUNT_COLUMNS],
    )


def network_counts_wide(own: DataFrame) -> DataFrame:
    """Per week: totals of every count column over scaffold practices (NULL when all are NULL)."""
    return own.groupBy(*WEEK).agg(*[F.sum(c).cast("long").alias(c) for c in RATE_COUNT_COLUMNS])


def deal(wide: DataFrame) -> DataFrame:
    """Wide counts dealt over all tasks.

    They are few and small, so adaptive execution would leave them to one task, which would then work out
    the rates of all measures alone. Dealing them by their keys would not help: they already are, and Spark
    drops a second such shuffle.
    """
    return wide.repartition(int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def measure_rows(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Wide counts to one row per measure: (measure, numerator, denominator)."""
    items = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("numerator"),
                 F.col(d).cast("long").alias("denominator"))
        for m, d in RATE_MEASURES
    ])
    return deal(wide).select(*keys, F.inline(items))


def practice_counts(usage: DataFrame, practice_week: DataFrame) -> DataFrame:
    return measure_rows(own_counts_wide(usage, practice_week), PRACTICE_WEEK)


def network_counts(usage: DataFrame, practice_week: DataFrame) -> DataFrame:
    return measure_rows(network_counts_wide(own_counts_wide(usage, practice_week)), WEEK)


def rest_of_network(usage: DataFrame, practice_week: DataFrame) -> DataFrame:
    return measure_rows(rest_counts_wide(own_counts_wide(usage, practice_week)), PRACTICE_WEEK)


def with_rate(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rate", exact_quotient(F.col("numerator"), F.col("denominator"), 8))


def crude_rates(own: DataFrame, rest: DataFrame) -> DataFrame:
    """Practice and Rest rows of every crude measure with the rate as a proportion."""
    p = with_rate(measure_rows(own, PRACTICE_WEEK)).withColumn("scope", F.lit(PRACTICE_SCOPE))
    r = with_rate(measure_rows(rest, PRACTICE_WEEK)).withColumn("scope", F.lit(REST_SCOPE))
    cols = [*PRACTICE_WEEK, "scope", "measure", "numerator", "denominator", "rate"]
    return p.select(cols).unionByName(r.select(cols))


def standardised_rate(wide: DataFrame, weights: dict[str, float] = STANDARD_WEIGHTS) -> DataFrame:
    """Directly age-standardised prevalence of each row of wide counts.

    ``weights`` has the standard population's share of each age band.
    Sum over bands with a positive denominator of band rate × standard weight, rounded half up to
    4 places; empty bands drop out without reweighting; NULL when no band has a positive
    denominator. Counts are the sums of the band counts (NULL when all are NULL).
    """
    terms, nums, dens = [], [], []
    for band, _, _ in AGE_BANDS:
        num, den = F.col(f"Asthma{band}"), F.col(f"Population{band}")
        terms.append(F.when(den > 0, num.cast("double") / den.cast("double") * weights[band]))
        nums.append(num)
        dens.append(den)

    def null_sum(cols: list[Column]) -> Column:
        # Sum skipping NULLs, NULL when every value is NULL; linear in the number of columns.
        total = None
        for c in cols:
            total = F.coalesce(c, F.lit(0)) if total is None else total + F.coalesce(c, F.lit(0))
        return F.when(F.coalesce(*cols).isNotNull(), total)

    rate = null_sum(terms)
    return deal(wide).select(
        *PRACTICE_WEEK, F.lit(STANDARDISED_MEASURE).alias("measure"),
        null_sum(nums).cast("long").alias("numerator"),
        null_sum(dens).cast("long").alias("denominator"),
        F.round(rate, 4).alias("rate"),
    )


def standardised_rates(own: DataFrame, rest: DataFrame) -> DataFrame:
    p = standardised_rate(own).withColumn("scope", F.lit(PRACTICE_SCOPE))
    r = standardised_rate(rest).withColumn("scope", F.lit(REST_SCOPE))
    cols = [*PRACTICE_WEEK, "scope", "measure", "numerator", "denominator", "rate"]
    return p.select(cols).unionByName(r.select(cols))


def rate_intervals(rates: DataFrame) -> DataFrame:
    """Add 95% Wilson limits from (denominator, rate)."""
    lci, uci = wilson_limits(F.col("rate"), F.col("denominator"))
    return rates.withColumn("lci", lci).withColumn("uci", uci)


def week_labels(df: DataFrame) -> DataFrame:
    """Add the week's Monday and Sunday and a ``start - end`` label."""
    ws = iso_monday(F.col("iso_year"), F.col("iso_week"))
    df = df.withColumn("week_start", ws).withColumn("week_end", F.date_add(ws, 6))
    return df.withColumn(
        "date_range",
        F.concat(F.date_format("week_start", "yyyy-MM-dd"), F.lit(" - "),
                 F.date_format("week_end", "yyyy-MM-dd")),
    )


def keyed(df: DataFrame, practices: DataFrame) -> DataFrame:
    """Attach the published practice key; practices without one are dropped (after all totals)."""
    keys = practices.where(F.col("practice_key").isNotNull()).select("practice_id", "practice_key")
    return df.join(keys, "practice_id")


RATE_OUTPUT = ["iso_year", "iso_week", "week_start", "week_end", "date_range", "practice_id",
               "scope", "practice_key", "measure", "numerator", "denominator", "rate", "lci", "uci"]


def publish_rates(usage: DataFrame, practice_week: DataFrame, practices: DataFrame) -> DataFrame:
    """All crude and standardised rows with limits, week labels and practice keys."""
    own = own_counts_wide(usage, practice_week)
    rest = rest_counts_wide(own)
    rows = crude_rates(own, rest).unionByName(standardised_rates(own, rest))
    rows = rate_intervals(rows).withColumn("rate", round_double(F.col("rate"), 8))
    return keyed(week_labels(rows), practices).select(*RATE_OUTPUT)


def network_weekly_rates(usage: DataFrame, practice_week: DataFrame) -> DataFrame:
    """Network-wide rate of every crude measure per scaffold week."""
    return with_rate(network_counts(usage, practice_week)).select(
        *WEEK, "measure", "numerator", "denominator", "rate"
    )


def practice_rate_outliers(published: DataFrame) -> DataFrame:
    """Practice-week measures whose interval lies wholly above or below the rest's rate."""
    p = published.where(F.col("scope") == PRACTICE_SCOPE).select(
        *PRACTICE_WEEK, "measure", "rate", "lci", "uci")
    r = published.where(F.col("scope") == REST_SCOPE).select(
        *PRACTICE_WEEK, "measure", F.col("rate").alias("rest_rate"))
    j = p.join(r, [*PRACTICE_WEEK, "measure"]).where(
        F.col("lci").isNotNull() & F.col("uci").isNotNull() & F.col("rest_rate").isNotNull()
    )
    direction = (F.when(F.col("lci") > F.col("rest_rate"), "above")
                 .when(F.col("uci") < F.col("rest_rate"), "below"))
    return j.withColumn("direction", direction).where(F.col("direction").isNotNull()).select(
        *PRACTICE_WEEK, "measure", "rate", "lci", "uci", "rest_rate", "direction"
    )
