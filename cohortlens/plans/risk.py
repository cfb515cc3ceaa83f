"""Which asthma patients are likely to have an attack in the next quarter, learned from earlier quarters.

Patients are looked at in *index weeks*, a quarter apart. What an index week knows of a patient is counted
up to its Sunday; what it predicts is an attack in the 13 weeks after. The last index week is scored. The
ones before it are the training data, so that no outcome later than the last index week is ever learned.

Predictors have few levels. The training data therefore shrink to one weighted row for each combination of
levels that occurs, a table of bounded size whatever the number of patients, on which Spark ML fits a logistic
regression. The same counts always give the same model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import ceil_div7, day_offset, floor_div7
from cohortlens.operators.temporal import WeekSet, week_span
from cohortlens.plans.cohort import SPAN
from cohortlens.plans.patient_weeks import PATIENT
from cohortlens.plans.study import Study
from cohortlens.session import cut_lineage
from cohortlens.spec import (
    ACUTE_CATEGORIES,
    ANNUAL_COUNTS,
    EXACERBATION,
    PREDNISOLONE,
    PREVENTER,
    RELIEVERS,
)

HORIZON_WEEKS = 13
YEAR_WEEKS = 52
# Index weeks to learn from, at most: the two years before the scored one.
TRAINING_WEEKS = 8

INFECTIONS = tuple(c for name in ("upper_infections", "flu_like_illnesses", "lower_infections")
                   for c in ANNUAL_COUNTS[name])
# Counts of the past: the categories, the weeks they are remembered, and the lowest counts of the higher levels.
HISTORY = {
    "attacks_quarter": ((EXACERBATION,), HORIZON_WEEKS, (1,)),
    "attacks_year": ((EXACERBATION,), YEAR_WEEKS, (1, 3)),
    "attacks_ever": ((EXACERBATION,), None, (1, 3)),
    "steroids_year": ((PREDNISOLONE,), YEAR_WEEKS, (1,)),
    "relievers_year": (RELIEVERS, YEAR_WEEKS, (1, 3, 6)),
    "preventers_year": ((PREVENTER,), YEAR_WEEKS, (1, 3)),
    "acute_care_year": (ACUTE_CATEGORIES, YEAR_WEEKS, (1,)),
    "infections_year": (INFECTIONS, YEAR_WEEKS, (1, 2)),
}
# Age at the index week has a level for each decade.
AGE_LEVELS = tuple(range(10, 90, 10))


def index_weeks(weeks: WeekSet) -> WeekSet:
    """The scored week, 13 weeks before the last one, and the weeks to learn from."""
    scored = weeks.hi - HORIZON_WEEKS
    return weeks.subset(range(scored, max(-1, scored - HORIZON_WEEKS * (TRAINING_WEEKS + 1)), -HORIZON_WEEKS))


def history_spans(indicators: DataFrame, weeks: WeekSet) -> list[DataFrame]:
    """Each indicator for the weeks that remember it, and each attack for the weeks it lies ahead of."""
    day = day_offset(F.col("indicator_date"), weeks.base)
    week = floor_div7(day)
    spans = []
    for name, (categories, memory, _) in HISTORY.items():
        until = F.lit(weeks.hi) if memory is None else week + (memory - 1)
        rows = indicators.where(F.col("category").isin(list(categories)))
        spans.append(week_span(rows, weeks, week, until).select(*SPAN, F.lit(1).cast("bigint").alias(name)))
    # Attacks 1 to 91 days after the Sunday of week w, which is day 7w + 6.
    ahead = week_span(indicators.where(F.col("category") == EXACERBATION), weeks,
                      ceil_div7(day - 6 - 7 * HORIZON_WEEKS), floor_div7(day - 7))
    return [*spans, ahead.select(*SPAN, F.lit(True).alias("outcome"))]


def _levels(value: Column, thresholds: tuple[int, ...]) -> list[Column]:
    """One 0/1 column for each threshold that the value reaches."""
    return [F.coalesce(value >= t, F.lit(False)).cast("double") for t in thresholds]


def predictors(weeks: WeekSet) -> Column:
    """A patient's levels at an index week as one array of zeros and ones.

    Attacks grow more or less common over the years. Each index week to learn from therefore has a level of its
    own, except the newest of them, which stands for the scored week as well.
    """
    history = [level for name, (_, _, thresholds) in HISTORY.items() for level in _levels(F.col(name), thresholds)]
    age = _levels(F.col("age"), AGE_LEVELS)
    sex = [F.coalesce(F.col("sex") == code, F.lit(False)).cast("double") for code in ("M", "F")]
    week = [(F.col("week_idx") == w).cast("double") for w in weeks.indices[:-2]]
    return F.array(*history, *age, *sex, *week)


def attack_risk_scores(study: Study) -> DataFrame:
    """Each asthma patient's risk of an attack in the 13 weeks after the index week, and what happened.

    Without any earlier index week there is nothing to learn from, and every risk is one half.
    """
    weeks = index_weeks(study.all_weeks)
    at_index = Study(study.spark, study.folder, study.params, week_subset=weeks, stored_indicators=study.indicators)
    patients = cut_lineage(at_index.cohort_weeks(
        spans=history_spans(study.indicators, weeks),
        extra={name: ("bigint", F.sum) for name in HISTORY} | {"outcome": ("boolean", F.bool_or)},
    ).select(*PATIENT, "week_idx", F.coalesce("outcome", F.lit(False)).alias("outcome"),
             predictors(weeks).alias("levels")), "risk")
    scored = patients.where(F.col("week_idx") == weeks.hi)
    # One sorted partition: sums of floating-point numbers depend on their order.
    training = cut_lineage(
        patients.where(F.col("week_idx") < weeks.hi).groupBy("levels", F.col("outcome").cast("double").alias("label"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight")).repartition(1).sortWithinPartitions("levels", "label"),
        "risk-training")
    if training.isEmpty():
        return scored.select(*PATIENT, F.lit(0.5).alias("risk"), "outcome")
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(
        training.coalesce(1).withColumn("features", array_to_vector("levels")))
    weights = F.array(*[F.lit(float(c)) for c in model.coefficients])
    score = F.aggregate(F.zip_with("levels", weights, lambda level, weight: level * weight),
                        F.lit(float(model.intercept)), lambda total, part: total + part)
    return scored.select(*PATIENT, (1 / (1 + F.exp(-score))).alias("risk"), "outcome")
