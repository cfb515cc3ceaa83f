"""Attacks in the weeks after a respiratory infection, each asthma patient compared with themselves.

A patient's observed time is whole weeks, so a day is a bit of its week. Infections mark the days that
follow them, attacks mark theirs, and both merge with the patient's other spans (``plans.patient_weeks``):
days in overlapping windows count once, and no day is joined to another.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import day_offset, floor_div7
from cohortlens.operators.temporal import WeekSet, week_span
from cohortlens.plans.cohort import SPAN
from cohortlens.plans.patient_weeks import PATIENT
from cohortlens.plans.study import Study
from cohortlens.session import cut_lineage
from cohortlens.spec import EXACERBATION, INFECTIONS, Z95

WHOLE_WEEK = 0b1111111
EXPOSED = {f"exposed_{i}": category for i, category in enumerate(INFECTIONS)}
TOTALS = ("patients", "attacks", "exposed_attacks", "exposed_days", "other_days")
RESULT = ("infection string, " + ", ".join(f"{name} long" for name in TOTALS)
          + ", rate_ratio double, lci double, uci double")


def day_bits(first: Column, last: Column) -> Column:
    """Bits ``first`` to ``last`` (0 is Monday, 6 is Sunday)."""
    return (F.pow(F.lit(2), last + 1) - F.pow(F.lit(2), first)).cast("int")


def exposure_spans(indicators: DataFrame, weeks: WeekSet, window_days: int) -> DataFrame:
    """The days 1 to ``window_days`` after each infection, as bits of their weeks.

    Whatever the window's length, an infection gives up to three spans: the week the window starts in, the
    whole weeks inside it and the week it ends in.
    """
    start = day_offset(F.col("indicator_date"), weeks.base) + 1
    end = start + window_days - 1
    first, last = floor_div7(start), floor_div7(end)

    def part(lo: Column, hi: Column, bits: Column) -> Column:
        return F.struct(lo.alias("lo"), hi.alias("hi"), bits.alias("bits"))

    parts = F.explode(F.array(
        part(first, first, day_bits(start - first * 7, F.least(end - first * 7, F.lit(6)))),
        part(first + 1, last - 1, F.lit(WHOLE_WEEK)),
        part(last, last, day_bits(F.greatest(start - last * 7, F.lit(0)), end - last * 7))))
    rows = indicators.where(F.col("category").isin(list(INFECTIONS))).select(*PATIENT, "category", parts.alias("p"))
    return week_span(rows, weeks, F.col("p.lo"), F.col("p.hi")).select(
        *SPAN, *[F.when(F.col("category") == category, F.col("p.bits")).alias(name)
                 for name, category in EXPOSED.items()])


def attack_spans(indicators: DataFrame, weeks: WeekSet) -> DataFrame:
    """The day of each attack, as a bit of its week."""
    day = day_offset(F.col("indicator_date"), weeks.base)
    week = floor_div7(day)
    rows = indicators.where(F.col("category") == EXACERBATION)
    return week_span(rows, weeks, week, week).select(*SPAN, day_bits(day - week * 7, day - week * 7).alias("attacked"))


def patient_exposure(cohort: DataFrame) -> DataFrame:
    """Attacks, exposed attacks, exposed and other days of each patient and infection.

    Only patients with an attack and with days of both kinds tell anything about the ratio.
    """
    def days(bits: Column) -> Column:
        return F.coalesce(F.sum(F.bit_count(bits)), F.lit(0)).cast("bigint")

    totals = cohort.groupBy(*PATIENT).agg(
        (F.count(F.lit(1)) * 7).alias("days"), days(F.col("attacked")).alias("attacks"),
        *[days(F.col(name)).alias(name) for name in EXPOSED],
        *[days(F.col("attacked").bitwiseAND(F.col(name))).alias(f"attacks_{name}") for name in EXPOSED])
    kinds = F.explode(F.array(*[
        F.struct(F.lit(category).alias("infection"), F.col(f"attacks_{name}").alias("exposed_attacks"),
                 F.col(name).alias("exposed_days"), (F.col("days") - F.col(name)).alias("other_days"))
        for name, category in EXPOSED.items()])).alias("k")
    return totals.select(*PATIENT, "attacks", kinds).select(*PATIENT, "attacks", "k.*").where(
        "attacks > 0 AND exposed_days > 0 AND other_days > 0")


def rate_ratios(alike: DataFrame, exposed_attacks: dict[str, int], tolerance: float = 1e-9,
                max_steps: int = 100) -> dict[str, tuple[float, float]]:
    """For each infection, the logarithm of the rate ratio and its information, by maximum likelihood.

    Given a patient's attacks, the number on exposed days is binomial. The ratio makes the expected number
    equal to the ``exposed_attacks`` observed. The expectation rises with the ratio, so Newton steps find it,
    kept inside the range that earlier steps left. Each step is one aggregation for all infections.
    """
    at = {name: 0.0 for name in exposed_attacks}
    low, high = dict.fromkeys(at, -math.inf), dict.fromkeys(at, math.inf)
    found: dict[str, tuple[float, float]] = {}
    for _ in range(max_steps):
        if not at:
            return found
        ratio = F.create_map(*[F.lit(v) for name, beta in at.items() for v in (name, math.exp(beta))])
        weighted = ratio[F.col("infection")] * F.col("exposed_days")
        share = weighted / (weighted + F.col("other_days"))
        attacks = F.col("attacks") * F.col("patients")
        sums = alike.where(F.col("infection").isin(list(at))).groupBy("infection").agg(
            F.sum(attacks * share).alias("expected"), F.sum(attacks * share * (1 - share)).alias("information"))
        for row in sums.collect():
            name, beta = row.infection, at[row.infection]
            missing = exposed_attacks[name] - row.expected
            (low if missing > 0 else high)[name] = beta
            step = max(-2.0, min(2.0, missing / row.information)) if row.information else math.copysign(2.0, missing)
            if abs(step) <= tolerance:
                found[name] = beta + step, row.information
                del at[name]
            else:
                inside = low[name] < beta + step < high[name]
                at[name] = beta + step if inside else (low[name] + high[name]) / 2
    raise ArithmeticError(f"no rate ratio found in {max_steps} steps for {', '.join(at)}")


def attacks_after_infection(study: Study, window_days: int = 28) -> DataFrame:
    """One row per infection: how many times likelier an attack is within ``window_days`` after it.

    The ratio and its 95% limits are NULL where no attack or every attack fell on exposed days.
    """
    if window_days < 1:
        raise ValueError("the window needs at least one day")
    weeks = study.weeks
    spans = [exposure_spans(study.indicators, weeks, window_days), attack_spans(study.indicators, weeks)]
    cohort = study.cohort_weeks(spans=spans, extra={name: ("int", F.bit_or) for name in ("attacked", *EXPOSED)})
    # Patients with equal numbers count together: the table no longer grows with them.
    alike = cut_lineage(patient_exposure(cohort).groupBy(
        "infection", "attacks", "exposed_attacks", "exposed_days", "other_days").agg(
        F.count(F.lit(1)).alias("patients")), "exposure")
    totals = {r.infection: r for r in alike.groupBy("infection").agg(
        F.sum("patients").alias("patients"),
        *[F.sum(F.col(c) * F.col("patients")).alias(c) for c in TOTALS[1:]]).collect()}
    ratios = rate_ratios(alike, {
        name: r.exposed_attacks for name, r in totals.items() if 0 < r.exposed_attacks < r.attacks})
    rows = []
    for name in INFECTIONS:
        counts = [totals[name][c] if name in totals else 0 for c in TOTALS]
        limits = (None, None, None)
        if name in ratios:
            beta, information = ratios[name]
            half = Z95 / math.sqrt(information)
            limits = math.exp(beta), math.exp(beta - half), math.exp(beta + half)
        rows.append((name, *counts, *limits))
    return study.spark.createDataFrame(rows, RESULT)
