"""Rates, limits and comparisons on small worked examples."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.numeric import exact_quotient, ratio_limits, wilson_limits
from cohortlens.plans import rates, ratios
from cohortlens.spec import COUNT_COLUMNS


def test_wilson_worked_examples(spark):
    df = spark.createDataFrame([(0.1, 100), (0.0, 10), (None, 10), (0.5, 0)], "rate double, n long")
    lci, uci = wilson_limits(F.col("rate"), F.col("n"))
    got = [(r[0], r[1]) for r in df.select(lci, uci).collect()]
    assert got[0] == (pytest.approx(0.05522854, abs=1e-8), pytest.approx(0.17436730, abs=1e-8))
    assert got[1] == (0.0, pytest.approx(0.27754017, abs=1e-8))
    assert got[2] == (None, None) and got[3] == (None, None)


def test_exact_quotient_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 3), (1, 0), (None, 2), (1, 512)], "n long, d long")
    got = [r[0] for r in df.select(exact_quotient(F.col("n"), F.col("d"), 8)).collect()]
    assert got == [0.33333333, None, None, 0.00195313]


def test_ratio_limits_worked_example(spark):
    df = spark.createDataFrame([(2.0, 1.0, 4), (2.0, None, 4), (0.1, 1.0, 1)], "ratio double, sd double, p long")
    lci, uci = ratio_limits(F.col("ratio"), F.col("sd"), F.col("p"))
    got = [(r[0], r[1]) for r in df.select(lci, uci).collect()]
    assert got[0] == (pytest.approx(1.02), pytest.approx(2.98))
    assert got[1] == (None, None)
    assert got[2][0] == 0.0


def _wide(spark, rows):
    cols = ["practice_id", "iso_year", "iso_week", *rates.RATE_COUNT_COLUMNS]
    schema = ", ".join(["practice_id string", "iso_year int", "iso_week int"] +
                       [f"{c} long" for c in rates.RATE_COUNT_COLUMNS])
    full = []
    for r in rows:
        values = dict.fromkeys(rates.RATE_COUNT_COLUMNS, 0)
        values.update(r)
        full.append(tuple(values.get(c) for c in cols))
    return spark.createDataFrame(full, schema)


def test_standardised_rate_worked_examples(spark):
    base = {"practice_id": "A", "iso_year": 2021, "iso_week": 1,
            "Asthma00to04": 1, "Population00to04": 10, "Asthma05to15": 2, "Population05to15": 20,
            "Asthma16to64": 3, "Population16to64": 60, "Asthma65Plus": 2, "Population65Plus": 10}
    empty_band = dict(base, practice_id="B", Asthma00to04=0, Population00to04=0)
    no_data = {"practice_id": "C", "iso_year": 2021, "iso_week": 1, **dict.fromkeys(rates.RATE_COUNT_COLUMNS)}
    got = {r.practice_id: (r.rate, r.numerator, r.denominator)
           for r in rates.standardised_rate(_wide(spark, [base, empty_band, no_data])).collect()}
    assert got["A"] == (pytest.approx(0.09), 8, 100)
    assert got["B"] == (pytest.approx(0.085), 7, 90)
    assert got["C"] == (None, None, None)


def test_rest_of_network_keeps_nulls_and_subtracts_own(spark):
    own = _wide(spark, [
        {"practice_id": "A", "iso_year": 2021, "iso_week": 1, "AsthmaPrevalence": 10, "TotalDenominator": 100},
        {"practice_id": "B", "iso_year": 2021, "iso_week": 1, "AsthmaPrevalence": 30, "TotalDenominator": 200},
        {"practice_id": "C", "iso_year": 2021, "iso_week": 1, **dict.fromkeys(rates.RATE_COUNT_COLUMNS)},
    ])
    crude = rates.crude_rates(own, rates.rest_counts_wide(own)).where(F.col("measure") == "AsthmaPrevalence")
    got = {(r.practice_id, r.scope): r.rate for r in crude.collect()}
    assert got[("A", "Practice")] == 0.1 and got[("B", "Practice")] == 0.15 and got[("C", "Practice")] is None
    assert got[("A", "Rest")] == 0.15 and got[("B", "Rest")] == 0.1
    assert got[("C", "Rest")] == pytest.approx(0.13333333, abs=1e-8)


def test_ratio_practice_vs_rest_worked_example(spark):
    inputs = spark.createDataFrame(
        [("A", 2021, 1, 3, 2, 0.5, 0.6), ("B", 2021, 1, 3, 1, 0.5, 0.7), ("C", 2021, 1, None, None, None, 0.5)],
        "practice_id string, iso_year int, iso_week int, relievers long, preventers long, sd_network double, sd_rest double")
    got = {(r.practice_id, r.scope): (r.relievers, r.preventers, r.sd)
           for r in ratios.ratio_practice_vs_rest(inputs).collect()}
    assert got[("A", "Rest")] == (3, 1, 0.6) and got[("B", "Rest")] == (3, 2, 0.7)
    assert got[("C", "Rest")] == (6, 3, 0.5) and got[("C", "Practice")] == (None, None, None)
    assert got[("A", "Practice")] == (3, 2, 0.5)


def test_count_columns_are_forty_two():
    assert len(COUNT_COLUMNS) == 42 and len(set(COUNT_COLUMNS)) == 42
