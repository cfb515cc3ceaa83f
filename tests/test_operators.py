"""Hierarchy closure, code lists and the exact spread operators."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.hierarchy import descendants
from cohortlens.operators.spread import leave_one_out_sd, network_sd
from cohortlens.plans.codelists import expand_concepts, expand_drugs, label_codes


def _edges(spark, pairs):
    return spark.createDataFrame([(p, c, "is_a") for p, c in pairs],
                                 "parent_id long, child_id long, relation string")


def test_descendants_with_diamond_and_cycle(spark):
    edges = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (5, 6), (6, 5), (4, 4)])
    seeds = spark.createDataFrame([(1,), (5,)], "seed_id long")
    got = {(r.seed_id, r.concept_id) for r in descendants(seeds, edges).collect()}
    assert got == {(1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (5, 6), (5, 5)}


def test_expand_concepts_excludes_subtree(spark):
    relations = _edges(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (1, 2)])
    rules = spark.createDataFrame(
        [(10, "X", "descendants_or_self", 1, None), (10, "X", "exclude", 3, None),
         (11, "Y", "descendants", 3, None), (12, "Z", "self", 9, None), (12, "Z", "self", 9, None)],
        "condition_id int, condition_name string, element string, concept_id long, local_code string")
    got = {(r.condition_id, r.concept_id) for r in expand_concepts(rules, relations).collect()}
    assert got == {(10, 1), (10, 2), (11, 4), (11, 5), (12, 9)}


def test_expand_drugs_combination_product_in_two_classes(spark):
    relations = spark.createDataFrame(
        [(100, 1, "has_ingredient"), (100, 2, "has_ingredient"), (101, 2, "has_ingredient"), (102, 1, "is_a")],
        "child_id long, parent_id long, relation string")
    rules = spark.createDataFrame(
        [(5119, "A", "ingredient", 1, None), (5154, "B", "ingredient", 2, None)],
        "condition_id int, condition_name string, element string, concept_id long, local_code string")
    got = {(r.condition_id, r.product_id) for r in expand_drugs(rules, relations).collect()}
    assert got == {(5119, 100), (5154, 100), (5154, 101)}


def test_terms_prefer_preferred_then_least_fallback(spark):
    codes = spark.createDataFrame([(1, 7), (1, 8), (1, 9)], "condition_id int, concept_id long")
    conditions = spark.createDataFrame([(1, "C")], "condition_id int, condition_name string")
    terms = spark.createDataFrame(
        [(7, "Pref", "preferred"), (7, "aaa", "fallback"), (8, "zeta", "fallback"), (8, "Beta", "fallback")],
        "concept_id long, term string, term_kind string")
    got = {r.concept_id: r.term for r in label_codes(codes, "concept_id", conditions, terms).collect()}
    assert got == {7: "Pref", 8: "Beta", 9: None}


def _ratios(spark):
    rows = [("A", 0, 1.0), ("A", 0, 2.0), ("B", 0, 3.0), ("C", 0, 0.5), ("C", 0, 1.5)]
    return spark.createDataFrame(rows, "practice_id string, week_idx int, ratio double")


def test_network_sd_worked_example(spark):
    row = network_sd(_ratios(spark), ["week_idx"], "ratio").first()
    assert row.n_values == 5
    assert row.sd == pytest.approx(0.96176920, abs=1e-8)


def test_leave_one_out_sd_worked_example(spark):
    got = {r.practice_id: (r.n_rest, r.sd_rest)
           for r in leave_one_out_sd(_ratios(spark), ["week_idx"], "practice_id", "ratio").collect()}
    assert got["A"][0] == 3 and got["A"][1] == pytest.approx(1.25830574, abs=1e-8)
    assert got["B"][0] == 4 and got["B"][1] == pytest.approx(0.64549722, abs=1e-8)
    assert got["C"][0] == 3 and got["C"][1] == pytest.approx(1.0, abs=1e-8)


def test_leave_one_out_sd_exact_zero_and_small_sets(spark):
    rows = [("A", 0, 1.23456789), ("B", 0, 1.23456789), ("C", 0, 1.23456789), ("D", 0, 7.0)]
    df = spark.createDataFrame(rows, "practice_id string, week_idx int, ratio double")
    got = {r.practice_id: (r.n_rest, r.sd_rest) for r in leave_one_out_sd(df, ["week_idx"], "practice_id", "ratio").collect()}
    assert got["D"] == (3, 0.0)
    single = spark.createDataFrame([("A", 0, 1.0), ("B", 0, 2.0)], "practice_id string, week_idx int, ratio double")
    got = {r.practice_id: r.sd_rest for r in leave_one_out_sd(single, ["week_idx"], "practice_id", "ratio").collect()}
    assert got == {"A": None, "B": None}
    assert network_sd(single.where(F.col("practice_id") == "A"), ["week_idx"], "ratio").first().sd is None
