"""Code lists: from condition rules and the concept hierarchy to (condition, code) lists with terms.

The rule library holds, per condition, concept rules (``self``, ``descendants``,
``descendants_or_self``, ``exclude``), ingredient rules for national drug products, and
supplier-local drug codes. These jobs flatten the rules into the three lists the indicator load
matches against, label each code with a display term, and report codes that would break the lists'
uniqueness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.codes import local_code_key
from cohortlens.operators.hierarchy import descendants
from cohortlens.spec import (
    CLINICAL_CONDITIONS,
    CONCEPT_ELEMENTS,
    DRUG_CONDITIONS,
    INGREDIENT_ELEMENT,
    LOCAL_ELEMENT,
)

SELECTED = CLINICAL_CONDITIONS + DRUG_CONDITIONS


def select_conditions(rules: DataFrame, ids: Sequence[int] = SELECTED) -> DataFrame:
    """Requested condition ids present in the rule library, with their name and kind (C or D)."""
    return (
        rules.where(F.col("condition_id").isin(list(ids)))
        .groupBy("condition_id")
        .agg(F.min("condition_name").alias("condition_name"))
        .withColumn(
            "kind",
            F.when(F.col("condition_id").isin(list(DRUG_CONDITIONS)), "D").otherwise("C"),
        )
    )


def snapshot_rules(rules: DataFrame, ids: Sequence[int] = SELECTED) -> DataFrame:
    """Audit copy of the distinct rule rows of the selected conditions, text kept as stored."""
    return rules.where(F.col("condition_id").isin(list(ids))).select(
        "condition_id", "condition_name", "element", "concept_id", "local_code"
    ).distinct()


def expand_concepts(rules: DataFrame, relations: DataFrame) -> DataFrame:
    """(condition_id, concept_id): included concepts minus excluded ones, per condition.

    ``self`` includes the concept, ``descendants`` its descendants over ``is_a`` relations,
    ``descendants_or_self`` both; ``exclude`` removes the concept and all its descendants.
    """
    concept_rules = rules.where(
        F.col("element").isin(list(CONCEPT_ELEMENTS)) & F.col("concept_id").isNotNull()
    ).select("condition_id", "element", "concept_id").distinct()
    edges = relations.where(F.col("relation") == "is_a")
    seeds = concept_rules.where(F.col("element") != "self").select(
        F.col("concept_id").alias("seed_id")
    )
    closure = descendants(seeds, edges)

    below = concept_rules.join(closure, concept_rules.concept_id == closure.seed_id).select(
        "condition_id", "element", closure.concept_id
    )
    itself = concept_rules.select("condition_id", "element", "concept_id")
    members = itself.where(F.col("element") != "descendants").unionByName(
        below.where(F.col("element") != "self")
    )
    included = members.where(F.col("element") != "exclude").select("condition_id", "concept_id")
    excluded = members.where(F.col("element") == "exclude").select("condition_id", "concept_id")
    return included.join(excluded, ["condition_id", "concept_id"], "left_anti").distinct()


def expand_drugs(rules: DataFrame, relations: DataFrame) -> DataFrame:
    """(condition_id, product_id): products with a ``has_ingredient`` link to a rule ingredient."""
    ingredients = rules.where(
        (F.col("element") == INGREDIENT_ELEMENT) & F.col("concept_id").isNotNull()
    ).select("condition_id", F.col("concept_id").alias("ingredient_id")).distinct()
    links = relations.where(F.col("relation") == "has_ingredient").select(
        F.col("parent_id").alias("ingredient_id"), F.col("child_id").alias("product_id")
    )
    return ingredients.join(links, "ingredient_id").select("condition_id", "product_id").distinct()


def term_summary(terms: DataFrame) -> DataFrame:
    """Per concept: its preferred term, its least fallback term and its count of fallback terms."""
    return terms.groupBy("concept_id").agg(
        F.min(F.when(F.col("term_kind") == "preferred", F.col("term"))).alias("preferred"),
        F.min(F.when(F.col("term_kind") == "fallback", F.col("term"))).alias("fallback"),
        F.count_distinct(F.when(F.col("term_kind") == "fallback", F.col("term"))).alias("fallbacks"),
    )


def label_codes(codes: DataFrame, code_col: str, conditions: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the condition name and the code's term: preferred, else least fallback, else NULL.

    Codes without any term stay in the list with a NULL term.
    """
    summary = term_summary(terms)
    return (
        codes.join(conditions.select("condition_id", "condition_name"), "condition_id")
        .join(summary, codes[code_col] == summary.concept_id, "left")
        .select(
            "condition_id", "condition_name", codes[code_col],
            F.coalesce("preferred", "fallback").alias("term"),
        )
    )


def clinical_code_list(rules: DataFrame, relations: DataFrame, terms: DataFrame,
                       ids: Sequence[int] = CLINICAL_CONDITIONS) -> DataFrame:
    """Concepts of the selected clinical conditions with condition name and term."""
    conditions = select_conditions(rules, ids)
    codes = expand_concepts(rules.where(F.col("condition_id").isin(list(ids))), relations)
    return label_codes(codes, "concept_id", conditions, terms)


def national_drug_list(rules: DataFrame, relations: DataFrame, terms: DataFrame,
                       ids: Sequence[int] = DRUG_CONDITIONS) -> DataFrame:
    """National products of the selected drug classes with condition name and term."""
    conditions = select_conditions(rules, ids)
    codes = expand_drugs(rules.where(F.col("condition_id").isin(list(ids))), relations)
    return label_codes(codes, "product_id", conditions, terms)


def local_drug_list(rules: DataFrame, ids: Sequence[int] = DRUG_CONDITIONS) -> DataFrame:
    """Distinct supplier-local codes of the selected drug classes; trailing spaces removed, case kept."""
    conditions = select_conditions(rules, ids)
    codes = rules.where(
        F.col("condition_id").isin(list(ids)) & (F.col("element") == LOCAL_ELEMENT)
    ).select("condition_id", local_code_key(F.col("local_code")).alias("local_code"))
    codes = codes.where(F.col("local_code").isNotNull() & (F.col("local_code") != "")).distinct()
    return codes.join(conditions.select("condition_id", "condition_name"), "condition_id").select(
        "condition_id", "condition_name", "local_code"
    )


def code_lists(clinical: DataFrame, local: DataFrame, national: DataFrame) -> DataFrame:
    """The three lists in one table: (list_name, condition_id, condition_name, code, term)."""
    return (
        clinical.select(F.lit("clinical").alias("list_name"), "condition_id", "condition_name",
                        F.col("concept_id").cast("string").alias("code"), "term")
        .unionByName(local.select(F.lit("local_drug").alias("list_name"), "condition_id",
                                  "condition_name", F.col("local_code").alias("code"),
                                  F.lit(None).cast("string").alias("term")))
        .unionByName(national.select(F.lit("national_drug").alias("list_name"), "condition_id",
                                     "condition_name", F.col("product_id").cast("string").alias("code"),
                                     "term"))
    )


def unlabelled_codes(clinical: DataFrame, national: DataFrame, terms: DataFrame) -> DataFrame:
    """List codes with no term at all, or with two or more distinct fallback terms."""
    summary = term_summary(terms)
    codes = clinical.select(F.lit("clinical").alias("list_name"), "condition_id",
                            F.col("concept_id").alias("code")).unionByName(
        national.select(F.lit("national_drug").alias("list_name"), "condition_id",
                        F.col("product_id").alias("code"))
    )
    found = codes.join(summary, codes.code == summary.concept_id, "left")
    fallbacks = F.coalesce(F.col("fallbacks"), F.lit(0)).cast("long")
    no_term = found.where(F.col("preferred").isNull() & F.col("fallback").isNull()).select(
        "list_name", "condition_id", "code", F.lit("no_term").alias("issue"), F.lit(0).cast("long").alias("terms")
    )
    several = found.where(fallbacks >= 2).select(
        "list_name", "condition_id", "code", F.lit("several_fallback_terms").alias("issue"),
        fallbacks.alias("terms"),
    )
    return no_term.unionByName(several)


def code_usage_counts(clinical: DataFrame, events: DataFrame) -> DataFrame:
    """How often each clinical list code occurs in the events, all sources, no validity filter.

    Events are first reduced to the listed concepts and aggregated per concept (partial aggregation
    before the shuffle), then joined to the list, so a concept in two conditions does not double
    the scan.
    """
    listed = clinical.select("concept_id").distinct()
    used = (
        events.select("concept_id", "practice_id", "patient_id", "event_date")
        .join(listed, "concept_id", "left_semi")
        .groupBy("concept_id")
        .agg(
            F.count(F.lit(1)).alias("event_rows"),
            F.count_distinct("practice_id", "patient_id").alias("patients"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    return clinical.select("condition_id", "concept_id").join(used, "concept_id", "left").select(
        "condition_id", "concept_id",
        F.coalesce("event_rows", F.lit(0)).cast("long").alias("event_rows"),
        F.coalesce("patients", F.lit(0)).cast("long").alias("patients"),
        "first_date", "last_date",
    )
