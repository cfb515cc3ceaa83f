"""What a change of the code rules would do to the code lists and to the indicators made with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.plans import codelists, indicators
from cohortlens.plans.patient_weeks import PATIENT
from cohortlens.plans.study import Study
from cohortlens.session import cut_lineage
from cohortlens.spec import CLINICAL_CONDITIONS, DRUG_CONDITIONS

CODE = ["list_name", "condition_id", "code"]
# The drug matching's names of the coding systems.
SYSTEMS = {"local_drug": "local", "national_drug": "national"}


def listed_codes(rules: DataFrame, relations: DataFrame) -> DataFrame:
    """Codes of the three lists that ``rules`` define: (list_name, condition_id, code)."""
    clinical = codelists.expand_concepts(rules.where(F.col("condition_id").isin(list(CLINICAL_CONDITIONS))), relations)
    national = codelists.expand_drugs(rules.where(F.col("condition_id").isin(list(DRUG_CONDITIONS))), relations)
    local = codelists.local_drug_list(rules)

    def rows(df: DataFrame, name: str, code: str) -> DataFrame:
        return df.select(F.lit(name).alias("list_name"), "condition_id", F.col(code).cast("string").alias("code"))

    return rows(clinical, "clinical", "concept_id").unionByName(rows(local, "local_drug", "local_code")).unionByName(
        rows(national, "national_drug", "product_id"))


def compare_lists(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Every code of either state, with ``now`` and ``then``: whether it is listed in each."""
    both = current.withColumn("now", F.lit(True)).unionByName(
        proposed.withColumn("then", F.lit(True)), allowMissingColumns=True)
    return both.groupBy(*CODE).agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("now", "then")])


def code_change_impact(study: Study, proposed: DataFrame | None = None) -> DataFrame:
    """One row per code that only one state lists, with the indicators and patients that depend on it.

    ``proposed`` is a table like the code rules; without one, the rules are compared with themselves less
    their exclusions. Both states come from one scan: records are matched to the codes of both, for the
    changed conditions only, and a patient's day changes if its codes are all listed in the same single
    state. Stored lists and indicators are not touched.
    """
    t = study.t
    rules = t.code_rules
    proposed = rules.where("element <> 'exclude'") if proposed is None else proposed
    codes = cut_lineage(compare_lists(listed_codes(rules, t.concept_relations),
                                      listed_codes(proposed, t.concept_relations)), "both-lists")
    changed = codes.where("now <> then")
    # The feeds hand on whatever stands for a code's category: here the code itself and its states.
    matching = codes.join(changed.select("condition_id").distinct(), "condition_id", "left_semi").select(
        "list_name", "code", "condition_id", F.struct(*CODE, "now", "then").alias("category"))
    clinical = matching.where("list_name = 'clinical'").select(
        F.col("code").cast("bigint").alias("concept_id"), "condition_id", "category")
    system = F.create_map(*[F.lit(v) for pair in SYSTEMS.items() for v in pair])[F.col("list_name")]
    drugs = matching.where("list_name <> 'clinical'").select(system.alias("system"), "code", "condition_id", "category")
    matches = indicators.all_matches(t.clinical_events, t.prescriptions, t.practice_usage, clinical, drugs, study.params)

    day = [*PATIENT, "indicator_date", "condition_id"]
    found = matches.join(study.catalog, "source", "left_semi").select(
        *PATIENT, "indicator_date", F.col("category.condition_id").alias("condition_id"), "category")
    # A day's codes are at most the changed codes of one condition.
    days = found.groupBy(*day).agg(
        F.bool_or("category.now").alias("now"), F.bool_or("category.then").alias("then"),
        F.collect_set(F.when(F.col("category.now") != F.col("category.then"),
                             F.struct("category.list_name", "category.code"))).alias("codes"))
    affected = days.where("now <> then").select(*PATIENT, "condition_id", F.explode("codes").alias("c")).groupBy(
        "c.list_name", "condition_id", "c.code").agg(
        F.count(F.lit(1)).alias("indicators"), F.count_distinct(*PATIENT).alias("patients"))
    return changed.join(affected, CODE, "left").select(
        *CODE, F.when(F.col("then"), "added").otherwise("removed").alias("change"),
        F.coalesce("indicators", F.lit(0)).cast("bigint").alias("indicators"),
        F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"))
