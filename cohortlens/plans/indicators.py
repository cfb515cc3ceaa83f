"""Indicator extraction: coded events and prescriptions to patient-day-category indicators.

Five feeds produce rows of (source, practice, patient, day, category):

* ``event_indicators``: clinical events whose concept is on the clinical code list;
* ``steroid_indicators_local`` / ``_national``: prednisolone issues by supplier-local code (one
  supplier system only) or by national product code, repeat issues left out;
* ``inhaler_indicators_local`` / ``_national``: reliever and preventer inhaler issues, any issue
  type.

Prescriptions are scanned once: each issue is exploded into its candidate (coding system, code)
keys and matched to one combined drug list in a single broadcast join. Each feed keeps one row per
source and key with the least age. ``merge_indicators`` keeps one row per key of all feeds: the
earliest source wins, then the earliest feed, and the age and source are the winner's.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.codes import local_code_key, product_code_key
from cohortlens.plans.codelists import expand_concepts, expand_drugs, select_conditions
from cohortlens.plans.patient_weeks import partitions_for
from cohortlens.plans.weeks import practice_sources
from cohortlens.session import cut_lineage
from cohortlens.sources.extracts import scan_extracts
from cohortlens.spec import (
    CLINICAL_CONDITIONS,
    DEFAULT_PARAMS,
    DRUG_CONDITIONS,
    FEED_KIND,
    FEEDS,
    INHALER_CONDITIONS,
    LOCAL_CODE_SYSTEM,
    LOCAL_ELEMENT,
    REPEAT_ISSUE_TYPE,
    STEROID_CONDITIONS,
    StudyParams,
)

PATIENT = ["practice_id", "patient_id"]
FEED_COLUMNS = ["source", "feed", "practice_id", "patient_id", "indicator_date", "category",
                "age", "extract_date"]
INDICATOR_COLUMNS = ["practice_id", "patient_id", "indicator_date", "age", "category", "kind",
                     "source", "source_type", "load_week"]
# Above any age a record can carry.
AGE_RANGE = 1000
# Bits of one long that ``offers`` uses.
OFFERS_PER_WORD = 60
INDICATOR_KEY = ["practice_id", "patient_id", "indicator_date", "category"]
# Coded records for one task to merge, on average; most of them are on no code list.
RECORDS_PER_MERGE = 2_000_000


# ---------------------------------------------------------------------------- load rules

def permitted(df: DataFrame, usage: DataFrame) -> DataFrame:
    """Rows whose (source, practice) pair appears in practice usage.

    The pairs table has one row per practice and extract; it is broadcast after a size check.
    """
    return df.join(practice_sources(usage), ["source", "practice_id"], "left_semi")


def plausible(df: DataFrame, date_col: str, floor, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows with an age in the plausible range and a date from ``floor`` to the extract date."""
    return df.where(
        F.col("age").between(params.min_age, params.max_age)
        & (F.col(date_col) >= F.lit(floor))
        & (F.col(date_col) <= F.col("extract_date"))
    )


def clinical_code_present() -> Column:
    return F.col("concept_id").isNotNull() & (F.col("concept_id") != 0)


def drug_code_present() -> Column:
    return (F.coalesce(F.trim("local_code"), F.lit("")) != "") | (
        F.coalesce(F.trim("product_code"), F.lit("")) != ""
    )


def valid_clinical_records(events: DataFrame, usage: DataFrame,
                           params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Clinical events passing every load rule; repeated rows stay repeated."""
    rows = plausible(events.where(clinical_code_present()), "event_date", params.event_floor, params)
    return permitted(rows, usage)


def valid_prescription_records(rx: DataFrame, usage: DataFrame,
                               params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Prescriptions passing every load rule; repeated rows stay repeated."""
    rows = plausible(rx.where(drug_code_present()), "issue_date", params.prescription_floor, params)
    return permitted(rows, usage)


# ---------------------------------------------------------------------------- code lists

def drug_codes(rules: DataFrame, relations: DataFrame) -> DataFrame:
    """One matching table for both drug coding systems: (system, code, condition_id, category).

    ``system`` is ``local`` (case-sensitive local code, trailing spaces removed) or ``national``
    (product id as canonical decimal text).
    """
    sel = rules.where(F.col("condition_id").isin(list(DRUG_CONDITIONS)))
    names = select_conditions(rules, DRUG_CONDITIONS).select(
        "condition_id", F.col("condition_name").alias("category"))
    local = sel.where(F.col("element") == LOCAL_ELEMENT).select(
        F.lit("local").alias("system"), local_code_key(F.col("local_code")).alias("code"),
        "condition_id",
    ).where(F.col("code").isNotNull() & (F.col("code") != ""))
    national = expand_drugs(sel, relations).select(
        F.lit("national").alias("system"), F.col("product_id").cast("string").alias("code"),
        "condition_id",
    )
    codes = local.unionByName(national).distinct().join(names, "condition_id")
    return cut_lineage(codes)


# ---------------------------------------------------------------------------- feeds

def _day_rows(df: DataFrame) -> DataFrame:
    """One row per (source, feed, patient, day, category) with the least age and extract date."""
    return df.groupBy("source", "feed", "practice_id", "patient_id", "indicator_date", "category").agg(
        F.min("age").alias("age"), F.min("extract_date").alias("extract_date")
    ).select(*FEED_COLUMNS)


def event_matches(events: DataFrame, usage: DataFrame, codes: DataFrame,
                  params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Valid clinical events matched to the clinical list, one row per event and category."""
    valid = valid_clinical_records(events, usage, params)
    return valid.join(codes, "concept_id").select(
        "source", F.lit("event_indicators").alias("feed"), *PATIENT,
        F.col("event_date").alias("indicator_date"), "category", "age", "extract_date",
    )


def event_feed(events: DataFrame, usage: DataFrame, codes: DataFrame,
               params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Feed ``event_indicators``: listed clinical codes to per-source patient-day indicators."""
    return _day_rows(event_matches(events, usage, codes, params))


def drug_matches(rx: DataFrame, usage: DataFrame, codes: DataFrame,
                 params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Prescriptions matched to the drug list, one row per issue, coding system and class.

    A local code matches only on the listed supplier system; a national code matches on any
    system. Prednisolone needs a known, non-repeat issue type; inhalers take any issue type.
    """
    rows = permitted(
        plausible(rx, "issue_date", params.prescription_floor, params), usage
    )
    local_key = F.when(
        (F.col("clinical_system") == LOCAL_CODE_SYSTEM) & F.col("local_code").isNotNull(),
        F.struct(F.lit("local").alias("system"), local_code_key(F.col("local_code")).alias("code")),
    )
    national_key = F.when(
        product_code_key(F.col("product_code")).isNotNull(),
        F.struct(F.lit("national").alias("system"),
                 product_code_key(F.col("product_code")).alias("code")),
    )
    keyed = rows.select(
        "source", *PATIENT, "issue_date", "age", "issue_type", "extract_date",
        F.explode(F.array(local_key, national_key)).alias("k"),
    ).where(F.col("k").isNotNull()).select("*", "k.system", "k.code").drop("k")
    matched = keyed.join(codes, ["system", "code"])
    steroid = F.col("condition_id").isin(list(STEROID_CONDITIONS))
    inhaler = F.col("condition_id").isin(list(INHALER_CONDITIONS))
    non_repeat = F.col("issue_type").isNotNull() & (F.col("issue_type") != REPEAT_ISSUE_TYPE)
    feed = (
        F.when(steroid & non_repeat, F.concat(F.lit("steroid_indicators_"), F.col("system")))
        .when(inhaler, F.concat(F.lit("inhaler_indicators_"), F.col("system")))
    )
    out = matched.withColumn("feed", feed).where(F.col("feed").isNotNull()).select(
        "source", "feed", *PATIENT, F.col("issue_date").alias("indicator_date"), "category",
        "age", "extract_date",
    )
    return out


def drug_feeds(rx: DataFrame, usage: DataFrame, codes: DataFrame,
               params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """The four drug feeds from one scan of the prescriptions, one row per source and key."""
    return _day_rows(drug_matches(rx, usage, codes, params))


def all_matches(events: DataFrame, rx: DataFrame, usage: DataFrame, clinical: DataFrame,
                drugs: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Matched records of all five feeds, not yet reduced to days."""
    return event_matches(events, usage, clinical, params).unionByName(drug_matches(rx, usage, drugs, params))


def all_feeds(events: DataFrame, rx: DataFrame, usage: DataFrame, clinical: DataFrame,
              drugs: DataFrame, params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows of all five feeds, each with its source, before merging."""
    return event_feed(events, usage, clinical, params).unionByName(
        drug_feeds(rx, usage, drugs, params)
    )


# ---------------------------------------------------------------------------- merge

def feed_rank() -> Column:
    expr = None
    for i, f in enumerate(FEEDS):
        expr = F.when(F.col("feed") == f, i) if expr is None else expr.when(F.col("feed") == f, i)
    return expr


def with_source_info(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach source kind, load week and priority; the catalog has one row per extract source."""
    return scan_extracts(feeds, catalog)


def source_ranks(catalog: DataFrame) -> DataFrame:
    """The catalog with each source's place in load order, from 1."""
    return catalog.withColumn("source_rank", F.row_number().over(Window.orderBy("source_order")))


def offer_bit(source_rank: Column | int, feed_rank: Column | int) -> Column | int:
    """The number of a (source, feed) pair among the bits that ``offers`` keeps."""
    return source_rank * len(FEEDS) + feed_rank


def offered(bit: int) -> Column:
    """Whether the pair with this number offered the key."""
    return F.getbit(F.col("offers")[bit // OFFERS_PER_WORD], F.lit(bit % OFFERS_PER_WORD)) == 1


def merge_indicators(matches: DataFrame, catalog: DataFrame, count_sources: int = 0, records: int = 0) -> DataFrame:
    """One row per (patient, day, category); the earliest source, then feed, then least age wins.

    ``matches`` may hold feeds or the matched records themselves. Source, feed and age are packed into
    one number, whose minimum Spark finds by hashing. Rows are dealt by the whole key, which spreads a hot
    practice or a hot day over all tasks. With ``records``, the number of coded records that the matches come
    from, there are as many tasks as keep what one of them merges from growing with the tables.

    With ``count_sources``, the number of sources in the catalog, rows also have the winner's ``feed``
    and ``offers``: one bit for each (source, feed) that had the key, for ``offered`` to read.
    """
    ranks = source_ranks(catalog)
    ranked = matches.join(F.broadcast(ranks.select("source", "source_rank")), "source").select(
        *INDICATOR_KEY,
        (offer_bit(F.col("source_rank"), feed_rank()) * AGE_RANGE + F.col("age")).cast("bigint").alias("claim"))
    bit = F.floor(F.col("claim") / AGE_RANGE).cast("int")
    words = range(offer_bit(count_sources + 1, 0) // OFFERS_PER_WORD + 1 if count_sources else 0)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    offers = [F.bit_or(F.when(F.floor(bit / OFFERS_PER_WORD) == w, F.call_function("shiftleft", one, bit % OFFERS_PER_WORD))
                       .otherwise(none)).alias(f"offers_{w}") for w in words]
    dealt = ranked.repartition(partitions_for(ranked, records, RECORDS_PER_MERGE), *INDICATOR_KEY)
    best = dealt.groupBy(*INDICATOR_KEY).agg(F.min("claim").alias("claim"), *offers).withColumn(
        "feed_claim", F.floor(F.col("claim") / AGE_RANGE))
    from_events = F.pmod("feed_claim", F.lit(len(FEEDS))) == FEEDS.index("event_indicators")
    won = best.withColumn("source_rank", F.floor(F.col("feed_claim") / len(FEEDS)).cast("int"))
    return won.join(F.broadcast(ranks), "source_rank").select(
        "practice_id", "patient_id", "indicator_date",
        F.pmod("claim", F.lit(AGE_RANGE)).cast("int").alias("age"), "category",
        F.when(from_events, FEED_KIND["event_indicators"])
        .otherwise(FEED_KIND["inhaler_indicators_local"]).alias("kind"),
        "source", "source_type", "load_week",
        *([F.array(*map(F.lit, FEEDS))[F.pmod("feed_claim", F.lit(len(FEEDS))).cast("int")].alias("feed"),
           F.array(*[f"offers_{w}" for w in words]).alias("offers")] if count_sources else []),
    )
