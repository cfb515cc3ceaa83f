"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every function reads the whole input tables of ``folder`` (``<folder>/<table>.parquet``) and
returns a DataFrame with a fixed schema. Jobs that store tables (the loads, the weekly aggregate,
publication, the streams) write into a new folder under the session's ``spark.checkpoint.dir``
and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import (
    aggregate,
    annual,
    approx,
    audits,
    code_impact,
    codelists,
    cohort,
    controls,
    corrections,
    episodes,
    indicators,
    rates,
    ratios,
    recall,
    refresh,
    risk,
    self_controlled,
    surveillance,
    weeks,
)
from cohortlens.plans.patient_weeks import FEATURE_COLUMNS
from cohortlens.plans.study import Study
from cohortlens.session import scratch_path
from cohortlens.sources import store
from cohortlens.streaming import ingest as streams

PW = ["practice_id", "patient_id", "iso_year", "iso_week"]
FEED_OUT = ["source", "practice_id", "patient_id", "indicator_date", "category", "age"]


# ---------------------------------------------------------------------------- code lists

def selected_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Requested asthma conditions present in the rule library, with name and kind."""
    return codelists.select_conditions(Study(spark, folder).t.code_rules).select(
        "condition_id", "condition_name", "kind")


def rule_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rule rows of the selected conditions, as stored."""
    return codelists.snapshot_rules(Study(spark, folder).t.code_rules)


def expand_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """(condition_id, concept_id) for every condition with concept rules."""
    t = Study(spark, folder).t
    return codelists.expand_concepts(t.code_rules, t.concept_relations)


def clinical_code_list(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).clinical_list.select("condition_id", "condition_name", "concept_id", "term")


def expand_drug_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Study(spark, folder).t
    return codelists.expand_drugs(t.code_rules, t.concept_relations)


def national_drug_list(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).national_list.select("condition_id", "condition_name", "product_id", "term")


def local_drug_list(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).local_list


def unlabelled_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return codelists.unlabelled_codes(s.clinical_list, s.national_list, s.t.concept_terms)


def code_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return codelists.code_usage_counts(s.clinical_list, s.t.clinical_events)


def build_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.build_code_lists(spark, folder, scratch_path(spark, "code-lists"))


def code_change_impact(spark: SparkSession, folder: str, proposed: DataFrame | None = None) -> DataFrame:
    """Codes that changed rules would add or remove, with the indicators and patients that changes."""
    return code_impact.code_change_impact(Study(spark, folder), proposed)


# ---------------------------------------------------------------------------- calendar, control

def latest_complete_week(spark: SparkSession, folder: str) -> DataFrame:
    t = Study(spark, folder).t
    return weeks.latest_complete_week(t.practice_usage, t.extract_runs)


def pending_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks still to aggregate when nothing is stored yet."""
    s = Study(spark, folder)
    return weeks.pending_weeks(spark, s.all_weeks, None).select(*weeks.CALENDAR_COLUMNS)


def practice_sources(spark: SparkSession, folder: str) -> DataFrame:
    return weeks.practice_sources(Study(spark, folder).t.practice_usage)


def pending_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads still to run when the ledger is empty."""
    s = Study(spark, folder)
    return weeks.pending_loads(s.t.extract_runs, None, s.latest_year_week).select(
        "source", "feed", "iso_year_week")


# ---------------------------------------------------------------------------- audits

def usage_duplicate_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return audits.usage_duplicate_weeks(Study(spark, folder).t.practice_usage)


def key_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Study(spark, folder).t
    return audits.key_violation_report(t.practice_usage, t.practices, t.concept_terms, t.registrations)


def validate_input_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every rejected extract row with its first failing reason; return the rows."""
    t = Study(spark, folder).t
    root = scratch_path(spark, "quarantine")
    rejected = audits.rejected_records(t.clinical_events, t.prescriptions, t.practice_usage)
    rejected.write.partitionBy("table_name").parquet(f"{root}/rejected")
    stored = store.read_or_empty(spark, f"{root}/rejected", rejected.schema)
    audits.rejection_counts(stored).write.parquet(f"{root}/rejected_counts")
    return stored.select(*audits.REJECT_COLUMNS)


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrival_summary(Study(spark, folder).feeds)


def source_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return audits.source_overlap_report(s.feeds, s.catalog)


def patient_indicator_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return audits.patient_indicator_timeline(Study(spark, folder).indicators)


# ---------------------------------------------------------------------------- indicators

def valid_clinical_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Study(spark, folder).t
    return indicators.valid_clinical_records(t.clinical_events, t.practice_usage)


def valid_prescription_records(spark: SparkSession, folder: str) -> DataFrame:
    t = Study(spark, folder).t
    return indicators.valid_prescription_records(t.prescriptions, t.practice_usage)


def event_indicators(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    return indicators.event_feed(s.t.clinical_events, s.t.practice_usage, s.clinical_codes).select(*FEED_OUT)


def _drug_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    s = Study(spark, folder)
    rows = indicators.drug_feeds(s.t.prescriptions, s.t.practice_usage, s.drug_codes)
    return rows.where(F.col("feed") == feed).select(*FEED_OUT)


def steroid_indicators_local(spark: SparkSession, folder: str) -> DataFrame:
    return _drug_feed(spark, folder, "steroid_indicators_local")


def steroid_indicators_national(spark: SparkSession, folder: str) -> DataFrame:
    return _drug_feed(spark, folder, "steroid_indicators_national")


def inhaler_indicators_local(spark: SparkSession, folder: str) -> DataFrame:
    return _drug_feed(spark, folder, "inhaler_indicators_local")


def inhaler_indicators_national(spark: SparkSession, folder: str) -> DataFrame:
    return _drug_feed(spark, folder, "inhaler_indicators_national")


def ingest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load into a new store: every feed of every source, then the stored table."""
    return refresh.resume_indicator_load(spark, folder, scratch_path(spark, "indicators"))


def resume_indicator_load(spark: SparkSession, folder: str) -> DataFrame:
    """Two successive runs on one store; the second finds nothing pending and changes nothing."""
    root = scratch_path(spark, "resume")
    refresh.resume_indicator_load(spark, folder, root)
    return refresh.resume_indicator_load(spark, folder, root)


def indicator_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows offered and added by each run of a load in which the extracts arrive one after the other."""
    root = scratch_path(spark, "load-audit")
    study = Study(spark, folder)
    arrived = [r.source for r in study.catalog.select("source", "source_order").orderBy("source_order").collect()]
    for n in range(len(arrived)):
        refresh.resume_indicator_load(spark, folder, root, study=study, sources=arrived[:n + 1])
    return refresh.indicator_load_audit(spark, root)


def purge_opted_out_patients(spark: SparkSession, folder: str) -> DataFrame:
    """A clean load, then the removal of opted-out patients from the stored table."""
    root = scratch_path(spark, "purge")
    refresh.resume_indicator_load(spark, folder, root)
    return corrections.purge_opted_out(spark, folder, root)


# ---------------------------------------------------------------------------- cohort and features

def registered_population(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).patient_weeks().select(*PW, "birth_date", "sex", "age")


def asthma_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).patient_weeks("episodes").select(*PW, "prevalent")


def asthma_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).patient_weeks("episodes").select(*PW, "incident")


def smoking_day_rank(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.smoking_day_rank(Study(spark, folder).t.smoking_events)


def smoking_status_asof(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).patient_weeks("smoking").select(*PW, "smoking_status")


def pneumococcal_vaccinated(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).patient_weeks("vaccinations").select(*PW, "vaccinated")


def exacerbation_anchors(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rows = s.weeks.with_week_columns(s.anchors, "iso_year", "iso_week")
    return rows.select(*PW, F.col("indicator_date").alias("anchor_date"), "category")


def acute_care_links(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).cohort_weeks("anchors").where("anchored").select(
        *PW, "has_prednisolone", "has_attack", "admission", "casualty")


def exacerbation_severity(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).cohort_weeks("anchors").select(*PW, "label")


def inhaler_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).ratios.select(*PW, "relievers", "preventers", "ratio")


def management_plan_status(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).cohort_weeks("plans").where("plan_date IS NOT NULL").select(
        *PW, "plan_date", "plan_status")


def recent_asthma_review(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).cohort_weeks("reviews").select(*PW, "reviewed")


def patient_week_features(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).patient_week.select(*FEATURE_COLUMNS)


def exacerbation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Attacks and steroid courses of asthma patients, each exacerbation once."""
    s = Study(spark, folder)
    return episodes.exacerbation_episodes(episodes.cohort_anchors(s.indicators, s.cohort_weeks(), s.weeks))


def annual_patient_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Each asthma patient's year: infections, exacerbations, care and medicines; stored, then returned."""
    table = f"{scratch_path(spark, 'annual')}/annual_patients"
    store.replace_table(table, annual.annual_patients(Study(spark, folder)))
    return store.read_current(spark, table)


def annual_practice_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Practices' yearly shares of affected asthma patients against the rest of the network."""
    return annual.practice_comparison(annual_patient_dataset(spark, folder), Study(spark, folder).t.practices)


def patient_recall_list(spark: SparkSession, folder: str) -> DataFrame:
    """Asthma patients with a gap in their care at the latest complete week."""
    return recall.patient_recall_list(Study(spark, folder))


def attack_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted risk of an asthma attack in the next 13 weeks, with the outcome as a back-test."""
    return risk.attack_risk_scores(Study(spark, folder))


def weekly_respiratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rates of respiratory infections by age band, with an alert when unusually high for the season."""
    return surveillance.weekly_respiratory_report(Study(spark, folder))


def attacks_after_infection(spark: SparkSession, folder: str) -> DataFrame:
    """How many times likelier an asthma attack is in the four weeks after each kind of infection."""
    return self_controlled.attacks_after_infection(Study(spark, folder))


def matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with new asthma, each with up to four patients without asthma to compare with."""
    return controls.matched_controls(Study(spark, folder))


# ---------------------------------------------------------------------------- practice-week

def network_ratio_stddev(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rows = s.weeks.with_week_columns(aggregate.network_ratio_sd(s.ratios), "iso_year", "iso_week")
    return rows.select("iso_year", "iso_week", F.col("n_ratios").cast("long"), "sd_network")


def leave_one_out_ratio_stddev(spark: SparkSession, folder: str) -> DataFrame:
    s = Study(spark, folder)
    rows = s.weeks.with_week_columns(aggregate.leave_one_out_ratio_sd(s.ratios), "iso_year", "iso_week")
    return rows.select("practice_id", "iso_year", "iso_week", F.col("n_rest").cast("long"), "sd_rest")


def practice_week_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder).practice_week.drop("week_idx")


def weekly_prevalence_vs_network(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.prevalence_vs_network(Study(spark, folder).practice_week)


def rolling_prevalence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen-week moving prevalence of each practice against the rest of the network."""
    return aggregate.rolling_prevalence(Study(spark, folder).practice_week)


def practice_week_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Reported practice-weeks without an aggregate, and why."""
    s = Study(spark, folder)
    return audits.practice_week_completeness(s.t.practice_usage, s.patient_weeks(), s.params.first_year_week,
                                             s.latest_year_week)


def weekly_aggregate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    out = refresh.weekly_aggregate_backfill(spark, folder, scratch_path(spark, "backfill"))
    return out.select(*aggregate.PRACTICE_WEEK_COLUMNS)


def weekly_aggregate_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Increment against an empty store: appends every complete week."""
    out = refresh.weekly_aggregate_increment(spark, folder, scratch_path(spark, "increment"))
    return out.select(*aggregate.PRACTICE_WEEK_COLUMNS)


def restate_stored_weeks(spark: SparkSession, folder: str, known_by: dt.date = dt.date(2022, 12, 31)) -> DataFrame:
    """Store the weeks up to a day from the records delivered by then, and correct them from all records."""
    root = scratch_path(spark, "restate")
    then = Study(spark, folder, delivered_by=known_by)
    past = then.all_weeks.subset(range(((known_by - then.all_weeks.base).days + 1) // 7))
    refresh.aggregate_weeks(spark, folder, f"{root}/practice_week", past, then.params, then.indicators)
    return corrections.restate_weeks(spark, folder, root)


# ---------------------------------------------------------------------------- rates

def _rate_inputs(spark: SparkSession, folder: str):
    s = Study(spark, folder)
    return s, s.t.practice_usage, s.practice_week


def unpivot_denominators(spark: SparkSession, folder: str) -> DataFrame:
    _, _, pw = _rate_inputs(spark, folder)
    return rates.unpivot_denominators(pw)


def unpivot_numerators(spark: SparkSession, folder: str) -> DataFrame:
    _, _, pw = _rate_inputs(spark, folder)
    return rates.unpivot_numerators(pw)


def rate_reporting_scaffold(spark: SparkSession, folder: str) -> DataFrame:
    return rates.reporting_scaffold(Study(spark, folder).t.practice_usage)


def practice_measure_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return rates.practice_counts(usage, pw)


def network_measure_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return rates.network_counts(usage, pw)


def rest_of_network_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return rates.rest_of_network(usage, pw)


def crude_rates(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    own = rates.own_counts_wide(usage, pw)
    return rates.crude_rates(own, rates.rest_counts_wide(own))


def standardised_rate_practice(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return rates.standardised_rate(rates.own_counts_wide(usage, pw))


def standardised_rate_rest(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return rates.standardised_rate(rates.rest_counts_wide(rates.own_counts_wide(usage, pw)))


def wilson_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    own = rates.own_counts_wide(usage, pw)
    rest = rates.rest_counts_wide(own)
    rows = rates.crude_rates(own, rest).unionByName(rates.standardised_rates(own, rest))
    return rates.rate_intervals(rows)


def network_weekly_rates(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return rates.network_weekly_rates(usage, pw)


def publish_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the published rates fully, replace the stored table and return it."""
    s, usage, pw = _rate_inputs(spark, folder)
    table = f"{scratch_path(spark, 'rates')}/rates"
    store.replace_table(table, rates.publish_rates(usage, pw, s.t.practices))
    return store.read_current(spark, table).select(*rates.RATE_OUTPUT)


def practice_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    s, usage, pw = _rate_inputs(spark, folder)
    return rates.practice_rate_outliers(rates.publish_rates(usage, pw, s.t.practices))


# ---------------------------------------------------------------------------- ratios

def ratio_inputs_reporting(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return ratios.ratio_inputs_reporting(usage, pw)


def ratio_inputs_missing(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return ratios.ratio_inputs_missing(usage, pw)


def ratio_practice_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return ratios.ratio_practice_vs_rest(ratios.ratio_inputs(usage, pw))


def ratio_intervals(spark: SparkSession, folder: str) -> DataFrame:
    _, usage, pw = _rate_inputs(spark, folder)
    return ratios.ratio_intervals(ratios.ratio_practice_vs_rest(ratios.ratio_inputs(usage, pw)))


def publish_ratios(spark: SparkSession, folder: str) -> DataFrame:
    s, usage, pw = _rate_inputs(spark, folder)
    table = f"{scratch_path(spark, 'ratios')}/ratios"
    store.replace_table(table, ratios.publish_ratios(usage, pw, s.t.practices))
    return store.read_current(spark, table).select(*ratios.RATIO_OUTPUT)


# ---------------------------------------------------------------------------- refresh, approx

def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.weekly_refresh(spark, folder, scratch_path(spark, "refresh"))


def approx_weekly_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    t = Study(spark, folder).t
    return approx.approx_weekly_distinct_patients(
        indicators.valid_clinical_records(t.clinical_events, t.practice_usage))


def approx_cohort_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_cohort_age_quantiles(Study(spark, folder).cohort_weeks())


def approx_network_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_network_ratio_quantiles(Study(spark, folder).ratios)



# ---------------------------------------------------------------------------- streams

def stream_indicator_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Both extracts as file streams into the indicator table; returns the current table."""
    return streams.stream_indicator_ingest(spark, folder, scratch_path(spark, "stream-indicators"))


def weekly_indicator_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming indicator rows and patients per practice, ISO week and category."""
    return streams.weekly_indicator_counts_stream(spark, folder, scratch_path(spark, "stream-counts"))
