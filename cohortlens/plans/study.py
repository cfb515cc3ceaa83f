"""One run's view of the input tables: every derived DataFrame built once and shared.

``Study`` wires the operators together lazily. Each property is a DataFrame (or a small driver-side
value such as the watermark week) created on first use; building one does not run Spark work except
where noted (the watermark scalar and the checkpointed code lists).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.temporal import WeekSet
from cohortlens.plans import aggregate, cohort, codelists, features, indicators, weeks
from cohortlens.plans.patient_weeks import patient_runs, patient_weeks
from cohortlens.session import cut_lineage
from cohortlens.sources.tables import Tables
from cohortlens.spec import DEFAULT_PARAMS, StudyParams

# What patient-weeks can be told about, besides registrations.
SPAN_SOURCES = ("episodes", "smoking", "vaccinations", "anchors", "inhalers", "plans", "reviews")


class Study:
    """Derived tables of one data folder for a chosen set of weeks."""

    def __init__(self, spark: SparkSession, folder: str, params: StudyParams = DEFAULT_PARAMS,
                 week_subset: WeekSet | None = None, stored_indicators: DataFrame | None = None,
                 delivered_by: dt.date | None = None):
        self.spark = spark
        self.folder = folder
        self.params = params
        self.t = Tables(spark, folder, delivered_by)
        self._week_subset = week_subset
        self._stored_indicators = stored_indicators

    # ------------------------------------------------------------------ watermark and weeks
    @cached_property
    def latest_year_week(self) -> int | None:
        return weeks.latest_complete_year_week(self.t.practice_usage, self.t.extract_runs)

    @cached_property
    def all_weeks(self) -> WeekSet:
        return WeekSet.between(self.params.first_year_week, self.latest_year_week,
                               self.params.lookback_days)

    @property
    def weeks(self) -> WeekSet:
        return self._week_subset if self._week_subset is not None else self.all_weeks

    @cached_property
    def catalog(self) -> DataFrame:
        return weeks.source_catalog(self.t.extract_runs, self.latest_year_week)

    # ------------------------------------------------------------------ code lists
    @cached_property
    def clinical_codes(self) -> DataFrame:
        """Matching table of the stored clinical list."""
        return self.clinical_list.select(
            "concept_id", "condition_id", F.col("condition_name").alias("category"))

    @cached_property
    def drug_codes(self) -> DataFrame:
        return indicators.drug_codes(self.t.code_rules, self.t.concept_relations)

    @cached_property
    def clinical_list(self) -> DataFrame:
        return cut_lineage(codelists.clinical_code_list(self.t.code_rules, self.t.concept_relations,
                                                        self.t.concept_terms), "clinical-list")

    @cached_property
    def national_list(self) -> DataFrame:
        return codelists.national_drug_list(self.t.code_rules, self.t.concept_relations,
                                            self.t.concept_terms)

    @cached_property
    def local_list(self) -> DataFrame:
        return codelists.local_drug_list(self.t.code_rules)

    # ------------------------------------------------------------------ indicators
    @cached_property
    def feeds(self) -> DataFrame:
        return indicators.all_feeds(self.t.clinical_events, self.t.prescriptions,
                                    self.t.practice_usage, self.clinical_codes, self.drug_codes,
                                    self.params)

    @cached_property
    def indicators(self) -> DataFrame:
        if self._stored_indicators is not None:
            return self._stored_indicators
        # Materialised once: every weekly feature reads it, as the stored indicator table would be.
        t = self.t
        matches = indicators.all_matches(t.clinical_events, t.prescriptions, t.practice_usage,
                                         self.clinical_codes, self.drug_codes, self.params)
        records = t.clinical_events.count() + t.prescriptions.count()
        return cut_lineage(indicators.merge_indicators(matches, self.catalog, records=records))

    # ------------------------------------------------------------------ patient-weeks
    def _recent(self, days_before: int, days_after: int = 0) -> DataFrame:
        """Indicators dated where the selected weeks can see them; pruned before any shuffle."""
        w = self.weeks
        lo = F.date_sub(F.lit(w.base), days_before - 7 * w.lo)
        hi = F.date_add(F.lit(w.base), 7 * w.hi + 6 + days_after)
        return self.indicators.where(F.col("indicator_date").between(lo, hi))

    def _anchor_indicators(self) -> DataFrame:
        p = self.params
        return self._recent(p.anchor_days + p.link_days, p.link_days)

    def _spans(self, source: str) -> DataFrame:
        t, w, p = self.t, self.weeks, self.params
        if source == "registrations":
            return cohort.registration_spans(t.registrations, w)
        if source == "episodes":
            return cohort.episode_spans(t.risk_episodes, w)
        if source == "smoking":
            return cohort.smoking_spans(t.smoking_events, w)
        if source == "vaccinations":
            return cohort.vaccination_spans(t.vaccinations, w)
        if source == "anchors":
            return features.anchor_spans(self._anchor_indicators(), w, p)
        if source == "inhalers":
            return features.inhaler_spans(self._recent(7 * (p.ratio_weeks - 1)), w, p)
        if source == "plans":
            up_to = F.date_add(F.lit(w.base), 7 * w.hi + 6)
            return features.plan_spans(self.indicators.where(F.col("indicator_date") <= up_to), w)
        if source == "reviews":
            return features.review_spans(self._recent(31 * p.review_months), w, p)
        raise ValueError(f"no spans named {source}")

    def patient_weeks(self, *sources: str, spans: Sequence[DataFrame] = (),
                      extra: dict[str, tuple] | None = None) -> DataFrame:
        """Registered patient-weeks with the features that the named ``SPAN_SOURCES`` give.

        ``spans`` adds tables of spans with columns of their own, which ``extra`` tells how to merge.
        """
        return patient_weeks([*(self._spans(s) for s in ("registrations", *sources)), *spans], self.weeks,
                             self.params, extra)

    def cohort_weeks(self, *sources: str, **more) -> DataFrame:
        """The asthma cohort's patient-weeks with the features of the named sources."""
        return self.patient_weeks("episodes", *sources, **more).where("prevalent")

    @cached_property
    def anchors(self) -> DataFrame:
        return features.exacerbation_anchors(self.cohort_weeks(), self._anchor_indicators(), self.weeks,
                                             self.params)

    @cached_property
    def ratios(self) -> DataFrame:
        return self.cohort_weeks("inhalers").where("ratio IS NOT NULL")

    @cached_property
    def patient_week(self) -> DataFrame:
        return self.patient_weeks(*SPAN_SOURCES)

    @cached_property
    def practice_week(self) -> DataFrame:
        # Materialised once (practices x weeks rows): the rate and ratio jobs read it many times.
        runs = patient_runs([self._spans(s) for s in ("registrations", *SPAN_SOURCES)], self.weeks, self.params)
        return cut_lineage(aggregate.practice_week_counts(runs, self.weeks))
