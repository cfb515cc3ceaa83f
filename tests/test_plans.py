"""Physical plans of the heavy jobs: no Cartesian product, nested-loop join or Python evaluation."""

import re

import pytest

from cohortlens.plans import aggregate, rates
from cohortlens.plans.study import Study

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def study(spark, tiny):
    return Study(spark, tiny)


def test_patient_week_plans_are_equi_joins(study):
    for df in (study.patient_week, study.ratios, study.anchors):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan], plan


def test_expanded_weeks_are_not_shuffled_before_practices_are_counted(spark, study):
    study.indicators
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plan = _plan(aggregate.practice_week_counts(study.patient_week, study.weeks))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Two shuffles of practice-weeks; all others are keyed by the patient alone.
    keys = re.findall(r"Exchange (?:hash|range)partitioning\((.*?), \d+\)", plan)
    assert [k for k in keys if "week_idx" in k and "patient_id" in k] == []
    assert len([k for k in keys if "week_idx" in k]) == 2 and len(keys) == 7
    assert "SortAggregate" not in plan and "Join" not in plan


def test_rate_plan_has_no_cross_join(study):
    plan = _plan(rates.publish_rates(study.t.practice_usage, study.practice_week, study.t.practices))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_extract_filters_reach_the_scan(study):
    from pyspark.sql import functions as F

    plan = _plan(study.t.clinical_events.where(F.col("source") == "rolling").select("patient_id"))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,rolling)]" in plan
    assert "ReadSchema: struct<source:string,patient_id:bigint>" in plan
