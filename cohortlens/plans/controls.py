"""Matched controls: for each patient with new asthma, patients without asthma of the same kind.

Cases and possible controls meet by practice, sex and birth year (a stratum). A control must be registered
in the week the case's asthma began, and serves one case only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.codes import folded
from cohortlens.plans.cohort import SPAN
from cohortlens.plans.patient_weeks import PATIENT
from cohortlens.plans.study import Study
from cohortlens.session import cut_lineage
from cohortlens.spec import ASTHMA_GROUP

STRATUM = ["practice_id", "sex", "birth_year"]
PAIRS = "practice_id string, case_id long, control_id long"


def registered_runs(study: Study) -> DataFrame:
    """Runs of weeks in which a patient is registered with one sex and birth year.

    ``first_incident`` is the first week in the run with new asthma; ``on_register`` tells whether the patient
    has any asthma episode at all, whatever its dates.
    """
    weeks = study.weeks
    ever = study.t.risk_episodes.where(folded(F.col("risk_group")) == ASTHMA_GROUP).select(*PATIENT).distinct().select(
        *PATIENT, F.lit(weeks.lo).alias("first_week"), F.lit(weeks.hi).alias("last_week"),
        F.lit(True).alias("on_register")).select(*SPAN, "on_register").where("first_week <= last_week")
    patients = study.patient_weeks("episodes", spans=[ever], extra={"on_register": ("boolean", F.bool_or)}).select(
        *PATIENT, "week_idx", "sex", F.year("birth_date").alias("birth_year"), "incident", "on_register")
    same = [*PATIENT, "sex", "birth_year"]
    run = F.col("week_idx") - F.row_number().over(Window.partitionBy(*same).orderBy("week_idx"))
    return patients.withColumn("run", run).groupBy(*same, "run").agg(
        F.min("week_idx").alias("first_week"), F.max("week_idx").alias("last_week"),
        F.min(F.when(F.col("incident"), F.col("week_idx"))).alias("first_incident"),
        F.bool_or("on_register").alias("on_register")).drop("run")


def match_group(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Pairs of one group of cases (``wanted`` above 0) and controls (``wanted`` 0).

    Weeks are passed in order. Of the controls registered in a case's week, the ones that leave first are
    taken first, so that the others stay for later cases. Ties go to the smaller id.
    """
    rows = rows.sort_values(["first_week", "last_week", "patient_id"])
    cases, runs = rows[rows.wanted > 0], rows[rows.wanted == 0]
    arriving = list(zip(runs.first_week.tolist(), runs.last_week.tolist(), runs.patient_id.tolist()))
    present: list[tuple[int, int]] = []
    taken: set[int] = set()
    arrived = 0
    for week, case, wanted in zip(cases.first_week.tolist(), cases.patient_id.tolist(), cases.wanted.tolist()):
        while arrived < len(arriving) and arriving[arrived][0] <= week:
            heapq.heappush(present, arriving[arrived][1:])
            arrived += 1
        while wanted and present:
            last, control = heapq.heappop(present)
            if last >= week and control not in taken:
                taken.add(control)
                wanted -= 1
                yield case, control


def _pairs(rows: pd.DataFrame) -> pd.DataFrame:
    pairs = list(match_group(rows))
    return pd.DataFrame({"practice_id": rows.practice_id.iloc[0], "case_id": [c for c, _ in pairs],
                         "control_id": [c for _, c in pairs]})


def match_controls(cases: DataFrame, controls: DataFrame, per_case: int = 4, group_rows: int = 200_000) -> DataFrame:
    """(practice_id, case_id, control_id): up to ``per_case`` controls for each case, each used once.

    ``cases`` have a ``week_idx``, ``controls`` runs of weeks; both have the stratum. A stratum of more than
    ``group_rows`` rows is dealt into parts by patient, and in each round every part of the cases meets
    another part of the controls, until all have met. So no task holds a whole large stratum, and still a
    case goes short only if all its possible controls serve others. Nearly always one round does.
    """
    def dealt(df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64("patient_id"), F.col("parts")).cast("int"))

    strata = cases.select(*STRATUM).unionByName(controls.select(*STRATUM)).groupBy(*STRATUM).agg(
        F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("parts"))
    wanted = cut_lineage(dealt(cases.join(strata, STRATUM)), "cases")
    offered = cut_lineage(dealt(controls.join(strata, STRATUM)), "controls")
    rounds = wanted.agg(F.max("parts")).first()[0] or 0
    pairs = None
    for turn in range(rounds):
        case_rows, free = wanted.where(F.col("parts") > turn), offered.where(F.col("parts") > turn)
        case_rows = case_rows.withColumn("wanted", F.lit(per_case).cast("bigint"))
        if pairs is not None:
            served = pairs.groupBy("practice_id", F.col("case_id").alias("patient_id")).agg(F.count("*").alias("served"))
            case_rows = case_rows.join(served, PATIENT, "left").withColumn(
                "wanted", F.col("wanted") - F.coalesce("served", F.lit(0))).where("wanted > 0")
            free = free.join(pairs.select("practice_id", F.col("control_id").alias("patient_id")), PATIENT, "left_anti")
        columns = [*STRATUM, "part", "patient_id", "first_week", "last_week", "wanted"]
        meeting = case_rows.withColumns({
            "part": F.pmod(F.col("part") + turn, F.col("parts")).cast("int"),
            "first_week": F.col("week_idx"), "last_week": F.col("week_idx")}).select(*columns).unionByName(
            free.withColumn("wanted", F.lit(0).cast("bigint")).select(*columns))
        found = cut_lineage(meeting.groupBy(*STRATUM, "part").applyInPandas(_pairs, PAIRS), "pairs")
        pairs = found if pairs is None else pairs.unionByName(found)
    return cases.sparkSession.createDataFrame([], PAIRS) if pairs is None else pairs


def matched_controls(study: Study, per_case: int = 4) -> DataFrame:
    """One row per patient with new asthma and control; NULL for a patient without any."""
    runs = cut_lineage(registered_runs(study), "runs")
    first = F.min(F.struct("first_incident", "sex", "birth_year")).alias("first")
    cases = runs.where("first_incident IS NOT NULL").groupBy(*PATIENT).agg(first).select(
        *PATIENT, F.col("first.first_incident").alias("week_idx"), "first.sex", "first.birth_year")
    controls = runs.where("on_register IS NULL").select(*PATIENT, "sex", "birth_year", "first_week", "last_week")
    pairs = match_controls(cases, controls, per_case)
    rows = cases.withColumnRenamed("patient_id", "case_id").join(pairs, ["practice_id", "case_id"], "left")
    return study.weeks.with_week_columns(rows, "iso_year", "iso_week").select(
        "practice_id", "case_id", "control_id", "iso_year", "iso_week")
