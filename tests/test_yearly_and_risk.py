"""Patients' years, exacerbation episodes, recall lists and risk scores, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans import annual, episodes, recall, risk
from cohortlens.plans.study import Study
from small_study import D, asthma, patient, write_study

INDICATOR = "practice_id string, patient_id long, indicator_date date, category string"
ANNUAL = "practice_id string, patient_id long, iso_year int, age int, " + ", ".join(
    f"{m} long" for m in annual.ANNUAL_COUNTS)


def test_a_year_counts_events_in_cohort_weeks_only(spark, scratch):
    folder = write_study(
        spark, f"{scratch}/in", [patient("P", 1, birth=D(1980, 3, 1)), patient("P", 2)],
        [("P", 1, D(2018, 12, 31), "AsthmaReview"), ("P", 1, D(2018, 12, 30), "AsthmaReview"),
         ("P", 1, D(2019, 1, 20), "Antimuscarinics"), ("P", 1, D(2019, 1, 20), "Beta2AdrenoceptorAgonistsSelective"),
         # The asthma episode ends in week 3: its Sunday still counts, the Monday after does not.
         ("P", 1, D(2019, 1, 21), "AsthmaReview"), ("P", 1, D(2019, 3, 6), "HospitalAdmission")],
        episodes=[asthma("P", 1, end=D(2019, 1, 15)), asthma("P", 1, start=D(2019, 3, 5))])
    rows = jobs.annual_patient_dataset(spark, folder).collect()
    assert len(rows) == 1
    got = rows[0].asDict()
    assert {k: v for k, v in got.items() if v} == {
        "practice_id": "P", "patient_id": 1, "iso_year": 2019, "sex": "F", "age": 39, "cohort_weeks": 4,
        "reviews": 1, "relievers": 2, "admissions": 1}


def test_patient_weeks_are_not_shuffled_into_years(spark, scratch):
    folder = write_study(spark, f"{scratch}/in", [patient("P", 1)])
    study = Study(spark, folder)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = annual.annual_patients(study)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # The spans are dealt by patient once; nothing is dealt after they were expanded.
    assert plan.split("Generate explode")[0].count("Exchange") == 0


def test_practices_against_the_rest(spark):
    def year(practice, number, age, reviews):
        return (practice, number, 2020, age, *[reviews if m == "reviews" else 0 for m in annual.ANNUAL_COUNTS])

    rows = spark.createDataFrame(
        [year("P", 1, 30, 2), year("P", 2, 40, 0), year("P", 3, 70, 1), year("Q", 4, 30, 0), year("Q", 5, 3, 1),
         year("hidden", 6, 70, 1)], ANNUAL)
    practices = spark.createDataFrame([("P", "p"), ("Q", "q"), ("hidden", None)], "practice_id string, practice_key string")

    def reviews(weights=None):
        found = annual.practice_comparison(rows, practices, weights).where("measure = 'reviews'").collect()
        return {r.practice_id: r for r in found}

    got = reviews()
    # Bands of the network: one patient under 5, three of 16 to 64, two of 65 or more.
    assert set(got) == {"P", "Q"} and (got["P"].patients, got["P"].affected) == (3, 2)
    assert got["P"].rate == pytest.approx(1 / 2 * 3 / 6 + 1 * 2 / 6, abs=1e-8)
    assert got["P"].rest_rate == pytest.approx(1 * 1 / 6 + 0 * 3 / 6 + 1 * 2 / 6, abs=1e-8)
    assert got["Q"].rate == pytest.approx(1 / 6, abs=1e-8) and got["P"].lci < got["P"].rate < got["P"].uci
    assert reviews({"16to64": 0.5, "65Plus": 0.25})["P"].rate == 0.5
    alone = annual.practice_comparison(rows.where("practice_id = 'P'"), practices).where("measure = 'reviews'").first()
    assert alone.rest_rate is None


def _episodes(spark, rows):
    anchors = episodes.anchor_links(spark.createDataFrame(rows, INDICATOR))
    return sorted(tuple(r)[1:] for r in episodes.exacerbation_episodes(anchors).collect())


def test_episodes_chain_up_to_28_days(spark):
    day = D(2020, 1, 1)

    def after(n):
        return day + dt.timedelta(days=n)

    # Patient 1: exactly 28 days continue, 29 start anew. Patient 2: a chain of over a year.
    rows = [("P", 1, after(n), "AsthmaExacerbation") for n in (0, 28, 57)] + [
        ("P", 1, after(28), "Prednisolone"), ("P", 1, after(64), "SeenInHospitalCasualty"),
        ("P", 1, after(36), "HospitalAdmission")]
    rows += [("P", 2, after(28 * n), "AsthmaExacerbation") for n in range(16)] + [("P", 2, after(427), "HospitalAdmission")]
    assert _episodes(spark, rows) == [
        (1, day, after(28), 2, "Prednisolone", None),
        (1, after(57), after(57), 1, "EmergencyDeptAttendance", 29),
        (2, day, after(420), 16, "HospitalAdmission", None)]


def test_episodes_take_anchors_that_cohort_weeks_see(spark, scratch):
    folder = write_study(
        spark, f"{scratch}/in", [patient("P", 1)],
        [("P", 1, d, "AsthmaExacerbation") for d in (D(2019, 1, 6), D(2019, 1, 7), D(2019, 2, 17), D(2019, 2, 18))],
        # In the cohort in weeks 6 and 7: from 4 to 17 February, which see back to 7 January.
        episodes=[asthma("P", 1, start=D(2019, 2, 10), end=D(2019, 2, 11))])
    got = [(r.start_date, r.end_date) for r in jobs.exacerbation_episodes(spark, folder).orderBy("start_date").collect()]
    assert got == [(D(2019, 1, 7), D(2019, 1, 7)), (D(2019, 2, 17), D(2019, 2, 17))]


def test_recall_list(spark, scratch):
    # The latest week is week 10: 4 to 10 March 2019. Twelve weeks before it begins on 10 December.
    folder = write_study(
        spark, f"{scratch}/in", [patient("P", 1, birth=D(1954, 3, 10)), patient("P", 2), patient("P", 3)],
        [("P", 1, D(2018, 3, 9), "AsthmaReview"), ("P", 1, D(2019, 1, 3), "AsthmaManagementNoPlan"),
         ("P", 2, D(2018, 3, 10), "AsthmaReview"), ("P", 2, D(2019, 1, 3), "AsthmaManagementPlan"),
         ("P", 2, D(2019, 3, 10), "Antimuscarinics"), ("P", 3, D(2019, 3, 11), "AsthmaReview")])
    study = Study(spark, folder)
    got = {tuple(r)[1:] for r in recall.patient_recall_list(study).collect()}
    assert got == {(1, "Review", D(2018, 3, 9)), (1, "PneumococcalVaccine", None), (2, "Preventer", None),
                   (3, "Review", None), (3, "ManagementPlan", None)}
    older = study.indicators.where("patient_id = 2 AND category = 'Antimuscarinics'").withColumn(
        "category", F.lit("CorticosteroidsInhaled")).withColumn("indicator_date", F.lit(D(2019, 2, 1)))
    study.indicators = study.indicators.unionByName(older)
    assert (2, "Preventer", None) not in {tuple(r)[1:] for r in recall.patient_recall_list(study).collect()}
    assert (2, "Preventer", D(2019, 2, 1)) in {tuple(r)[1:] for r in recall.patient_recall_list(study, 4).collect()}


def test_risks_use_nothing_after_the_index_week(spark, scratch):
    # Patients made up for the test: those with an odd number have an attack every ten weeks. The last
    # complete week is 2020-10, so the index week is 2019-49, whose Sunday is 8 December.
    people = [patient("P", i) for i in range(12)]
    attacks = [("P", i, D(2019, 1, 1) + dt.timedelta(days=70 * n + i), "AsthmaExacerbation")
               for i in range(1, 12, 2) for n in range(7)]
    records = [r for r in attacks if r[2] <= D(2019, 12, 8)]
    later = [("P", 0, D(2019, 12, 9), "AsthmaExacerbation"), ("P", 2, D(2020, 3, 8), "AsthmaExacerbation"),
             ("P", 4, D(2020, 3, 9), "AsthmaExacerbation"), ("P", 6, D(2020, 1, 9), "Prednisolone")]
    found = []
    for name, rows in (("known", records), ("later", records + later)):
        folder = write_study(spark, f"{scratch}/{name}", people, rows, last_week=202010)
        found.append({r.patient_id: r for r in jobs.attack_risk_scores(spark, folder).collect()})
    before, after = found
    assert {i: r.risk for i, r in before.items()} == {i: r.risk for i, r in after.items()} and len(before) == 12
    assert {i for i, r in after.items() if r.outcome} == {0, 2} and not any(r.outcome for r in before.values())
    assert min(before[i].risk for i in range(1, 12, 2)) > max(before[i].risk for i in range(0, 12, 2))


def test_patients_with_an_attack_ahead_rank_higher(spark, data_root):
    scores = jobs.attack_risk_scores(spark, str(data_root / "sf0.1")).toPandas()
    attacked, ranks = scores.outcome, scores.risk.rank()
    n, rest = attacked.sum(), (~attacked).sum()
    assert len(scores) > 1000 and scores.risk.between(0, 1).all()
    assert (ranks[attacked].sum() - n * (n + 1) / 2) / (n * rest) > 0.55


def test_new_studies_have_no_scores_or_recalls(spark, scratch):
    folder = write_study(spark, f"{scratch}/in", [patient("P", 1)], last_week=201910)
    assert jobs.attack_risk_scores(spark, folder).isEmpty()
    assert risk.index_weeks(Study(spark, folder).all_weeks).indices == ()
