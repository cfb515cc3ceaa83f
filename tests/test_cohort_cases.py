"""Boundary and tie cases of the weekly cohort rules, on rows built here (week 2021-01: 4 to 10 January)."""

import datetime as dt

import pytest

from cohortlens.operators.temporal import WeekSet
from cohortlens.plans import cohort, features, indicators
from cohortlens.plans.patient_weeks import patient_weeks
from cohortlens.plans.weeks import source_catalog
from cohortlens.spec import StudyParams

D = dt.date
WEEK = WeekSet.between(202101, 202101)
REG = "practice_id string, patient_id long, birth_date date, sex string, start_date date, end_date date, opted_out boolean"
EPISODE = "practice_id string, patient_id long, risk_group string, start_date date, end_date date"
IND = "practice_id string, patient_id long, indicator_date date, category string"


def _registered(spark, rows, weeks=WEEK):
    return cohort.registration_spans(spark.createDataFrame(rows, REG), weeks)


def _patients(spark, ids, birth=D(1980, 1, 1)):
    """Registrations of patients that are at practice P all the time."""
    return _registered(spark, [("P", i, birth, "M", D(2000, 1, 1), None, False) for i in ids])


def _asthma(spark, ids):
    """Asthma episodes that never end."""
    return cohort.episode_spans(spark.createDataFrame(
        [("P", i, "Asthma", D(2010, 1, 1), D(9999, 12, 31)) for i in ids], EPISODE), WEEK)


def _pop(spark, rows, weeks=WEEK):
    return {(r.practice_id, r.patient_id): r
            for r in patient_weeks([_registered(spark, rows, weeks)], weeks).collect()}


def test_registration_must_cover_lookback_start(spark):
    got = _pop(spark, [("P", 1, D(1980, 1, 1), "M", D(2020, 10, 12), None, False),
                       ("P", 2, D(1980, 1, 1), "M", D(2020, 10, 13), None, False),
                       ("P", 3, D(1980, 1, 1), "F", D(2000, 1, 1), D(2021, 1, 9), False)])
    assert set(got) == {("P", 1)}


def test_age_at_week_end_and_opt_out(spark):
    got = _pop(spark, [("P", 1, D(1956, 1, 10), "F", D(2000, 1, 1), None, False),
                       ("P", 2, D(1956, 1, 11), "F", D(2000, 1, 1), None, False),
                       ("P", 3, D(2021, 1, 11), "F", D(2000, 1, 1), None, False),
                       ("P", 4, D(1970, 1, 1), "M", D(2000, 1, 1), None, False),
                       ("P", 4, D(1970, 1, 1), "M", D(1990, 1, 1), D(1995, 1, 1), True),
                       ("Q", 4, D(1970, 1, 1), "M", D(2000, 1, 1), None, False),
                       ("P", 5, None, "M", D(2000, 1, 1), None, False)])
    assert got[("P", 1)].age == 65 and got[("P", 2)].age == 64
    assert ("P", 3) not in got and ("P", 5) not in got
    # The opted-out patient is left out; the same patient id at another practice is another patient.
    assert ("P", 4) not in got and got[("Q", 4)].age == 51


def test_leap_day_birthday_counts_from_first_of_march(spark):
    feb = WeekSet.between(202108, 202109)
    rows = patient_weeks(
        [_registered(spark, [("P", 1, D(2000, 2, 29), "F", D(2000, 3, 1), None, False)], feb)], feb).collect()
    assert sorted((r.iso_week, r.age) for r in rows) == [(8, 20), (9, 21)]


def test_prevalence_and_incidence_cases(spark):
    episodes = spark.createDataFrame([
        ("P", 1, "Asthma", D(2019, 1, 1), D(2021, 1, 4)),
        ("P", 2, "Asthma", D(2019, 1, 1), D(2021, 1, 3)),
        ("P", 3, "ASTHMA ", D(2020, 10, 12), D(9999, 12, 31)),
        ("P", 4, "asthma", D(2020, 10, 11), D(9999, 12, 31)),
        ("P", 5, "Asthma", D(2010, 1, 1), D(2015, 1, 1)),
        ("P", 5, "Asthma", D(2020, 12, 1), D(9999, 12, 31)),
        ("P", 6, "Asthma", D(2021, 1, 8), D(2021, 1, 5)),
        ("P", 7, "COPD", D(2020, 12, 1), D(9999, 12, 31)),
    ], EPISODE)
    spans = [_patients(spark, range(1, 8)), cohort.episode_spans(episodes, WEEK)]
    got = {r.patient_id: (r.prevalent, r.incident) for r in patient_weeks(spans, WEEK).collect()}
    assert got == {1: (True, False), 2: (False, False), 3: (True, True), 4: (True, False),
                   5: (True, True), 6: (False, False), 7: (False, False)}


def test_smoking_status_cases(spark):
    # Free-text statuses made up for the test, in the mixed case and spacing extracts carry.
    smoking = spark.createDataFrame([
        ("P", 1, D(2018, 5, 1), "ActiveSmoker"), ("P", 1, D(2019, 5, 1), "non-smoker "),
        ("P", 2, D(2020, 1, 1), "Non-smoker"), ("P", 2, D(2020, 1, 1), "ACTIVESMOKER"),
        ("P", 3, D(2020, 1, 1), "Non-smoker"), ("P", 3, D(2020, 1, 1), "Ex-Smoker"),
        ("P", 4, D(2020, 10, 13), "ActiveSmoker"),
        ("P", 5, D(2020, 1, 1), "Active smoker"), ("P", 5, D(2020, 2, 1), None),
    ], "practice_id string, patient_id long, status_date date, status string")
    spans = [_patients(spark, range(1, 6)), cohort.smoking_spans(smoking, WEEK)]
    got = {r.patient_id: r.smoking_status for r in patient_weeks(spans, WEEK).collect()}
    assert got == {1: "Ex-Smoker", 2: "ActiveSmoker", 3: "Non-smoker", 4: "Unknown", 5: "Unknown"}


def test_vaccination_on_or_before_week_end(spark):
    vacc = spark.createDataFrame([("P", 1, D(2021, 1, 10)), ("P", 2, D(2021, 1, 11)), ("P", 2, D(2021, 1, 11)),
                                  ("P", 3, None)], "practice_id string, patient_id long, vaccination_date date")
    spans = [_patients(spark, (1, 2, 3), birth=D(1950, 1, 1)), cohort.vaccination_spans(vacc, WEEK)]
    got = {r.patient_id: r.vaccinated for r in patient_weeks(spans, WEEK).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_plan_review_and_ratio_cases(spark):
    ind = spark.createDataFrame([
        ("P", 1, D(2020, 6, 1), "AsthmaManagementPlan"), ("P", 1, D(2020, 6, 1), "AsthmaManagementNoPlan"),
        ("P", 2, D(2020, 6, 1), "AsthmaManagementPlan"), ("P", 2, D(2020, 6, 2), "AsthmaManagementNoPlan"),
        ("P", 1, D(2020, 1, 10), "AsthmaReview"), ("P", 2, D(2020, 1, 9), "AsthmaReview"),
        ("P", 1, D(2021, 1, 5), "Beta2AdrenoceptorAgonistsSelective"), ("P", 1, D(2021, 1, 5), "Antimuscarinics"),
        ("P", 1, D(2021, 1, 6), "CorticosteroidsInhaled"),
        ("P", 2, D(2021, 1, 5), "Antimuscarinics"),
    ], IND)
    rows = patient_weeks([_patients(spark, (1, 2, 3)), _asthma(spark, (1, 2)), features.plan_spans(ind, WEEK),
                          features.review_spans(ind, WEEK), features.inhaler_spans(ind, WEEK)], WEEK).collect()
    got = {r.patient_id: (r.plan_status, r.reviewed, r.relievers, r.preventers, r.ratio) for r in rows}
    assert got == {1: ("Given", True, 2, 1, 2.0), 2: ("Declined", False, None, None, None),
                   3: (None, None, None, None, None)}


def test_exacerbation_anchor_window_and_severity(spark):
    ind = spark.createDataFrame([
        ("P", 1, D(2020, 12, 7), "Prednisolone"),
        ("P", 2, D(2020, 12, 6), "Prednisolone"),
        ("P", 3, D(2021, 1, 10), "Prednisolone"), ("P", 3, D(2021, 1, 17), "HospitalAdmission"),
        ("P", 4, D(2021, 1, 10), "Prednisolone"), ("P", 4, D(2021, 1, 18), "HospitalAdmission"),
        ("P", 5, D(2021, 1, 6), "AsthmaExacerbation"), ("P", 5, D(2021, 1, 1), "HospitalAdmission"),
        ("P", 5, D(2021, 1, 12), "SeenInHospitalCasualty"),
        ("P", 6, D(2021, 1, 6), "HospitalAdmission"),
    ], IND)
    rows = patient_weeks([_patients(spark, range(1, 7)), _asthma(spark, range(1, 7)),
                          features.anchor_spans(ind, WEEK)], WEEK)
    anchors = features.exacerbation_anchors(rows, ind, WEEK)
    assert {r.patient_id for r in anchors.collect()} == {1, 3, 4, 5}
    assert {r.patient_id for r in rows.where("anchored").collect()} == {1, 3, 4, 5}
    labels = {r.patient_id: r.label for r in rows.collect()}
    assert labels == {1: "Prednisolone", 2: "None", 3: "HospitalAdmission", 4: "Prednisolone",
                      5: "EmergencyDeptAttendance", 6: "None"}


def test_first_writer_wins_across_sources_and_feeds(spark):
    runs = spark.createDataFrame(
        [("bulk_a", "bulk", 202046, None), ("bulk_b", "bulk", 202048, None), ("rolling", "differential", None, None)],
        "run_name string, run_kind string, iso_year_week int, finished_at timestamp_ntz")
    feeds = spark.createDataFrame([
        ("bulk_b", "event_indicators", "P", 1, D(2021, 1, 5), "AsthmaReview", 39, D(2021, 1, 6)),
        ("bulk_a", "event_indicators", "P", 1, D(2021, 1, 5), "AsthmaReview", 41, D(2021, 1, 6)),
        ("bulk_a", "event_indicators", "P", 1, D(2021, 1, 5), "AsthmaReview", 40, D(2021, 1, 6)),
        ("rolling", "steroid_indicators_local", "P", 2, D(2021, 1, 5), "Prednisolone", 30, D(2021, 1, 6)),
        ("rolling", "steroid_indicators_national", "P", 2, D(2021, 1, 5), "Prednisolone", 29, D(2021, 1, 6)),
        ("rolling", "event_indicators", "P", 3, D(2021, 1, 5), "AsthmaReview", 50, D(2021, 1, 6)),
        ("bulk_b", "event_indicators", "P", 3, D(2021, 1, 5), "AsthmaReview", 51, D(2021, 1, 6)),
    ], "source string, feed string, practice_id string, patient_id long, indicator_date date, category string, "
       "age int, extract_date date")
    merged = indicators.merge_indicators(feeds, source_catalog(runs, 202101))
    got = {r.patient_id: (r.source, r.age, r.kind, r.source_type, r.load_week) for r in merged.collect()}
    assert got == {1: ("bulk_a", 40, "C", "bulk", 202046), 2: ("rolling", 30, "D", "differential", 202101),
                   3: ("bulk_b", 51, "C", "bulk", 202048)}


def test_drug_matching_rules(spark):
    rules = spark.createDataFrame(
        [(5267, "Prednisolone", "local", None, "abC1  "), (5267, "Prednisolone", "ingredient", 900, None),
         (5154, "Beta2AdrenoceptorAgonistsSelective", "local", None, "INH1")],
        "condition_id int, condition_name string, element string, concept_id long, local_code string")
    relations = spark.createDataFrame([(123, 900, "has_ingredient")], "child_id long, parent_id long, relation string")
    usage = spark.createDataFrame([("s", "P", 2021, 1, False)],
                                  "source string, practice_id string, iso_year int, iso_week int, is_part_week boolean")
    # Prescription rows made up for the test: case, spacing, issue type and product-code spellings.
    rx = spark.createDataFrame([
        ("s", "P", 1, D(2021, 1, 5), 40, "abC1", None, "A", "EMIS Web", D(2021, 2, 1)),
        ("s", "P", 2, D(2021, 1, 5), 40, "abc1", None, "A", "EMIS Web", D(2021, 2, 1)),
        ("s", "P", 3, D(2021, 1, 5), 40, None, " 123 ", "R", "SystemTwo", D(2021, 2, 1)),
        ("s", "P", 4, D(2021, 1, 5), 40, None, "123.0", "A", "SystemTwo", D(2021, 2, 1)),
        ("s", "P", 5, D(2021, 1, 5), 40, None, "00123", None, "SystemTwo", D(2021, 2, 1)),
        ("s", "P", 6, D(2021, 1, 5), 40, None, "00123", "I", "VistaCare", D(2021, 2, 1)),
        ("s", "P", 7, D(2021, 1, 5), 40, "INH1 ", None, None, "EMIS Web", D(2021, 2, 1)),
        ("s", "P", 8, D(2021, 1, 5), 40, "INH1", None, "A", "SystemTwo", D(2021, 2, 1)),
        ("x", "P", 9, D(2021, 1, 5), 40, "abC1", None, "A", "EMIS Web", D(2021, 2, 1)),
    ], "source string, practice_id string, patient_id long, issue_date date, age int, local_code string, "
       "product_code string, issue_type string, clinical_system string, extract_date date")
    got = {(r.patient_id, r.feed) for r in indicators.drug_feeds(rx, usage, indicators.drug_codes(rules, relations)).collect()}
    assert got == {(1, "steroid_indicators_local"), (6, "steroid_indicators_national"), (7, "inhaler_indicators_local")}


def test_event_validity_rules(spark):
    usage = spark.createDataFrame([("s", "P", 2021, 1, False)],
                                  "source string, practice_id string, iso_year int, iso_week int, is_part_week boolean")
    events = spark.createDataFrame([
        ("s", "P", 1, D(2018, 1, 1), 0, 5, D(2021, 1, 1)),
        ("s", "P", 2, D(2017, 12, 31), 40, 5, D(2021, 1, 1)),
        ("s", "P", 3, D(2020, 1, 1), 121, 5, D(2021, 1, 1)),
        ("s", "P", 4, D(2020, 1, 1), None, 5, D(2021, 1, 1)),
        ("s", "P", 5, D(2020, 1, 1), 120, 0, D(2021, 1, 1)),
        ("s", "P", 6, D(2021, 1, 2), 120, 5, D(2021, 1, 1)),
        ("s", "P", 7, D(2021, 1, 1), -1, 5, D(2021, 1, 1)),
        ("s", "Q", 8, D(2020, 1, 1), 30, 5, D(2021, 1, 1)),
    ], "source string, practice_id string, patient_id long, event_date date, age int, concept_id long, extract_date date")
    kept = {r.patient_id for r in indicators.valid_clinical_records(events, usage).collect()}
    assert kept == {1}


def test_undated_spell_does_not_hide_a_dated_one(spark):
    got = _pop(spark, [("P", 1, None, "F", D(2000, 1, 1), None, False),
                       ("P", 1, D(1980, 1, 1), "M", D(2000, 1, 1), None, False)])
    assert (got["P", 1].birth_date, got["P", 1].sex) == (D(1980, 1, 1), "M")


def test_sex_codes_are_kept_or_refused(spark):
    got = _pop(spark, [("P", 1, D(1980, 1, 1), "", D(2000, 1, 1), None, False),
                       ("P", 2, D(1980, 1, 1), None, D(2000, 1, 1), None, False),
                       ("P", 3, D(1980, 1, 1), "U", D(2000, 1, 1), None, False)])
    assert [got["P", i].sex for i in (1, 2, 3)] == ["", None, "U"]
    with pytest.raises(Exception, match="not a single letter: Male"):
        _pop(spark, [("P", 1, D(1980, 1, 1), "Male", D(2000, 1, 1), None, False)])


def test_ratio_window_of_several_weeks(spark):
    weeks = WeekSet.between(202101, 202103)
    ind = spark.createDataFrame([("P", 1, D(2021, 1, 5), features.PREVENTER), ("P", 1, D(2021, 1, 12), features.RELIEVERS[0]),
                                 ("P", 1, D(2021, 1, 13), features.RELIEVERS[0])], IND)
    people = [_registered(spark, [("P", 1, D(1980, 1, 1), "M", D(2000, 1, 1), None, False)], weeks),
              cohort.episode_spans(spark.createDataFrame(
                  [("P", 1, "Asthma", D(2010, 1, 1), D(9999, 12, 31))], EPISODE), weeks)]

    def ratios(params):
        rows = patient_weeks([*people, features.inhaler_spans(ind, weeks, params)], weeks).where("ratio IS NOT NULL")
        return [(r.iso_week, r.relievers, r.preventers, r.ratio) for r in rows.collect()]

    assert ratios(StudyParams()) == []
    assert ratios(StudyParams(ratio_weeks=2)) == [(2, 2, 1, 2.0)]
