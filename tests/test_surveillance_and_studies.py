"""The respiratory report, attacks after infections, matched controls and the impact of code changes."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.operators.temporal import WeekSet
from cohortlens.plans import code_impact, controls, self_controlled, surveillance
from cohortlens.plans.study import Study
from small_study import CLINICAL, D, asthma, patient, write_study

UPPER, FLU, LOWER = surveillance.INFECTIONS


# ---------------------------------------------------------------------------- weekly report

def test_report_counts_a_patient_once_a_week_and_all_ages_together(spark, scratch):
    folder = write_study(
        spark, f"{scratch}/in", [patient("P", 1), patient("P", 2, birth=D(1940, 1, 1)), patient("Q", 1)],
        [("P", 1, D(2019, 1, 7), UPPER), ("P", 1, D(2019, 1, 13), UPPER), ("P", 2, D(2019, 1, 13), UPPER),
         ("P", 2, D(2019, 1, 14), FLU)], last_week=201903)
    rows = {(r.iso_week, r.infection, r.age_band): r for r in jobs.weekly_respiratory_report(spark, folder).collect()}
    assert len(rows) == 3 * 3 * 3  # weeks, infections, bands with patients
    week = {band: (rows[2, UPPER, band].patients, rows[2, UPPER, band].cases, rows[2, UPPER, band].rate)
            for band in ("16to64", "65Plus", "All")}
    assert week == {"16to64": (2, 1, 50000.0), "65Plus": (1, 1, 100000.0), "All": (3, 2, 66666.6667)}
    assert rows[3, FLU, "All"].cases == 1 and rows[2, FLU, "All"].cases == 0
    assert all(r.expected is None and r.threshold is None and r.alert is None for r in rows.values())


def test_season_is_two_weeks_either_side_of_each_year_before(spark):
    weeks = WeekSet.between(201901, 202152)
    cases = {0: 1, 2: 3, 3: 50, 52: 4, 104: 100}
    df = spark.createDataFrame([(w, "All", 100_000, UPPER, n) for w, n in cases.items()],
                               "week_idx int, age_band string, patients long, infection string, cases long")
    got = {r.week_idx: r for r in surveillance.against_season(df, weeks).collect()}
    # Week 52 sees weeks 0 and 2, not week 3; week 104 sees those and week 52.
    assert (got[52].expected, got[52].threshold, got[52].alert) == (2.0, round(2 + 1.96 * math.sqrt(2), 4), False)
    assert got[104].expected == 2.6667 and got[104].alert
    assert got[3].expected is None and got[3].threshold is None


def test_one_reference_week_gives_no_threshold(spark):
    df = spark.createDataFrame([(0, "All", 10, UPPER, 0), (52, "All", 10, UPPER, 1)],
                               "week_idx int, age_band string, patients long, infection string, cases long")
    got = surveillance.against_season(df, WeekSet.between(201901, 202010)).where("week_idx = 52").first()
    assert got.expected == 0.0 and got.threshold is None and got.alert is None


# ---------------------------------------------------------------------------- attacks after infections

@pytest.mark.parametrize("window", [1, 6, 7, 28])
def test_exposure_matches_counting_day_by_day(spark, scratch, window):
    rng = random.Random(window)
    first, days = D(2018, 12, 31), 70
    records = {("P", i, first + dt.timedelta(days=rng.randrange(-40, days + 10)), c)
               for i in range(1, 7) for c in (UPPER, UPPER, LOWER, "AsthmaExacerbation", "AsthmaExacerbation")}
    # Patient 6 has asthma in the first three weeks only.
    episodes = [asthma("P", i) for i in range(1, 6)] + [asthma("P", 6, end=D(2019, 1, 15))]
    folder = write_study(spark, f"{scratch}/in", [patient("P", i) for i in range(1, 7)], sorted(records), episodes)
    totals = defaultdict(lambda: [0] * 5)
    for infection in (UPPER, LOWER):
        for i in range(1, 7):
            observed = [first + dt.timedelta(days=n) for n in range(21 if i == 6 else days)]
            sick = [d for _, p, d, c in records if p == i and c == infection]
            exposed = {d for d in observed if any(1 <= (d - s).days <= window for s in sick)}
            attacks = [d for _, p, d, c in records if p == i and c == "AsthmaExacerbation" and d in observed]
            if attacks and exposed and len(exposed) < len(observed):
                one = (1, len(attacks), sum(d in exposed for d in attacks), len(exposed), len(observed) - len(exposed))
                totals[infection] = [a + b for a, b in zip(totals[infection], one)]
    got = self_controlled.attacks_after_infection(Study(spark, folder), window).collect()
    assert [r.infection for r in got] == [UPPER, FLU, LOWER]
    assert {r.infection: list(r[1:6]) for r in got} == {k: totals[k] for k in (UPPER, FLU, LOWER)}
    assert all((r.rate_ratio is None) == (r.exposed_attacks in (0, r.attacks)) for r in got)


def test_rate_ratio_solves_its_equation(spark):
    rows = [(UPPER, 1, 28, 300, 40), (UPPER, 3, 5, 900, 7), (UPPER, 2, 400, 3, 1), (FLU, 1, 10, 10, 8)]
    df = spark.createDataFrame(rows, "infection string, attacks long, exposed_days long, other_days long, patients long")
    found = self_controlled.rate_ratios(df, {UPPER: 60, FLU: 6})
    # All patients alike: 6 of 8 attacks in half of the time is three times the rate.
    assert math.exp(found[FLU][0]) == pytest.approx(3.0, abs=1e-12)
    r = math.exp(found[UPPER][0])
    assert sum(m * n * r * e / (r * e + u) for k, n, e, u, m in rows if k == UPPER) == pytest.approx(60, abs=1e-9)
    assert found[UPPER][1] == pytest.approx(
        sum(m * n * r * e * u / (r * e + u) ** 2 for k, n, e, u, m in rows if k == UPPER), rel=1e-6)


# ---------------------------------------------------------------------------- matched controls

@pytest.mark.parametrize("group_rows", [200_000, 15])
def test_no_case_goes_short_while_a_control_is_free(spark, group_rows):
    rng = random.Random(7)
    cases = [("P", rng.choice("FM"), 1980, i, rng.randrange(50)) for i in range(40)]
    spells = []
    for i in range(100, 190):
        start = rng.randrange(50)
        spells.append(("P", rng.choice("FM"), 1980, i, start, start + rng.randrange(12)))
    spells += [(*s[:4], s[5] + 3, s[5] + 9) for s in spells[::5]]  # registered again later
    case_df = spark.createDataFrame(cases, "practice_id string, sex string, birth_year int, patient_id long, week_idx int")
    spell_df = spark.createDataFrame(
        spells, "practice_id string, sex string, birth_year int, patient_id long, first_week int, last_week int")
    pairs = [(r.case_id, r.control_id) for r in controls.match_controls(case_df, spell_df, 4, group_rows).collect()]
    used = {control for _, control in pairs}
    assert len(used) == len(pairs)
    for _, sex, _, case, week in cases:
        possible = {i for _, s, _, i, lo, hi in spells if s == sex and lo <= week <= hi}
        own = {control for c, control in pairs if c == case}
        assert own <= possible and len(own) <= 4
        assert len(own) == 4 or possible <= used
    again = controls.match_controls(case_df.repartition(5), spell_df.repartition(3, "last_week"), 4, group_rows).collect()
    assert sorted(pairs) == sorted((r.case_id, r.control_id) for r in again)


def test_controls_never_had_asthma_and_share_sex_and_birth_year(spark, scratch):
    people = [patient("P", 1), patient("P", 2, birth=D(1980, 12, 31)), patient("P", 3, sex="M"), patient("P", 4),
              patient("P", 5, birth=D(1981, 1, 1)), patient("P", 6, opted_out=True), patient("Q", 7), patient("Q", 8, sex="M"),
              patient("P", 9, end=D(2019, 1, 20))]
    episodes = [asthma("P", 1, start=D(2019, 2, 1)), ("P", 4, "ASTHMA ", D(1999, 1, 1), D(1998, 1, 1)),
                asthma("Q", 8, start=D(2019, 1, 9))]
    folder = write_study(spark, f"{scratch}/in", people, episodes=episodes)
    got = jobs.matched_controls(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == [("P", 1, 2, 2019, 5), ("Q", 8, None, 2019, 2)]


# ---------------------------------------------------------------------------- code changes

def test_impact_counts_only_days_that_no_kept_code_covers(spark, scratch):
    day = D(2019, 1, 8)
    folder = write_study(
        spark, f"{scratch}/in", [patient("P", 1), patient("P", 2)],
        [("P", 1, day, "AsthmaReview"), ("P", 1, D(2019, 1, 9), "AsthmaReview"), ("P", 2, day, "AsthmaReview"),
         ("P", 2, day, "AsthmaReview"), ("P", 2, D(2019, 2, 1), "Prednisolone"), ("P", 1, day, "HospitalAdmission")])
    study = Study(spark, folder)
    rules = study.t.code_rules
    # Reviews are coded as admissions are from now on; the local steroid code goes.
    new = rules.where("condition_id <> 5267 AND condition_id <> 4208").unionByName(
        rules.where("condition_id = 4208").withColumn("concept_id", F.lit(CLINICAL["HospitalAdmission"]).cast("bigint")))
    got = {tuple(r) for r in code_impact.code_change_impact(study, new).collect()}
    assert got == {("clinical", 4208, "4208", "removed", 2, 2), ("clinical", 4208, "7163", "added", 0, 0),
                   ("local_drug", 5267, "Prednisolone", "removed", 1, 1)}
    assert code_impact.code_change_impact(study, rules.unionByName(rules)).count() == 0


def test_swapping_the_rules_swaps_added_and_removed(spark, tiny):
    study = Study(spark, tiny)
    rules = study.t.code_rules
    forward = code_impact.code_change_impact(study).collect()
    back = Study(spark, tiny)
    back.t.code_rules = rules.where("element <> 'exclude'")
    other = {"added": "removed", "removed": "added"}
    assert {tuple(r) for r in forward} == {
        (r.list_name, r.condition_id, r.code, other[r.change], r.indicators, r.patients)
        for r in code_impact.code_change_impact(back, rules).collect()}
    assert sum(r.indicators for r in forward) > 0
