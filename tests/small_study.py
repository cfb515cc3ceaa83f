"""A folder of small input tables, made up for the tests from a few patients and their coded records."""

from __future__ import annotations

import datetime as dt

from cohortlens.functions.calendar import monday_of
from cohortlens.sources.tables import SCHEMAS, table_path

D = dt.date
CLINICAL = {"UpperRespiratoryInfection-WRpt": 1007, "Influenza-likeIllness-WRpt": 1020,
            "LowerRespiratoryTractInfection-WRpt": 1055, "AsthmaExacerbation": 4204, "AsthmaReview": 4208,
            "AsthmaManagementPlan": 4209, "AsthmaManagementNoPlan": 4210, "HospitalAdmission": 7163,
            "SeenInHospitalCasualty": 7183}
DRUGS = {"CorticosteroidsInhaled": 5119, "Antimuscarinics": 5153, "Beta2AdrenoceptorAgonistsSelective": 5154,
         "Prednisolone": 5267}
SOURCES = ("bulk_a", "bulk_b", "rolling")


def patient(practice, number, birth=D(1980, 6, 1), sex="F", start=D(2000, 1, 1), end=None, opted_out=False):
    return practice, number, birth, sex, start, end, opted_out


def asthma(practice, number, start=D(2010, 1, 1), end=D(9999, 12, 31)):
    return practice, number, "Asthma", start, end


def write_study(spark, folder, patients, records=(), episodes=None, last_week=201910, vaccinations=(), keys=None):
    """``records``: (practice, patient, day, category[, source[, delivery day]]), from ``rolling`` the day after.

    Patients have asthma all the time unless ``episodes`` are given; practices publish under a key unless
    ``keys`` says otherwise.
    """
    practices = sorted({p[0] for p in patients} | {r[0] for r in records})
    end = monday_of(last_week) + dt.timedelta(days=7)
    full = [(*r, *("rolling", r[2] + dt.timedelta(days=1))[len(r) - 4:]) for r in records]
    tables = {
        "clinical_events": [(s, p, i, day, 40, CLINICAL[c], sent) for p, i, day, c, s, sent in full if c in CLINICAL],
        "prescriptions": [(s, p, i, day, 40, c, None, "A", "EMIS Web", sent)
                          for p, i, day, c, s, sent in full if c in DRUGS],
        "registrations": list(patients),
        "risk_episodes": [asthma(p[0], p[1]) for p in patients] if episodes is None else list(episodes),
        "smoking_events": [],
        "vaccinations": list(vaccinations),
        "practice_usage": [(s, p, last_week // 100, last_week % 100, False) for p in practices for s in SOURCES],
        "practices": [(p, (keys or {}).get(p, f"key {p}"), "EMIS Web") for p in practices],
        "extract_runs": [("bulk_a", "bulk", 201901, None), ("bulk_b", "bulk", 201902, None),
                         ("rolling", "differential", None, None),
                         ("usage", "usage", last_week, dt.datetime(end.year, end.month, end.day, 6))],
        "code_rules": [(i, c, "self", i, None) for c, i in CLINICAL.items()]
                      + [(i, c, "local", None, c) for c, i in DRUGS.items()],
        "concept_relations": [],
        "concept_terms": [(i, c, "preferred") for c, i in CLINICAL.items()],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder
