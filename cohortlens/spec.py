"""Study definition: the asthma indicator conditions, categories, measures and parameters.

Everything that is specific to the asthma dashboard lives here as data, so the operators in
``operators`` and the jobs in ``plans`` stay generic and the measure lists are written once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Condition ids requested for the indicator load: nine clinical, four drug classes.
CLINICAL_CONDITIONS = (1007, 1020, 1055, 4204, 4208, 4209, 4210, 7163, 7183)
DRUG_CONDITIONS = (5119, 5153, 5154, 5267)
STEROID_CONDITIONS = (5267,)
INHALER_CONDITIONS = (5119, 5153, 5154)

# Rule elements of the condition library.
CONCEPT_ELEMENTS = ("self", "descendants", "descendants_or_self", "exclude")
INGREDIENT_ELEMENT = "ingredient"
LOCAL_ELEMENT = "local"

# The supplier system whose local drug codes are listed, and the repeat issue type.
LOCAL_CODE_SYSTEM = "EMIS Web"
REPEAT_ISSUE_TYPE = "R"

# Indicator feeds in load priority order; an earlier feed wins a key within one source.
FEEDS = (
    "event_indicators",
    "steroid_indicators_local",
    "steroid_indicators_national",
    "inhaler_indicators_local",
    "inhaler_indicators_national",
)
FEED_KIND = {
    "event_indicators": "C",
    "steroid_indicators_local": "D",
    "steroid_indicators_national": "D",
    "inhaler_indicators_local": "D",
    "inhaler_indicators_national": "D",
}

# Category names (condition names in the rule library) that the weekly features read.
EXACERBATION = "AsthmaExacerbation"
REVIEW = "AsthmaReview"
PLAN = "AsthmaManagementPlan"
NO_PLAN = "AsthmaManagementNoPlan"
ADMISSION = "HospitalAdmission"
CASUALTY = "SeenInHospitalCasualty"
PREVENTER = "CorticosteroidsInhaled"
RELIEVERS = ("Antimuscarinics", "Beta2AdrenoceptorAgonistsSelective")
PREDNISOLONE = "Prednisolone"
ANCHOR_CATEGORIES = (EXACERBATION, PREDNISOLONE)
ACUTE_CATEGORIES = (ADMISSION, CASUALTY)

# Categories of respiratory infection, in the order reports list them.
INFECTIONS = ("UpperRespiratoryInfection-WRpt", "Influenza-likeIllness-WRpt", "LowerRespiratoryTractInfection-WRpt")

# Counts of the annual dataset, and the categories each one takes in.
ANNUAL_COUNTS = {
    "upper_infections": ("UpperRespiratoryInfection-WRpt",),
    "flu_like_illnesses": ("Influenza-likeIllness-WRpt",),
    "lower_infections": ("LowerRespiratoryTractInfection-WRpt",),
    "exacerbations": (EXACERBATION,),
    "reviews": (REVIEW,),
    "plans_given": (PLAN,),
    "plans_declined": (NO_PLAN,),
    "admissions": (ADMISSION,),
    "casualty_visits": (CASUALTY,),
    "relievers": RELIEVERS,
    "preventers": (PREVENTER,),
    "prednisolone": (PREDNISOLONE,),
}

# Disease register group that defines the cohort.
ASTHMA_GROUP = "asthma"

# Smoking status labels (compared lower-cased, trailing spaces removed) and their day ranks.
SMOKING_RANKS = (("activesmoker", 1), ("non-smoker", 2), ("ex-smoker", 3))
SMOKING_LABELS = {1: "ActiveSmoker", 2: "Non-smoker", 3: "Ex-Smoker"}
UNKNOWN_SMOKING = "Unknown"

# Exacerbation severity labels, most severe first.
SEVERITY_LABELS = ("EmergencyDeptAttendance", "HospitalAdmission", "Prednisolone", "AsthmaAttack")
NO_EXACERBATION = "None"

# Age bands: label, lowest age, highest age (None: no upper limit).
AGE_BANDS = (("00to04", 0, 4), ("05to15", 5, 15), ("16to64", 16, 64), ("65Plus", 65, None))

# Standard population weights of the age bands for direct standardisation.
STANDARD_WEIGHTS = {"00to04": 0.05, "05to15": 0.15, "16to64": 0.60, "65Plus": 0.20}
STANDARDISED_MEASURE = "StandardisedAsthmaRate"

# The 42 practice-week counts, in stored column order.
COUNT_COLUMNS = (
    "TotalDenominator",
    "AsthmaPrevalence",
    "AsthmaIncidence",
    "AsthmaMale",
    "AsthmaFemale",
    "Asthma00to04",
    "Asthma05to15",
    "Asthma16to64",
    "Asthma65Plus",
    "AsthmaExacerbations",
    "EmergencyDeptAttendance",
    "HospitalAdmission",
    "Prednisolone",
    "AsthmaAttack",
    "NoExacerbations",
    "EmergencyDeptAttendanceMale",
    "EmergencyDeptAttendanceFeMale",
    "HospitalAdmissionMale",
    "HospitalAdmissionFeMale",
    "PrednisoloneMale",
    "PrednisoloneFeMale",
    "AsthmaAttackMale",
    "AsthmaAttackFeMale",
    "AsthmaManagementPlanGiven",
    "NoAsthmaManagementPlan",
    "AsthmaReviewInLast12Months",
    "AsthmaActiveSmoker",
    "AsthmaNonSmoker",
    "AsthmaExSmoker",
    "AsthmaUnknownSmokerStatus",
    "PopulationMale",
    "PopulationFemale",
    "Population00to04",
    "Population05to15",
    "Population16to64",
    "Population65Plus",
    "PopulationActiveSmoker",
    "PopulationNonSmoker",
    "PopulationExSmoker",
    "AsthmaPneumoVaccine65Plus",
    "InhaledRelievers",
    "Preventers",
)

# Denominator columns of the published rates.
DENOMINATOR_COLUMNS = (
    "TotalDenominator",
    "PopulationMale",
    "PopulationFemale",
    "Population00to04",
    "Population05to15",
    "Population16to64",
    "Population65Plus",
    "AsthmaPrevalence",
    "Asthma65Plus",
)

# Crude rate measures and the denominator column each is divided by.
RATE_MEASURES = (
    ("AsthmaPrevalence", "TotalDenominator"),
    ("AsthmaIncidence", "TotalDenominator"),
    ("AsthmaMale", "PopulationMale"),
    ("AsthmaFemale", "PopulationFemale"),
    ("Asthma00to04", "Population00to04"),
    ("Asthma05to15", "Population05to15"),
    ("Asthma16to64", "Population16to64"),
    ("Asthma65Plus", "Population65Plus"),
    ("AsthmaPneumoVaccine65Plus", "Asthma65Plus"),
    ("AsthmaExacerbations", "AsthmaPrevalence"),
    ("EmergencyDeptAttendance", "AsthmaPrevalence"),
    ("HospitalAdmission", "AsthmaPrevalence"),
    ("Prednisolone", "AsthmaPrevalence"),
    ("AsthmaAttack", "AsthmaPrevalence"),
    ("AsthmaActiveSmoker", "AsthmaPrevalence"),
    ("AsthmaNonSmoker", "AsthmaPrevalence"),
    ("AsthmaExSmoker", "AsthmaPrevalence"),
    ("AsthmaManagementPlanGiven", "AsthmaPrevalence"),
    ("NoAsthmaManagementPlan", "AsthmaPrevalence"),
    ("AsthmaReviewInLast12Months", "AsthmaPrevalence"),
)

# Normal quantile of the published 95% limits.
Z95 = 1.96

# Scopes of the published comparisons: the practice itself, and the network without it.
PRACTICE_SCOPE = "Practice"
REST_SCOPE = "Rest"


@dataclass(frozen=True)
class StudyParams:
    """Run parameters of the weekly indicator jobs."""

    study_start: dt.date = dt.date(2019, 1, 1)
    # Clinical events are loaded from one year before the study start.
    event_floor: dt.date = dt.date(2018, 1, 1)
    # Prescriptions are loaded from the study start.
    prescription_floor: dt.date = dt.date(2019, 1, 1)
    first_year_week: int = 201901
    lookback_days: int = 84
    anchor_days: int = 28
    link_days: int = 7
    review_months: int = 12
    # Weeks of inhaler indicators behind a patient-week's reliever-preventer ratio.
    ratio_weeks: int = 1
    min_age: int = 0
    max_age: int = 120
    # Weeks computed per plan by the backfill; bounds the patient-week rows in flight.
    weeks_per_chunk: int = 0


DEFAULT_PARAMS = StudyParams()
