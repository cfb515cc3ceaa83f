"""Declared schemas of the input tables and a reader that binds them by name.

Inputs are read with an explicit schema so a drifting extract fails loudly at the scan instead of
silently changing types downstream, and so Catalyst can prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "clinical_events": (
        "source string, practice_id string, patient_id bigint, event_date date, age int, "
        "concept_id bigint, extract_date date"
    ),
    "prescriptions": (
        "source string, practice_id string, patient_id bigint, issue_date date, age int, "
        "local_code string, product_code string, issue_type string, clinical_system string, "
        "extract_date date"
    ),
    "registrations": (
        "practice_id string, patient_id bigint, birth_date date, sex string, start_date date, "
        "end_date date, opted_out boolean"
    ),
    "risk_episodes": (
        "practice_id string, patient_id bigint, risk_group string, start_date date, end_date date"
    ),
    "smoking_events": "practice_id string, patient_id bigint, status_date date, status string",
    "vaccinations": "practice_id string, patient_id bigint, vaccination_date date",
    "practice_usage": (
        "source string, practice_id string, iso_year int, iso_week int, is_part_week boolean"
    ),
    "practices": "practice_id string, practice_key string, clinical_system string",
    "extract_runs": (
        "run_name string, run_kind string, iso_year_week int, finished_at timestamp_ntz"
    ),
    "code_rules": (
        "condition_id int, condition_name string, element string, concept_id bigint, "
        "local_code string"
    ),
    "concept_relations": "child_id bigint, parent_id bigint, relation string",
    "concept_terms": "concept_id bigint, term string, term_kind string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Tables whose rows say when an extract delivered them.
DELIVERED = ("clinical_events", "prescriptions")


class Tables:
    """Lazily opened input tables of one data folder.

    With ``delivered_by``, coded records that extracts delivered after that day are left out, as they were
    not known then. The other tables carry no delivery date and are whole.
    """

    def __init__(self, spark: SparkSession, folder: str, delivered_by: dt.date | None = None):
        self.spark = spark
        self.folder = folder
        self.delivered_by = delivered_by
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            table = read_table(self.spark, self.folder, name)
            if self.delivered_by is not None and name in DELIVERED:
                table = table.where(F.col("extract_date") <= F.lit(self.delivered_by))
            self._cache[name] = table
        return self._cache[name]
