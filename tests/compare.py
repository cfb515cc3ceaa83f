"""Compare a Spark job's result with its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("clinical_events", "prescriptions", "registrations", "risk_episodes", "smoking_events",
          "vaccinations", "practice_usage", "practices", "extract_runs", "code_rules",
          "concept_relations", "concept_terms")


def data_dir(scale: str) -> str:
    """Folder of one data set; the parent folder comes from TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(spark_df, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark DataFrame and expected rows (empty when equal)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if a == b:
        return problems
    problems.append(f"rows {len(a)} vs expected {len(b)}")
    sa, sb = set(a), set(b)
    for r in sorted(sa - sb, key=str)[:limit]:
        problems.append(f"extra   {r}")
    for r in sorted(sb - sa, key=str)[:limit]:
        problems.append(f"missing {r}")
    if not (sa - sb) and not (sb - sa):
        problems.append("same distinct rows, different multiplicities")
    return problems
