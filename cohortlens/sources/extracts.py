"""Extract scans: the rows of one extract table from every source, tagged with the source's kind,
load week and load priority (bulk extracts in name order, then the differential extract)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_extracts(table: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of ``table`` from every catalogued source, with ``source_type``, ``load_week`` and
    ``source_order``. The catalog has one row per extract run, so it is broadcast."""
    return table.join(F.broadcast(catalog), "source")
