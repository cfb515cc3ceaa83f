"""Stored tables: insert-if-absent appends, week-partitioned appends and versioned replacement.

Parquet has no transactions, so every writer is arranged to be safe to rerun after a failure:

* ``append_new_rows`` materialises the rows whose key is not stored yet and appends only those, so
  a rerun after a crash between the append and the ledger entry adds nothing. It compares with the
  partitions that the new rows fall in, so a weekly load does not read the years before;
* ``append_weeks`` overwrites only the week partitions it writes (dynamic partition overwrite), so
  a stored week is never touched by a run that does not compute it;
* ``replace_table`` writes a complete new version next to the old ones and readers take the newest
  version that finished (has its ``_SUCCESS`` marker): a failed publication leaves the previous
  table in place, and nothing is ever deleted.

Both kinds mix: a table that grows by appends starts as a plain folder. Once it is replaced, because rows
were corrected or removed, every function here reads and appends to the new version.
``superseded_folders`` lists what its owner may then delete.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.session import cut_lineage


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    path = location(spark, path)
    if not _has_data(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet dataset at ``path``; an empty table when nothing was written there yet."""
    rows = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def _has_data(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    # A stopped first write leaves only hidden names such as _temporary, which hold no rows.
    return any(s.getPath().getName()[0] not in "_." for s in fs.listStatus(p))


def grouped(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows dealt such that a table partition gets few files, each of a size that adaptive execution picks."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def append_new_rows(target: str, batch: DataFrame, key: Sequence[str],
                    partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``batch`` whose ``key`` is not stored at ``target`` yet.

    Rows of one key must always fall in the same partition. When rows are stored, the batch is read
    several times, so it should be materialised. The rows to add are written to the checkpoint folder
    first: they are exactly the rows decided on, even though the same table is read for the anti-join.
    A first load has nothing to compare against and is written directly.
    """
    spark = batch.sparkSession
    stored = read_if_exists(spark, target, batch.schema)
    if stored is not None:
        for column in partition_by:
            stored = stored.where(F.col(column).isin([r[0] for r in batch.select(column).distinct().collect()]))
        batch = cut_lineage(batch.join(stored.select(*key), list(key), "left_anti"), "new-rows")
    writer = grouped(batch, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location(spark, target))


def append_weeks(target: str, rows: DataFrame, partition_col: str = "year_week") -> None:
    """Write ``rows`` partitioned by week, replacing only the week partitions present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(location(rows.sparkSession, target)))


def new_version_path(table: str) -> str:
    return f"{table}/version={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def replace_table(table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
    """Publish ``rows`` as the new current version of ``table``; earlier versions stay readable.

    ``rows`` may be read from the version they replace.
    """
    path = new_version_path(table)
    writer = grouped(rows, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, table: str) -> str | None:
    """Newest finished version of a replaced table, or None."""
    fs, p = _fs_path(spark, table)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()), reverse=True
    )
    for name in names:
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS")):
            return f"{table}/{name}"
    return None


def compact_table(spark: SparkSession, table: str, partition_by: Sequence[str] = ()) -> str | None:
    """Write the rows of ``table`` again in few files: many small appends slow every later read."""
    path = location(spark, table)
    return replace_table(table, spark.read.parquet(path), partition_by) if _has_data(spark, path) else None


def location(spark: SparkSession, table: str) -> str:
    """Where the rows of ``table`` are: its newest finished version, or the folder itself before any."""
    return current_version(spark, table) or table


def superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of ``table`` that no reader takes any more, such as versions with rows removed since.

    Versions newer than the current one are left out: a run may still be writing them.
    """
    current = current_version(spark, table)
    if current is None:
        return []
    fs, p = _fs_path(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    newest = current.rsplit("/", 1)[1]
    return [f"{table}/{n}" for n in sorted(names)
            if n[0] not in "_." and (n < newest if n.startswith("version=") else True)]


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    path = current_version(spark, table)
    return None if path is None else spark.read.parquet(path)


def constraint_violations(df: DataFrame, key: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Keys that occur more than once, and rows missing a required value.

    Columns: violation (``duplicate_key`` or ``null_required``), key_value (key columns joined by
    ``|``), row_count.
    """
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1").select(
        F.lit("duplicate_key").alias("violation"), key_text.alias("key_value"),
        F.col("row_count").cast("long"),
    )
    if not required:
        return dup
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    nulls = df.where(missing).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("null_required").alias("violation"), key_text.alias("key_value"),
        F.col("row_count").cast("long"),
    )
    return dup.unionByName(nulls)
