"""The indicator load and the weekly indicator counts as Structured Streaming queries.

Extract rows arrive as file streams, in any order and batch size. Each query keeps its state in
Spark's state store under a checkpoint location, so a stopped query restarted on the same
location neither loses nor repeats rows:

* ``stream_indicators``: one streaming aggregation per indicator key keeps the winning row
  (earliest source, then feed, then least age) as ``min(struct(...))``; a row of an earlier source
  that arrives late simply replaces the stored winner.
* ``stream_weekly_counts``: one streaming aggregation per (practice, ISO week, category) and slice of its
  patients keeps who had an indicator on which day. Each micro-batch emits the new totals of the slices it
  touched, so late rows produce an updated row. No patient is in two slices, so a week's totals are the
  sums over its slices, and a large practice's state is spread over several tasks.

Each micro-batch's updated keys are written by ``foreachBatch`` into a changelog partitioned by
batch id; rewriting a replayed batch overwrites its own partition only, so the sink is idempotent.
The current table is the newest changelog row of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.calendar import iso_week, iso_year
from cohortlens.plans import indicators
from cohortlens.plans.study import Study
from cohortlens.sources import store
from cohortlens.sources.tables import SCHEMAS

KEY = indicators.INDICATOR_KEY
COUNT_KEY = ["practice_id", "iso_year", "iso_week", "category"]

# Changelogs, one partition per micro-batch.
INDICATOR_CHANGES = ("practice_id string, patient_id bigint, indicator_date date, category string, age int, "
                     "kind string, source string, source_type string, batch_id bigint")
WEEK_CHANGES = ("practice_id string, iso_year int, iso_week int, category string, slice int, indicator_rows bigint, "
                "patients bigint, batch_id bigint")

# Parts into which each practice's patients are dealt. A stream must keep the number it started with.
PATIENT_SLICES = 16
# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream of one extract table with its declared schema, from the folder files arrive in."""
    return (spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _table_path(folder: str, table: str) -> str:
    """A pattern that matches the table alone, whether it is one file or a folder of part files."""
    return f"{folder}/{table}.parque[t]"


def _changelog_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(target))
    return write


def _read_changes(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """A changelog's rows; none when no micro-batch had any."""
    rows = store.read_if_exists(spark, target, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def _matches(study: Study, events: DataFrame, rx: DataFrame) -> DataFrame:
    usage = study.t.practice_usage
    return indicators.event_matches(events, usage, study.clinical_codes).unionByName(
        indicators.drug_matches(rx, usage, study.drug_codes)
    )


def _extract_streams(spark: SparkSession, events_path: str, rx_path: str,
                     files_per_batch: int) -> tuple[DataFrame, DataFrame]:
    return (read_stream(spark, events_path, "clinical_events", files_per_batch),
            read_stream(spark, rx_path, "prescriptions", files_per_batch))


def stream_indicators(spark: SparkSession, study: Study, events_path: str, rx_path: str,
                      root: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Run the indicator stream over every file available now, then stop."""
    events, rx = _extract_streams(spark, events_path, rx_path, files_per_batch)
    ranked = indicators.with_source_info(_matches(study, events, rx), study.catalog).withColumn(
        "feed_rank", indicators.feed_rank())
    best = ranked.groupBy(*KEY).agg(
        F.min(F.struct("source_order", "feed_rank", "age", "source", "source_type", "feed")).alias("w")
    )
    out = best.select(
        *KEY, F.col("w.age").alias("age"),
        F.when(F.col("w.feed") == "event_indicators", "C").otherwise("D").alias("kind"),
        F.col("w.source").alias("source"), F.col("w.source_type").alias("source_type"),
    )
    query = (out.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/_checkpoints/indicators")
             .foreachBatch(_changelog_writer(f"{root}/indicator_changes"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_indicators(spark: SparkSession, study: Study, root: str) -> DataFrame:
    """Newest changelog row of each key, with load weeks from the extract catalog."""
    changes = _read_changes(spark, f"{root}/indicator_changes", INDICATOR_CHANGES)
    latest = changes.groupBy(*KEY).agg(
        F.max_by(F.struct("age", "kind", "source", "source_type"), "batch_id").alias("r")
    ).select(*KEY, "r.*")
    catalog = study.catalog.select("source", "load_week")
    return latest.join(F.broadcast(catalog), "source", "left").select(*indicators.INDICATOR_COLUMNS)


def stream_weekly_counts(spark: SparkSession, study: Study, events_path: str, rx_path: str,
                         root: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Run the weekly count stream over every file available now, then stop."""
    events, rx = _extract_streams(spark, events_path, rx_path, files_per_batch)
    rows = _matches(study, events, rx).select(
        "practice_id", "patient_id", "category", "indicator_date",
        iso_year(F.col("indicator_date")).alias("iso_year"),
        iso_week(F.col("indicator_date")).alias("iso_week"),
    )
    slice_ = F.pmod(F.xxhash64("patient_id"), F.lit(PATIENT_SLICES)).cast("int").alias("slice")
    seen = rows.groupBy(*COUNT_KEY, slice_).agg(
        F.collect_set(F.struct("patient_id", "indicator_date")).alias("seen"))
    totals = seen.select(
        *COUNT_KEY, "slice", F.size("seen").cast("long").alias("indicator_rows"),
        F.size(F.array_distinct("seen.patient_id")).cast("long").alias("patients"))
    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/_checkpoints/weekly_counts")
             .foreachBatch(_changelog_writer(f"{root}/weekly_counts"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_weekly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each practice, week and category: the sums of its slices' newest rows."""
    newest = _read_changes(spark, f"{root}/weekly_counts", WEEK_CHANGES).groupBy(*COUNT_KEY, "slice").agg(
        F.max_by(F.struct("indicator_rows", "patients"), "batch_id").alias("r"))
    return newest.groupBy(*COUNT_KEY).agg(
        F.sum("r.indicator_rows").alias("indicator_rows"), F.sum("r.patients").alias("patients"))


def stream_indicator_ingest(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Stream both extracts of ``folder`` into the indicator changelog under ``root``; return the table."""
    study = Study(spark, folder)
    stream_indicators(spark, study, _table_path(folder, "clinical_events"), _table_path(folder, "prescriptions"), root)
    return current_indicators(spark, study, root)


def weekly_indicator_counts_stream(spark: SparkSession, folder: str, root: str) -> DataFrame:
    study = Study(spark, folder)
    stream_weekly_counts(spark, study, _table_path(folder, "clinical_events"), _table_path(folder, "prescriptions"), root)
    return current_weekly_counts(spark, root)
