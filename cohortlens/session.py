"""Session-level helpers: the shared checkpoint folder and stored stages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in ``spark.checkpoint.dir``.

    The setting is read from the session; jobs never invent a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/cohortlens-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and read it back.

    One job computes and writes the rows (``DataFrame.checkpoint`` would compute them twice unless
    cached), the new lineage starts at the files, so a lost executor re-reads rather than
    recomputes, and the optimizer sees the files' real size when it chooses join strategies.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
