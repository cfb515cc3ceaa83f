"""Transitive descendants over a parent-child edge table.

Each round walks several levels down from the pairs found last and keeps the pairs not seen before, so
repeated edges, several paths and cycles all terminate. A round's new pairs are written to the shared
checkpoint folder, and the reached set is simply all those files read together, so lineage never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage, scratch_path

# Levels walked between two writes. Duplicate paths are dropped only at the end of a round, so a higher
# number saves Spark jobs and costs rows where concepts have several parents.
LEVELS_PER_ROUND = 6

PAIRS = "seed_id bigint, concept_id bigint"


def descendants(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs (seed_id, concept_id) with ``concept_id`` reachable from ``seed_id`` in one or more steps.

    ``seeds`` has a ``seed_id`` column; ``edges`` has ``parent_id`` and ``child_id``. A seed on a
    cycle is its own descendant.
    """
    spark = seeds.sparkSession
    edges = edges.select("parent_id", "child_id").where("parent_id IS NOT NULL AND child_id IS NOT NULL")
    # Every child also leads to itself, so that one walk of n steps finds all pairs up to n levels apart.
    onward = cut_lineage(edges.unionByName(edges.select(F.col("child_id").alias("parent_id"), "child_id"))
                         .distinct(), "edges")

    def walk(front: DataFrame, levels: int) -> DataFrame:
        for _ in range(levels):
            front = front.join(onward, front.concept_id == onward.parent_id).select(
                "seed_id", F.col("child_id").alias("concept_id"))
        return front.distinct()

    paths = []

    def write(pairs: DataFrame) -> int:
        counted = Observation()
        paths.append(scratch_path(spark, "closure"))
        pairs.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(paths[-1])
        return counted.get["rows"]

    def read(*some: str) -> DataFrame:
        return spark.read.schema(PAIRS).parquet(*some)

    children = seeds.join(edges, F.col("seed_id") == F.col("parent_id")).select(
        "seed_id", F.col("child_id").alias("concept_id"))
    fresh = write(walk(children, LEVELS_PER_ROUND - 1))
    while fresh:
        found = walk(read(paths[-1]), LEVELS_PER_ROUND)
        fresh = write(found.join(read(*paths), ["seed_id", "concept_id"], "left_anti"))
    return read(*paths)
