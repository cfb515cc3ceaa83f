"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def _to_least(edges: DataFrame) -> DataFrame:
    """Each node with the least of its neighbours and itself, from rows (node, other)."""
    return edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours. Paths shrink to stars in a logarithmic number of rounds, and no
    step ever gathers a node's neighbours in one place. Edges with a null end are ignored.
    """
    a, b = F.col(left), F.col(right)
    links = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                        .distinct(), "components")
    mark = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return links.select("node", F.col("other").alias("component")).union(
                links.select("other", "other").distinct())
        mark = state
        both = links.union(links.select("other", "node"))
        larger = (both.where("other > node").join(_to_least(both), "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _to_least(larger)
        smaller = larger.join(least, "node").where("other <> least").select("other", "least")
        links = cut_lineage(smaller.union(least).distinct().toDF("node", "other"), "components")
