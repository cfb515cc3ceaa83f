"""Exact top-k inner-product search by columnar branch and bound.

Vectors are packed into blocks in vertical layout, one row per dimension. A block of queries walks
down a block of candidates, a few dimensions at a time, and adds up scores. The mass of the
dimensions still to come bounds what a candidate can gain: those that cannot reach a query's k-th
best score any more are dropped, and the survivors are compacted. Nothing is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import shuffle_width

QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 8192
DIMENSIONS_PER_STEP = 16
# Below this bound, sums of integer products are exact in double precision.
EXACT = float(1 << 53)


def integer_vectors(embeddings: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, vector of floor(scale * x) as doubles), without vectors that have null or non-finite parts."""
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    return (embeddings.where(F.col(vector_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector")))


def search_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray,
                 ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query index, candidate id, score) of one block for every query.

    ``queries`` has one row per query, ``candidates`` one row per dimension, sorted by id.
    """
    dimensions = len(candidates)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    # Mass of the dimensions from each step on: a product gains at most the product of both masses.
    steps = range(0, dimensions, DIMENSIONS_PER_STEP)
    mass = {s: np.sqrt((candidates[s:] ** 2).sum(axis=0)) * (1 + 1e-9) for s in steps}
    seeds = np.argsort(-mass[0], kind="stable")[: 4 * k] if dimensions else np.arange(min(len(ids), k))
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        first = np.sort((query @ candidates[:, seeds])[ids[seeds] != own])
        least = first[-k] if len(first) >= k else -np.inf
        alive, score = np.flatnonzero(ids != own), None
        score = np.zeros(len(alive))
        for s in steps:
            end = s + DIMENSIONS_PER_STEP
            block = candidates[s:end] if len(alive) == len(ids) else candidates[s:end, alive]
            score = score + query[s:end] @ block
            if end < dimensions:
                rest = np.sqrt((query[end:] ** 2).sum()) * (1 + 1e-9)
                reach = score + rest * mass[end][alive]
                if len(alive) > k:
                    sure = score - rest * mass[end][alive]
                    least = max(least, np.partition(sure, len(sure) - k)[len(sure) - k])
                keep = reach >= least
                alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(best), q), ids[alive[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _blocks(vectors: DataFrame, size: int, blocks: int) -> DataFrame:
    """Vectors packed by a hash of their ids into about ``blocks`` rows of (ids, dimensions, values)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                ids = part.column(0).to_numpy()
                lengths = part.column(1).value_lengths().to_numpy()
                wide = int(lengths.max())
                values = np.zeros((len(ids), wide))
                values[np.arange(wide) < lengths[:, None]] = part.column(1).flatten().to_numpy()
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[order].astype("<i8").tobytes()], pa.binary()),
                     pa.array([np.ascontiguousarray(values[order].T).astype("<f8").tobytes()], pa.binary())],
                    names=["ids", "columns"])

    return vectors.repartition(blocks, "id").mapInArrow(pack, "ids binary, columns binary")


def top_k(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's k highest inner products with all other vectors: (query_id, rank, vec_id, score).

    ``is_query`` marks the rows that are queries, by a condition on the embeddings' columns. Components
    x count as floor(scale * x). Ties go to the smaller id. Vectors that are null, or hold null or
    non-finite components, take no part; a shorter vector counts as filled up with zeros. A row that
    repeats id and vector counts once; a query never finds a row of its own id. With fewer than k
    candidates, all are returned. Other columns are ignored. Raises an error where a score could
    leave the range in which sums are exact (2^53).
    """
    width = shuffle_width(embeddings)
    candidates = integer_vectors(embeddings, id_column, vector_column, scale).distinct()
    queries = integer_vectors(embeddings.where(is_query), id_column, vector_column, scale).distinct()
    packed = _blocks(candidates, CANDIDATES_PER_BLOCK, width)
    # The stated query set meets all rows block by block. There are few blocks, whatever the number of
    # rows in them, and Spark broadcasts the query blocks only while they are small.
    asked = _blocks(queries, QUERIES_PER_BLOCK, -(-width // 16)).toDF("query_ids", "query_columns")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_columns, ids, columns in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                asked_for = np.frombuffer(query_columns, "<f8").reshape(-1, len(query_ids))
                columns = np.frombuffer(columns, "<f8").reshape(-1, len(ids))
                shared = min(len(asked_for), len(columns))
                asked_for, columns = asked_for[:shared], columns[:shared]
                if shared and shared * np.abs(asked_for).max() * np.abs(columns).max() >= EXACT:
                    raise OverflowError("vector components are too large for exact scores")
                q, vec, score = search_block(np.ascontiguousarray(asked_for.T), query_ids, columns, ids, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(vec), pa.array(score.astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    best = asked.crossJoin(packed).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
