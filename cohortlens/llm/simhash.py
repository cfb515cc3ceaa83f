"""SimHash near duplicates, found with a hierarchical index over Gray-ordered fingerprints.

Fingerprints are dealt out so that any two within the distance meet in some bucket. Inside a bucket
they are sorted by Gray rank, which puts fingerprints that share many bits side by side. The index
factors the bits that a run of neighbours shares into a node above it. A search walks down from the
top, adds up the differences found at each level and leaves a whole run as soon as they exceed the
distance. Links within a bucket are reduced to a spanning forest before they leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import whole_text
from cohortlens.llm.components import connected_components
from cohortlens.session import cut_lineage

BITS = 64
SEED = 42
FANOUT = 8
SEARCHES_AT_ONCE = 4096
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every run of words, with A-Z lower-cased; shorter texts are one shingle."""
    words = text.encode().lower().split()
    if len(words) <= words_per_shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else [], dtype=np.uint64)
    joined, hash_of = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in words))
    return np.array([hash_of(joined[a:b - 1], SEED)
                     for a, b in zip([0, *ends], ends[words_per_shingle - 1:])], dtype=np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """A bit is set where more than half of the hashes have it set; no hashes give zero."""
    if not len(hashes):
        return 0
    # Eight bits of a hash are counted at once, each in its own byte, for up to 255 hashes.
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(len(sums), 8, 8).sum(axis=0, dtype=np.int64)  # [bit, byte]
    return int(np.packbits(counts.T[::-1, ::-1] * 2 > len(hashes)).view(">u8")[0])


def text_hash(text_column: str) -> Column:
    """Tells apart documents that share an id or have none."""
    return F.xxhash64(whole_text(F.col(text_column)))


def fingerprints(documents: DataFrame, words_per_shingle: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, text_hash, fingerprint as a signed long) of every document; a null text counts as empty."""
    texts = documents.select(F.col(id_column).alias("id"), text_hash(text_column).alias("text_hash"),
                             whole_text(F.col(text_column)).alias("text"))

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(shingle_hashes(t.as_py(), words_per_shingle))
                              for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             names=["id", "text_hash", "fingerprint"])

    return texts.mapInArrow(
        hash_texts, f"id {texts.schema[0].dataType.simpleString()}, text_hash long, fingerprint long")


def bucket_masks(distance: int) -> list[int]:
    """Bit masks such that two fingerprints within the distance agree under at least one.

    Of ``distance + 2`` blocks of bits, the differing bits leave at least two untouched.
    """
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the order in which neighbours differ by one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of nodes over fingerprints sorted by bucket and Gray rank; each bucket has one root."""

    def __init__(self, buckets: np.ndarray, values: np.ndarray) -> None:
        self.values = values
        every = np.uint64(0xFFFFFFFFFFFFFFFF)
        first = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else np.array([], int)
        # A level: first value of each node, the bits that its values share, and their pattern.
        self.levels = [(np.arange(len(values)), np.full(len(values), every), values)]
        self.children: list[np.ndarray] = []
        bucket_of = np.cumsum(np.isin(np.arange(len(values)), first)) - 1
        while len(self.levels[-1][0]) > len(first):
            starts, owner = self.levels[-1][0], bucket_of[self.levels[-1][0]]
            root = np.searchsorted(owner, owner)
            child = np.flatnonzero((np.arange(len(starts)) - root) % FANOUT == 0)
            leaves = starts[child]
            both, any_ = np.bitwise_and.reduceat(values, leaves), np.bitwise_or.reduceat(values, leaves)
            self.levels.append((leaves, both | ~any_, both))
            self.children.append(np.append(child, len(starts)))
        self.root = bucket_of

    def links(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places, the smaller first, whose fingerprints differ in at most ``distance`` bits."""
        for start in range(0, len(self.values), SEARCHES_AT_ONCE):
            query = np.arange(start, min(start + SEARCHES_AT_ONCE, len(self.values)))
            node, differences = self.root[query], np.zeros(len(query), dtype=np.int64)
            for depth in range(len(self.levels) - 1, 0, -1):
                above, children = self.levels[depth][1], self.children[depth - 1]
                leaves, shared, pattern = self.levels[depth - 1]
                counts = children[node + 1] - children[node]
                place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                query, parent = np.repeat(query, counts), np.repeat(node, counts)
                node = children[parent] + place
                new = shared[node] & ~above[parent]
                differences = np.repeat(differences, counts) + np.bitwise_count(
                    (self.values[query] ^ pattern[node]) & new)
                ends = np.append(leaves[1:], len(self.values))
                keep = (differences <= distance) & (ends[node] > query + 1)
                query, node, differences = query[keep], node[keep], differences[keep]
            yield query[node > query], node[node > query]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining a[i] with b[i]; a component's label is its smallest place."""
    while True:
        least = np.minimum(labels[a], labels[b])
        joined = labels.copy()
        np.minimum.at(joined, labels[a], least)
        np.minimum.at(joined, labels[b], least)
        while (joined[joined] != joined).any():
            joined = joined[joined]
        if (joined == labels).all():
            return labels
        labels = joined


def linked_fingerprints(documents: DataFrame, words_per_shingle: int, distance: int, id_column: str,
                        text_column: str) -> DataFrame:
    """(id, text_hash, fingerprint, first) of every document.

    ``first`` is the group's smallest node: a struct of whether the id is missing, the smallest id with
    a fingerprint, and the fingerprint. So a group is named by an id if any of its documents has one.
    """
    stored = cut_lineage(fingerprints(documents, words_per_shingle, id_column, text_column), "fingerprints")
    nodes = cut_lineage(stored.groupBy("fingerprint").agg(F.min("id").alias("id")).select(
        "fingerprint", F.struct(F.col("id").isNull().alias("missing"), "id", "fingerprint").alias("node")),
        "fingerprint-nodes")
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in bucket_masks(distance)]
    buckets = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                        for i, m in enumerate(masks)])
    dealt = nodes.select("node", "fingerprint", F.inline(buckets)).repartition("table", "key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        node = rows.column(0).combine_chunks()
        value, table, key = (rows.column(i).to_numpy() for i in (1, 2, 3))
        value = value.view(np.uint64)
        order = np.lexsort((gray_rank(value), key, table))
        same = (table[order][1:] == table[order][:-1]) & (key[order][1:] == key[order][:-1])
        met = np.r_[False, same] | np.r_[same, False]
        bucket = np.cumsum(~np.r_[False, same])[met]
        place, value = order[met], value[order][met]
        labels = np.arange(len(value))
        for a, b in GrayIndex(bucket, value).links(distance):
            labels = join_labels(labels, a, b)
        linked = labels != np.arange(len(labels))
        yield pa.RecordBatch.from_arrays(
            [node.take(pa.array(place[linked])), node.take(pa.array(place[labels[linked]]))], names=["a", "b"])

    kind = nodes.schema["node"].dataType.simpleString()
    groups = connected_components(dealt.mapInArrow(link, f"a {kind}, b {kind}"), "a", "b")
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("first"))
    return stored.join(named, "fingerprint").select("id", "text_hash", "fingerprint", "first")


def near_copies(
    documents: DataFrame,
    words_per_shingle: int = 3,
    distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each document's fingerprint and group: (``id_column``, fingerprint, component_id).

    ``fingerprint`` has 16 hexadecimal digits. Fingerprints that differ in at most ``distance`` bits are
    linked, and ``component_id`` is the smallest id that a document reaches over links, its own
    included. Texts without words have the fingerprint zero and link like any other. Repeated rows stay
    repeated; a null id names no group but its document can belong to one. Other columns are ignored.
    """
    return linked_fingerprints(documents, words_per_shingle, distance, id_column, text_column).select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"),
        F.col("first.id").alias("component_id"))


def drop_near_copies(documents: DataFrame, words_per_shingle: int = 3, distance: int = 3,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, of each group only those with its smallest id and one fingerprint.

    Null ids come last; a group without any id keeps the documents of its smallest fingerprint.
    """
    groups = linked_fingerprints(documents, words_per_shingle, distance, id_column, text_column)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("fingerprint") == F.col("first.fingerprint"))
    others = groups.where(~stays).select(F.col("id").alias("__id"), F.col("text_hash").alias("__text_hash"))
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (text_hash(text_column) == F.col("__text_hash"))
    return documents.join(others, same, "left_anti").select(documents.columns)
