"""Both operators that remove repeated passages, against plain searches over every window."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.blocks import (
    Block, count_blocks, first_equal, pack_keys, repeated, rolling_hashes, shared_places, squeeze, unsqueeze)
from cohortlens.llm.substring_dedup import COVER, PERIOD, drop_repeated_passages
from cohortlens.llm.suffix_dedup import Stretches, compare, drop_earlier_strings

# Small enough for the tests' documents to make many blocks.
BLOCK_BYTES = 10_000


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def without_earlier(documents, n):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    first = {}
    for doc, data in rows:
        for i in range(len(data) - n + 1):
            rank = float("inf") if doc is None else doc
            first[data[i:i + n]] = min(rank, first.get(data[i:i + n], rank))
    for doc, data in rows:
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i in range(len(data) - n + 1):
            if first[data[i:i + n]] < (float("inf") if doc is None else doc):
                gone[i:i + n] = True
        spans = int((np.diff(gone.astype(int)) == -1).sum())
        yield doc, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)


def without_repeats(documents, n):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in documents.collect()]
    count = Counter(tuple(w[i:i + n]) for _, w in rows for i in range(len(w) - n + 1))
    for doc, words in rows:
        gone = [False] * len(words)
        for i in range(len(words) - n + 1):
            if count[tuple(words[i:i + n])] > 1:
                gone[i:i + n] = [True] * n
        yield doc, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)


@pytest.mark.parametrize("length", [50, 33])
def test_earlier_strings(odd_documents, some_documents, length):
    for documents in (odd_documents, some_documents):
        got = [(*r[:4], bytes(r.kept)) for r in drop_earlier_strings(
            documents, length, block_bytes=BLOCK_BYTES).collect()]
        wanted = list(without_earlier(documents, length))
        assert ordered(got) == ordered(wanted)
        assert any(r[2] for r in wanted)


def frequent_passage(copies):
    """Made-up documents: one passage in changing surroundings, whole copies, cut passages, shared and null ids."""
    passage = " ".join(f"frequent{i}" for i in range(12))
    rows = [(i, f"{i * 7919} before {passage} after {i * 104729}") for i in range(copies)]
    rows += [(copies + i, f"copied {passage} text") for i in range(copies)]
    rows += [(i // 2, f"{i % 7} {passage[i % 60:60 + i % 50]} {i % 5} {passage[i % 40:]}") for i in range(copies)]
    return rows + [(None, f"{passage} {i % 3}") for i in range(copies)]


def test_earlier_strings_of_a_frequent_passage(spark):
    documents = spark.createDataFrame(frequent_passage(150), "doc_id long, text string")
    got = [(*r[:4], bytes(r.kept)) for r in drop_earlier_strings(documents, block_bytes=2000).collect()]
    assert ordered(got) == ordered(without_earlier(documents, 50))


def test_a_frequent_passage_costs_each_block_one_entry():
    """No part of the comparison grows with the number of documents that share a passage."""
    def largest_parts(copies, parts=64):
        blocks = [Stretches(Block(pa.table({"block": [n] * copies, "id": range(n, 2 * copies, 2), "text": [
            f"{i * 7919:012d}{'one passage that very many documents share ' * 3}{i * 104729:012d}"
            for i in range(n, 2 * copies, 2)]})), 50) for n in (0, 1)]
        anchors = pa.concat_tables([b.send_anchors(parts) for b in blocks])
        answers = compare(anchors)
        windows = pa.concat_tables([b.send_windows(answers.filter(pa.compute.equal(answers["block"], n)), parts)
                                    for n, b in enumerate(blocks)])
        for sent in (anchors, windows):
            entries = Counter()
            for part, keys in zip(sent["part"].to_pylist(), sent["keys"].to_pylist()):
                entries[part] += len(keys or b"")
            yield max(entries.values()) / max(1, sum(entries.values()))

    assert max(largest_parts(2000)) < 0.05


def test_blocks_follow_from_the_text_alone(spark, some_documents):
    """More shuffle partitions do not make more rows to exchange, and rows grow no faster than the text."""
    size = sum(len((r.text or "").encode()) for r in some_documents.collect())
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for width in ("3", "300"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            assert count_blocks(some_documents, "text", BLOCK_BYTES) == -(-size // BLOCK_BYTES) > 10
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    blocks = [count_blocks(spark.range(n).select(F.lit("x" * (1 << 20)).alias("text")), "text", 64 << 20)
              for n in (100, 400)]
    assert blocks == [20, 40]


@pytest.mark.parametrize("window", [35, 21])
def test_repeated_passages(odd_documents, some_documents, window):
    for documents in (odd_documents, some_documents):
        wanted = list(without_repeats(documents, window))
        got = drop_repeated_passages(documents, window, block_bytes=BLOCK_BYTES).collect()
        assert ordered(got) == ordered(wanted)
        assert any(r[2] for r in wanted)


def test_no_rows(odd_documents):
    assert drop_earlier_strings(odd_documents.limit(0)).count() == 0
    assert drop_repeated_passages(odd_documents.limit(0)).count() == 0


def test_windows_below_the_shortest_are_refused(odd_documents):
    with pytest.raises(ValueError):
        drop_earlier_strings(odd_documents, 24)
    with pytest.raises(ValueError):
        drop_repeated_passages(odd_documents, 20)


def test_any_two_places_share_a_cover_position():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equal_keys_with_different_checks_stay_apart():
    keys, checks = np.array([7, 7, 2, 7, 7, 2], np.uint64), np.array([1, 3, 1, 3, 1, 1], np.uint64)
    assert first_equal(keys, checks).tolist() == [0, 1, 2, 1, 0, 2]


def test_passages_with_one_hash_in_common_are_not_repeated():
    keys, places, none = np.array([5, 6], np.uint64), np.array([10, 20]), np.zeros(0, np.int64)
    sent = pa.concat_tables([pack_keys(block, keys, places, 1, np.array([1, block], np.uint64)) for block in (2, 3)])
    assert [unsqueeze(p).tolist() for p in shared_places(sent)["places"].to_pylist()] == [[10], [10]]
    assert not repeated(np.array([5, 5], np.uint64), none, np.array([1, 2], np.uint64)).any()


def test_rolling_hashes_follow_the_values():
    values = np.array([3, 1, 4, 1, 5, 3, 1, 4, 1, 5, 9], dtype=np.uint64)
    for length in range(1, 6):
        found = rolling_hashes(values, length)
        assert len(found) == len(values) - length + 1
        assert found[0] == found[5] and len(set(found.tolist())) == len(
            {tuple(values[i:i + length]) for i in range(len(found))})
    assert len(rolling_hashes(values, 12)) == 0


def test_squeezed_numbers_come_back():
    for values in ([], [5], [0, 3, 2, -9, 1 << 62]):
        assert unsqueeze(squeeze(np.array(values, dtype=np.int64))).tolist() == values
