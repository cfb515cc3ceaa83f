import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cohortlens.llm.components import connected_components
from cohortlens.llm.simhash import GrayIndex, bucket_masks, drop_near_copies, gray_rank, near_copies


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, distance=3):
    """Component of each place by a search over all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_a_search_over_all_pairs(odd_documents, some_documents):
    for documents in (odd_documents, some_documents):
        rows = documents.collect()
        prints = [plain_fingerprint(r.text) for r in rows]
        group = plain_groups(prints)
        least = {}
        for r, g in zip(rows, group):
            if r.doc_id is not None:
                least[g] = min(r.doc_id, least.get(g, r.doc_id))
        wanted = [(r.doc_id, f"{p:016x}", least.get(g)) for r, p, g in zip(rows, prints, group)]
        got = [tuple(r) for r in near_copies(documents).collect()]
        assert sorted(got, key=str) == sorted(wanted, key=str)


def test_one_document_of_each_group_stays(some_documents):
    left = drop_near_copies(some_documents)
    groups = near_copies(some_documents).collect()
    assert left.columns == some_documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.component_id for r in groups})


def test_documents_without_an_id_link_and_go_like_others(spark):
    """Made-up texts: a chain whose middle has no id, near copies without ids, and one id with two texts."""
    def text(seed, changed=0):
        return " ".join(f"w{seed}x{i if i >= changed else -i - 1}" for i in range(1500))

    steps = [text(0, n) for n in range(0, 1500, 2)]
    prints = [plain_fingerprint(t) for t in steps]
    a, b, c = next((i, j, k) for i in range(len(steps)) for j in range(i + 1, min(i + 40, len(steps)))
                   for k in range(j + 1, min(j + 40, len(steps)))
                   if (prints[i] ^ prints[j]).bit_count() <= 3 >= (prints[j] ^ prints[k]).bit_count()
                   and (prints[i] ^ prints[k]).bit_count() > 3)
    rows = [(1, steps[a]), (None, steps[b]), (2, steps[c]), (2, text(5)), (None, text(6)), (None, text(6, 1))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    groups = Counter(r.component_id for r in near_copies(documents).collect())
    assert groups == {1: 3, 2: 1, None: 2}
    left = [tuple(r) for r in drop_near_copies(documents).collect()]
    assert len(left) == 3 and {rows[0], rows[3]} < set(left)


def test_no_rows(odd_documents):
    assert near_copies(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_index_finds_every_link(distance):
    random = np.random.default_rng(distance)
    values = {int(v) for v in random.integers(0, 1 << 63, 20)}
    for v in list(values):
        for _ in range(15):
            for bit in random.integers(0, 64, random.integers(1, 5)):
                v ^= 1 << int(bit)
            values.add(v)
    values = np.array(sorted(values), dtype=np.uint64)
    values = values[np.argsort(gray_rank(values))]
    found = {p for a, b in GrayIndex(np.zeros(len(values)), values).links(distance) for p in zip(a, b)}
    pairs = {(i, j) for j, b in enumerate(values.tolist()) for i, a in enumerate(values.tolist()[:j])
             if (a ^ b).bit_count() <= distance}
    assert found == pairs
    masks = bucket_masks(distance)
    assert all(any(int(values[i]) & m == int(values[j]) & m for m in masks) for i, j in pairs)


def test_components_of_paths_stars_and_cycles(spark):
    path = [(i, i + 1) for i in range(100, 180)]
    star = [(1, i) for i in range(2, 30)]
    cycle = [(201, 202), (202, 203), (203, 201), (204, 204), (203, 202), (None, 1)]
    found = dict(connected_components(spark.createDataFrame(path + star + cycle, "a long, b long"), "a", "b")
                 .collect())
    assert found == ({i: 100 for i in range(100, 181)} | {i: 1 for i in range(1, 30)}
                     | {i: 201 for i in (201, 202, 203)})
