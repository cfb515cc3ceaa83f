import re

import numpy as np
import pytest

from cohortlens.llm import mixing
from cohortlens.llm.mixing import fill_exactly, fit_lengths, mix_sources, share_budget


def test_words_come_near_each_target(odd_documents, some_documents):
    for documents in (odd_documents, some_documents):
        rows = mix_sources(documents, (5, 2, 1), 1.5).collect()
        assert len(rows) == documents.count()
        words = {}
        for r in documents.collect():
            words.setdefault(r.source, []).append((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))))
        sources = sorted(words, key=lambda s: (s is None, s or ""))
        sizes = [sum(n for _, n in words[s]) for s in sources]
        targets = share_budget(sizes, [(5, 2, 1)[i % 3] for i in range(len(sources))], 1.5, 2)
        assert sum(targets) == pytest.approx(1.5 * sum(sizes))
        assert sorted(((r.doc_id, r.size) for r in rows), key=str) == sorted(sum(words.values(), []), key=str)
        for size, target in set(zip(sizes, targets)):
            taken = sum(r.times * r["size"] for r in rows if (r.source_size, r.target) == (size, target))
            longest = max(n for w in words.values() for _, n in w)
            assert abs(taken - target) <= longest / 2 + 1
        assert max(r.times for r in rows) <= 2


def test_reruns_agree_and_ranges_do_not_change_the_pick(some_documents, monkeypatch):
    def picks():
        return sorted((r.doc_id, r.times) for r in mix_sources(some_documents, (5, 2, 1), 1.5, seed=3).collect())

    first = picks()
    assert picks() == first
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_RANGE", 2)
    assert picks() == first


def test_no_rows(odd_documents):
    assert mix_sources(odd_documents.limit(0), (1,), 1.5).count() == 0


def test_budget_that_a_source_cannot_use_goes_to_the_others():
    assert share_budget([100, 10, 0], [1, 1, 1], 1.5, 2) == [145, 20, 0]
    assert share_budget([100, 10], [1, 1], 0.5, 2) == [35, 20]


def test_lengths_fit_the_budget_exactly_where_they_can():
    random = np.random.default_rng(0)
    lengths = np.unique(random.integers(1, 3000, 300))
    counts = random.integers(1, 50, len(lengths))
    for share in (0, 0.01, 0.5, 0.99, 1):
        budget = int((lengths * counts).sum() * share)
        taken = fit_lengths(lengths, counts, budget)
        assert (0 <= taken).all() and (taken <= counts).all() and (taken * lengths).sum() == budget


def test_long_documents_are_combined_too():
    lengths, counts = np.array([5000, 7000]), np.array([10, 10])
    assert fit_lengths(lengths, counts, 21_000).tolist() == [0, 3]
    assert (fit_lengths(lengths * 1000, counts, 21_000_000) * lengths).sum() == 21_000


def test_rooms_are_filled_as_well_as_by_trying_everything():
    random = np.random.default_rng(1)
    for _ in range(200):
        lengths = np.unique(random.integers(1, 40, 4)) * random.integers(1, 3)
        counts, room = random.integers(0, 4, len(lengths)), int(random.integers(0, 200))
        sums = {0}
        for n, count in zip(lengths, counts):
            sums = {s + k * int(n) for s in sums for k in range(count + 1)}
        taken = fill_exactly(lengths, counts, room)
        assert (0 <= taken).all() and (taken <= counts).all()
        assert (taken * lengths).sum() == max(s for s in sums if s <= room)
