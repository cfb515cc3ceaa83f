import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.exact_dedup import drop_copies, mark_copies


def expected(documents, pick):
    groups = defaultdict(set)
    for r in documents.collect():
        groups[r.text or ""].add(r.doc_id)
    for text, ids in groups.items():
        keep = pick((i for i in ids if i is not None), default=None)
        for i in ids:
            yield i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_equal_texts(odd_documents, some_documents, keep, pick):
    for documents in (odd_documents, some_documents):
        assert ordered(mark_copies(documents, keep=keep).collect()) == ordered(expected(documents, pick))


def test_texts_that_share_a_hash_stay_apart(odd_documents):
    found = mark_copies(odd_documents, keep="largest", hash_function=lambda text: F.length(text) * 0)
    assert ordered(found.collect()) == ordered(expected(odd_documents, max))


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_one_row_of_each_text_stays_with_all_columns(odd_documents, keep, pick):
    left = drop_copies(odd_documents, keep=keep)
    assert left.columns == odd_documents.columns
    wanted = {(keep_id, text) for _, keep_id, _, _, text in expected(odd_documents, pick)}
    got = [(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in left.collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_no_rows(odd_documents):
    assert mark_copies(odd_documents.limit(0)).count() == 0
    assert drop_copies(odd_documents.limit(0)).count() == 0


def test_runs_without_python(some_documents):
    plan = mark_copies(some_documents)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
