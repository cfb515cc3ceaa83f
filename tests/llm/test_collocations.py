import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.collocations import collocations, unary_paths

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(documents, words, min_count, absorb, top):
    """Every phrase of every piece counted by itself."""
    counts, totals = {}, Counter()
    for group, text in documents:
        found = counts.setdefault("und" if group is None else group, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            run = re.findall(r"[^\x20\x09]+", piece)
            totals["und" if group is None else group] += len(run)
            found.update(tuple(run[i:i + m]) for m in range(1, words + 1) for i in range(len(run) - m + 1))
    for group, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in frequent.items():
            if any(100 * b >= absorb * a for q, b in frequent.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, cut = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield group, rank, phrase.decode(), -a, left, right, totals[group], -score


@pytest.mark.parametrize("words,top", [(3, 2000), (4, 7)])
def test_matches_plain_counts(some_documents, words, top):
    documents = some_documents.select("text", "lang").where("doc_id < 120")
    texts = [(r.lang, r.text) for r in documents.collect()]
    got = collocations(documents, words=words, min_count=6, absorb_percent=60, top=top).collect()
    assert sorted(tuple(r)[:8] for r in got) == sorted(plain_collocations(texts, words, 6, 60, top)) != []


def test_odd_texts(odd_documents):
    texts = [(r.lang, r.text) for r in odd_documents.collect()]
    got = collocations(odd_documents, min_count=1, top=50)
    assert sorted(tuple(r)[:8] for r in got.collect()) == sorted(plain_collocations(texts, 3, 1, 50, 50))
    assert collocations(odd_documents.where("false")).isEmpty()


def test_path_of_a_repeated_passage(spark):
    # "b c" also occurs elsewhere, so the text branches there.
    documents = spark.createDataFrame([("x b c d e f g",)] * 3 + [("b c",)], "text string").withColumn("lang", F.lit("en"))
    paths = {r.phrase: r.path for r in collocations(documents, min_count=3, absorb_percent=101).collect()}
    assert paths["d e f"] == paths["f g"] == paths["c d"] == "c d e f g" and paths["x b c"] == "x b c"
    assert paths["b c"] == "b c"


def test_long_paths(spark):
    words = [f"w{i}" for i in range(40)]
    links = spark.createDataFrame([("en", " ".join(words[i:i + 3])) for i in range(38)], "group string, phrase string")
    got = unary_paths(links).collect()
    assert len(got) == 39 and {r.path for r in got} == {" ".join(words)}
