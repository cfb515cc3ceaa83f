import re

from cohortlens.llm.license_scan import LICENSE_WORD, NAMES, NOTICES, scan_licenses

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_names(text):
    """Every place compared word by word."""
    words = re.findall(LICENSE_WORD, (text or "").translate(LOWER))
    places = [(at, name.label) for name in NAMES for at in range(len(words))
              if words[at:at + len(name.words)] == name.words]
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_names_match_a_plain_search(some_documents, odd_documents):
    for documents in (some_documents, odd_documents):
        got = sorted((str(r.doc_id), *r[1:6]) for r in scan_licenses(documents).collect())
        assert got == sorted((str(r.doc_id), *plain_names(r.text)) for r in documents.collect())
    assert scan_licenses(odd_documents.where("false")).isEmpty()


def test_notices_with_edits(spark):
    mit, apache, gpl, bsd = (t.text for t in NOTICES)
    words = mit.split()
    texts = [
        mit, "Before it. " + " ".join(words[:20] + ["(a", "few", "words", "more)"] + words[20:]), " ".join(words[:30]),
        f"{apache} {gpl}", "the software and the license or the terms of the software " * 40, f"MIT LICENSE mit-license {bsd}",
        "general public general public license", "The MIT. Licence",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in scan_licenses(rows).collect()}
    assert [got[i].labels for i in range(8)] == ["mit", "mit", "", "apache,gpl", "", "bsd,mit", "gpl", ""]
    assert (got[0].score, got[2].score, got[5].score) == (1.0, 0.0, 1.0) and 0.8 < got[1].score < 1
    # The general public notice names its license as well.
    assert (got[3].n_names, got[3].name_labels) == (1, "gpl")
    assert (got[5].n_names, got[5].first_word, got[5].last_word) == (2, 0, 2)
    assert (got[6].n_names, got[6].first_word) == (1, 2)
