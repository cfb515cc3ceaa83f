from pyspark.sql import functions as F

from cohortlens.llm.language import CompressionClassifier, LanguageSamples, identify_languages, sample_languages


def test_held_out_documents_get_their_language(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = sample_languages(documents.where(~held_out))
    found = identify_languages(documents.where(held_out), samples).collect()
    right = sum(r.lang == r.lang_pred for r in found)
    assert len(found) > 150 and right / len(found) > 0.95
    assert sum(r.rejected for r in found) / len(found) < 0.02


def test_odd_texts(odd_documents):
    samples = sample_languages(odd_documents, documents_per_language=2, characters_per_document=10)
    assert set(samples.texts) == {"en", "de", "fr"}
    assert all(len(t) <= 2 * 10 * 4 + 1 for t in samples.texts.values())
    clashing = odd_documents.withColumn("score", F.lit("old"))
    found = identify_languages(clashing, samples)
    assert found.columns == [*odd_documents.columns, "score", "lang_pred", "rejected"]
    rows = found.collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not has_letter) and 0 <= r.score <= 1
        assert r.rejected or has_letter


def test_nothing_to_learn_from(odd_documents):
    samples = sample_languages(odd_documents.limit(0))
    assert {r.lang_pred for r in identify_languages(odd_documents, samples).collect()} == {"und"}


def test_a_tie_has_no_margin():
    same = CompressionClassifier(LanguageSamples({"b": b"one two three", "a": b"one two three"}))
    assert same.classify("one two three four") == ("a", 0.0)
