from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.session import cut_lineage


def test_the_mix_keeps_documents_without_an_id(spark):
    """Made-up documents, none of which has an id of its own."""
    rows = [(None if i % 2 else 1, " ".join(f"word{i}" for _ in range(10)), "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.source_mixing(spark, docs, "").collect()
    assert len(mixed) == 60 and {r.text for r in mixed} == {text for _, text, _ in rows}


def test_stages_keep_the_documents_columns(spark, odd_documents, some_documents):
    for docs in (some_documents, odd_documents, some_documents.limit(0)):
        before = docs
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = cut_lineage(stage(spark, before, ""), name)
            assert after.columns == docs.columns
            assert after.join(before, "doc_id", "left_anti").where(F.col("doc_id").isNotNull()).count() == 0
            if name.endswith("dedup"):
                assert after.count() == after.select("text").distinct().count()
            before = after
        packed = corpus_pipeline.STAGES[-1][1](spark, before, "")
        assert packed.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_columns_named_like_those_of_a_decision_stay(spark, some_documents):
    docs = some_documents.withColumns({c: F.lit("old") for c in ("score", "rejected", "lang_pred")})
    after = corpus_pipeline.language_id(spark, docs, "")
    assert after.columns == docs.columns and after.count() > 100
    assert after.select("score", "rejected", "lang_pred").distinct().collect() == [("old", "old", "old")]
