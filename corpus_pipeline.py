"""Prepare a training corpus: from raw documents to packed token sequences.

Stages run in order; each takes (spark, docs, folder), works on all documents that the one before kept,
and returns documents again, except for the last, which returns packed pieces. ``run`` writes each
stage's result as Parquet to the shared checkpoint folder and reads it back for the next. Texts are read
whole, whatever their length; stages pass on columns they do not know, and empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.exact_dedup import drop_copies
from cohortlens.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS, held_out, read_table
from cohortlens.llm.language import identify_languages, sample_languages
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.simhash import drop_near_copies
from cohortlens.session import cut_lineage


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; the others go, those without a text or letter among them."""
    samples = sample_languages(docs.where(~held_out()))
    # Packed into one column, the documents' own columns cannot clash with those of the decision.
    packed = docs.select("text", F.struct(*docs.columns).alias("__document"))
    return identify_languages(packed, samples).where("NOT rejected").select("__document.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: the one with the largest id. A null text counts as empty."""
    return drop_copies(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id; null ids come last."""
    return drop_near_copies(docs, words_per_shingle=3, distance=3)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice.

    Id and text together name a document, so that those without an id or with a shared one count as well.
    """
    named = docs.withColumn("__document", F.struct("doc_id", F.xxhash64("text").alias("text")))
    mix = mix_sources(named, SOURCE_WEIGHTS, MIX_SHARE, id_column="__document").where("times > 0")
    times = mix.groupBy("__document").agg(F.max("times").alias("__times"))
    copies = F.explode(F.sequence(F.lit(1), F.col("__times").cast("int"))).alias("__copy")
    return named.join(times, "__document").select(*docs.columns, copies).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2,048 tokens; repeated rows are packed each."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
