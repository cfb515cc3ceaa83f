"""The corpus operators applied to the tables of a data folder.

Each job takes (spark, folder), reads whole tables with production parameters and returns one row per
document, page, piece or hit, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.collocations import collocations
from cohortlens.llm.exact_dedup import mark_copies
from cohortlens.llm.language import identify_languages, sample_languages
from cohortlens.llm.license_scan import scan_licenses
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.simhash import near_copies
from cohortlens.llm.substring_dedup import drop_repeated_passages
from cohortlens.llm.suffix_dedup import drop_earlier_strings
from cohortlens.llm.url_filter import Rule, judge_urls
from cohortlens.llm.vector_search import top_k
from cohortlens.llm.whitening import fit_whitening, identity_error, whiten

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
URL_RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
             Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> F.Column:
    """Every fifth document, by a checksum of its id, is kept from training."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with equal texts: the one with the largest id."""
    return mark_copies(read_table(spark, folder, "documents"), keep="largest")


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes when 50-byte strings of earlier documents are removed."""
    found = drop_earlier_strings(read_table(spark, folder, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return near_copies(read_table(spark, folder, "documents"), words_per_shingle=3, distance=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the labelled documents that are not held out."""
    documents = read_table(spark, folder, "documents")
    samples = sample_languages(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), samples)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score",
                        "rejected")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is blocked or allowed, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), capacity=2048)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes when all repeated passages of 35 words are removed."""
    found = drop_repeated_passages(read_table(spark, folder, "documents"), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus."""
    mixed = mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest word pairs and triples of each language."""
    found = collocations(read_table(spark, folder, "documents"), words=3, min_count=10, absorb_percent=50, top=2000)
    return found.withColumnRenamed("group", "lang")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names or quotes, and where it names them."""
    return scan_licenses(read_table(spark, folder, "documents")).withColumnsRenamed(
        {"n_names": "n_base", "name_labels": "base_labels"})


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, a row for each, with how well they fit."""
    embeddings = read_table(spark, folder, "embeddings")
    model = fit_whitening(embeddings, components=32, scale=64)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    error = identity_error(embeddings, model)
    return whiten(embeddings, model).select(
        "vec_id", F.lit(model.count).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
             F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth embedding."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)
