"""Exact duplicates: equal texts meet under a 128-bit content hash and are compared byte by byte.

The grouping key is (hash, text). Spark combines equal keys before the shuffle, so a text that
fills a third of the corpus leaves every map task as a single row, and rows agree on the key only
when the bytes of their texts do: two texts that merely share a hash stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import whole_text

HashFunction = Callable[[Column], Column]


def content_hash(text: Column) -> Column:
    """128-bit hash of the text's UTF-8 bytes."""
    return F.unhex(F.md5(text))


def _representative(keep: str) -> Callable[[Column], Column]:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    return F.min if keep == "smallest" else F.max


def mark_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    hash_function: HashFunction = content_hash,
) -> DataFrame:
    """One row per document: the id that stays for its text, the group's size and whether it stays.

    Returns (``id_column``, keep_id, group_size, kept, text_sha256). A null text equals an empty one.
    A repeated row (same id and text) is one document: it is returned and counted once. An id that
    comes with two texts gives a row for each. A null id never stands for a group that has another.
    Other columns are ignored, whatever their names; an empty table gives no rows.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text")
    ).withColumn("hash", hash_function(F.col("text")))
    digest = F.unhex(F.sha2(F.col("text"), 256)).alias("digest")
    members = texts.select("id", "hash", digest).distinct()
    # One row for each distinct text: the key holds its bytes, the digest tells colliding texts apart
    # in the narrow rows, which travel without their text.
    groups = (texts.groupBy("hash", "text").agg(_representative(keep)("id").alias("keep_id"))
              .select("hash", digest, "keep_id"))
    sizes = members.groupBy("hash", "digest").agg(F.count(F.lit(1)).alias("group_size"))
    return (members.join(groups.join(sizes, ["hash", "digest"]), ["hash", "digest"])
            .select(F.col("id").alias(id_column), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    hash_function: HashFunction = content_hash,
) -> DataFrame:
    """The documents without exact copies, with all their columns: one row stays of equal texts.

    Of equal texts the row with the smallest (or largest) id stays; rows that also repeat the id
    leave one of them. A null text equals an empty one.
    """
    _representative(keep)
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    rows = documents.select(row.alias("row"))
    text = whole_text(F.col("row")[text_column])
    pick = F.min_by if keep == "smallest" else F.max_by
    last = F.col("row")[id_column].isNull() if keep == "smallest" else F.col("row")[id_column].isNotNull()
    order = F.struct(last.alias("last"), F.col("row")[id_column].alias("id"))
    return (rows.groupBy(hash_function(text).alias("hash"), text.alias("text"))
            .agg(pick("row", order).alias("row"))
            .select("row.*"))
