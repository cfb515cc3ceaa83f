"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the five ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text itself; a null text counts as empty."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z lower-cased and every other letter as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def count_words(text: Column) -> Column:
    """Number of words of a text as a long; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which its owner sizes for the data."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
