"""Language identification by compression.

A text is shortest when compressed with a dictionary of its own language. Each known language gets
a zstandard raw-content dictionary of sample text; a document is encoded piece by piece with every
dictionary, letter case aside, and the language with the smallest total wins. When the runner-up is nearly as small,
the decision is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Texts are encoded in pieces of this many bytes, so that the dictionary helps along the whole text.
PIECE_BYTES = 4096
RANKED_FOR_EACH_DRAWN = 4


@dataclass(frozen=True)
class LanguageSamples:
    """Lower-case sample text of each known language; its size is bounded when it is drawn."""

    texts: dict[str, bytes]


def sample_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    documents_per_language: int = 48,
    characters_per_document: int = 1500,
) -> LanguageSamples:
    """Draw the dictionaries' text from labelled documents.

    At most ``documents_per_language`` documents of each language give one passage of at most
    ``characters_per_document`` characters each, so the sample stays small for a corpus of any size. A
    hash of the text decides which documents are drawn and where in the text the passage starts, so all
    parts of all texts can be drawn, and every run draws the same. Rows without a text or language are
    ignored.
    """
    text = F.col(text_column)
    # The hash as a place from 0 to 1.
    order = F.shiftrightunsigned(F.xxhash64(text), 1) / float(1 << 63)
    rows = labelled.where(F.col(language_column).isNotNull() & (text != "")).select(
        F.col(language_column).alias("language"), text.alias("text"), order.alias("order"))
    # Only texts with a small hash are ranked: a few times as many as are drawn, however large the language.
    sizes = rows.groupBy("language").agg(F.approx_count_distinct("order").alias("texts"))
    few = rows.join(F.broadcast(sizes), "language").where(
        F.col("order") * F.col("texts") < RANKED_FOR_EACH_DRAWN * documents_per_language)
    starts = F.length("text") - characters_per_document + 1
    start = 1 + F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(starts, F.lit(1)))
    pieces = few.select("language", "order", F.substring(
        F.col("text"), start.cast("int"), F.lit(characters_per_document)).alias("piece")).distinct()
    rank = F.row_number().over(Window.partitionBy("language").orderBy("order", "piece"))
    drawn = (pieces.withColumn("rank", rank).where(F.col("rank") <= documents_per_language)
             .orderBy("language", "rank").collect())
    texts: dict[str, list[str]] = {}
    for row in drawn:
        texts.setdefault(row.language, []).append(row.piece)
    return LanguageSamples({k: "\n".join(v).lower().encode() for k, v in texts.items()})


class CompressionClassifier:
    """Compares the compressed sizes of a text under each language's dictionary."""

    def __init__(self, samples: LanguageSamples, level: int = 6) -> None:
        self.languages = sorted(samples.texts)
        self.encoders = []
        for language in self.languages:
            dictionary = zstandard.ZstdCompressionDict(
                samples.texts[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=level)
            self.encoders.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=False, write_content_size=False,
                write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and the share by which its encoding is smaller than the runner-up's."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = text.lower().encode()
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(e.compress(p)) for p in pieces) for e in self.encoders]
        if len(sizes) == 1:
            return self.languages[0], 1.0
        best, second = sorted(sizes)[:2]
        return self.languages[sizes.index(best)], (second - best) / second


def identify_languages(
    documents: DataFrame,
    samples: LanguageSamples,
    text_column: str = "text",
    smallest_margin: float = 0.001,
) -> DataFrame:
    """The documents with three more columns: lang_pred, score and rejected.

    ``lang_pred`` is a language of the samples, or ``und`` for a null text, a text without any
    letter, or samples without a language; ``score`` (0 to 1) is the margin by which the winning
    encoding is smaller than the runner-up's. ``rejected`` marks ``und`` and margins below
    ``smallest_margin``. Only the text decides; ties go to the first language by name. Columns of
    the documents named like a new one are replaced; repeated rows stay repeated. Long texts are read whole;
    an empty table gives no rows.
    """
    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = CompressionClassifier(samples)
        for texts in batches:
            yield pd.DataFrame([model.classify(t) for t in texts], columns=["lang_pred", "score"])

    found = documents.withColumn("lang_pred", classify(F.col(text_column)))
    return found.withColumns({
        "score": F.col("lang_pred.score"),
        "rejected": (F.col("lang_pred.lang_pred") == UNDETERMINED)
        | (F.col("lang_pred.score") < smallest_margin),
        "lang_pred": F.col("lang_pred.lang_pred"),
    })
