"""License notices in texts, found by diagonal voting.

Every pair of successive words is hashed and joined to the places where license templates have that pair. A
pair at word p of a text and word t of a template votes for the diagonal p - t, where a whole copy would begin.
Names such as "MIT License" need all votes of one diagonal. Longer notices are often edited a little: added or
missing words move the rest to a diagonal nearby, so neighbouring diagonals are merged before they are judged.
Hashes only find the places; the words themselves are compared before a vote counts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import ascii_lower, whole_text

# Letters, digits and everything beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A text that stands for a license: a name, which must appear as it is, or a longer notice."""

    label: str
    text: str
    is_name: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(LICENSE_WORD, self.text.lower())


NAMES = (
    Template("mit", "MIT License", True),
    Template("apache", "Apache License", True),
    Template("gpl", "General Public License", True),
)
# The usual notices, as their licenses ask to have them reproduced.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
             "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
             "and/or sell copies of the Software"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
             "License at http://www.apache.org/licenses/LICENSE-2.0"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation, either version 3 of the License, "
             "or (at your option) any later version."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
)


def template_pairs(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """One row per pair of successive template words, with the pair's hash."""
    rows = [(number, at, first, second) for number, template in enumerate(templates)
            for at, (first, second) in enumerate(zip(template.words, template.words[1:]))]
    return documents.sparkSession.createDataFrame(rows, "template int, template_at int, first string, second string") \
        .withColumn("hash", F.xxhash64("first", "second"))


def votes(documents: DataFrame, templates: Sequence[Template], text_column: str) -> DataFrame:
    """Diagonals with their votes: (row, template, diagonal, pairs), and one row for each text by itself.

    The row for the text has no template; it carries the text's id and number of words. Templates are part of the
    program's settings, not of the data, so they are broadcast.
    """
    texts = documents.withColumns({
        "row": F.monotonically_increasing_id(),
        "words": F.regexp_extract_all(ascii_lower(whole_text(F.col(text_column))), F.lit(LICENSE_WORD), 0)})
    pairs = texts.select("row", "id", "words", F.explode(F.sequence(
        F.lit(-1), F.greatest(F.size("words") - 2, F.lit(-1)))).alias("at"))
    first, second = F.get("words", F.col("at")), F.get("words", F.col("at") + 1)
    known = F.broadcast(template_pairs(documents, templates))
    hits = pairs.select("*", F.when(F.col("at") >= 0, F.xxhash64(first, second)).alias("pair")).join(
        known, (F.col("pair") == F.col("hash")) & (first == F.col("first")) & (second == F.col("second")), "left")
    itself = F.col("at") < 0
    return hits.where(itself | F.col("template").isNotNull()).select(
        "row", F.when(itself, F.col("id")).alias("id"),
        F.when(itself, F.size("words").cast("long")).alias("n_words"), "template",
        (F.col("at") - F.col("template_at")).alias("diagonal"),
    ).groupBy("row", "template", "diagonal").agg(
        F.count(F.lit(1)).alias("pairs"), F.max("id").alias("id"), F.max("n_words").alias("n_words"))


def scan_licenses(
    documents: DataFrame,
    names: Sequence[Template] = NAMES,
    notices: Sequence[Template] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_share: float = 0.8,
    drift: int = 8,
) -> DataFrame:
    """The licenses that each text names or quotes.

    Returns one row per input row: (``id_column``, n_words, n_names, first_word, last_word, name_labels, labels,
    score). ``n_names`` counts the places of license names, ``first_word`` and ``last_word`` are where the first
    and the last one begin (words from 0, null without any). ``labels`` adds the licenses whose notice the text
    holds with at least ``min_share`` of its word pairs, on diagonals that each lie at most ``drift`` from the
    next. ``score`` is 1 for a name, else the highest share of a notice that counted, else 0.

    Texts count as a whole, however long, with A to Z lower-cased; a null text is empty and has no words. Repeated
    rows and rows without an id are each scanned. Other columns are ignored; an empty table gives no rows.
    """
    templates = [*names, *notices]
    labels = F.array(*[F.lit(t.label) for t in templates])
    lengths = F.array(*[F.lit(len(t.words) - 1) for t in templates])
    label, length = F.get(labels, F.col("template")), F.get(lengths, F.col("template"))
    is_name = F.col("template") < len(names)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # A lone pair of common words is no trace of a notice; without this, such pairs would chain up.
    found = votes(rows, templates, "text").where(
        F.col("template").isNull() | (is_name & (F.col("pairs") == length)) | (~is_name & (F.col("pairs") > 1)))

    # A name is a run of its own; diagonals of a notice join the one before unless they lie too far off.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = is_name | (F.col("diagonal") - F.lag("diagonal").over(along) > drift)
    places = found.withColumn("run", F.count_if(F.coalesce(apart, F.lit(True))).over(along)).groupBy(
        "row", "template", "run").agg(
        F.sum("pairs").alias("pairs"), F.min("diagonal").alias("at"), F.max("id").alias("id"),
        F.max("n_words").alias("n_words"))
    share = F.least(F.col("pairs") / length, F.lit(1.0))
    counted = places.withColumns({"label": F.when(is_name | (share >= min_share), label), "share": share})

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return counted.groupBy("row").agg(
        F.max("id").alias("id"), F.max("n_words").alias("n_words"),
        F.count_if(is_name).alias("n_names"), F.min(F.when(is_name, F.col("at"))).cast("long").alias("first_word"),
        F.max(F.when(is_name, F.col("at"))).cast("long").alias("last_word"),
        joined(is_name).alias("name_labels"), joined(F.col("label").isNotNull()).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
    ).select(F.col("id").alias(id_column), "n_words", "n_names", "first_word", "last_word", "name_labels",
             "labels", "score")
