"""Phrases whose words occur together more often than their parts suggest, from a weighted de Bruijn graph.

The longest phrases are the graph's edges. An edge links the node of its first words to the node of its last
ones, and weighs as much as it occurs. Only edges are counted in the texts: every word starts one, and where a
piece of text ends too early, the edge ends in empty words. What flows out of a node, edges into the end of a
piece included, is therefore how often the node's phrase occurs, and so on down to single words.

Where all that flows into a node comes over one edge and leaves over one edge, the text runs on without a
branch. Such unary paths are compacted into one long phrase, which tells what a collocation is a part of.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import ascii_lower, whole_text
from cohortlens.session import cut_lineage

PIECE_END = r"[.,;:!?\x0A-\x0D]"
PIECE_WORD = r"[^\x20\x09]+"
# Scores are this many times the ratio of observed to expected occurrences, squared by parts.
SCORE_UNIT = 1_000_000
# Rows that a task counts in memory at a time.
COMBINED_ROWS = 2_000_000


def _length(phrase: Column) -> Column:
    """Number of words; words hold no spaces."""
    return F.regexp_count(phrase, F.lit(" ")) + 1


def _part(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count equal rows of a task before they are shuffled, and sort them: neighbours then share most of their text,
    which shuffle files compress to about two thirds."""
    def counted(part: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(part)
        names = table.column_names
        totals = table.group_by(names).aggregate([([], "count_all")])
        yield from totals.sort_by([(name, "ascending") for name in names]).combine_chunks().to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= COMBINED_ROWS:
            yield from counted(held)
            held, rows = [], 0
    if held:
        yield from counted(held)


def graph_edges(documents: DataFrame, words: int, text_column: str, group_column: str) -> DataFrame:
    """How often each run of ``words`` words occurs in a piece: (group, node, last, part), one edge for every word.

    ``node`` has the first words and ``last`` the last one. Runs cut short by the end of their piece end in empty
    words. Edges are dealt by their node, so that its flow is known without another shuffle. They come with a
    count for each part of the texts, still to be added up.
    """
    pieces = documents.select(
        F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"),
        F.explode(F.split(ascii_lower(whole_text(F.col(text_column))), PIECE_END)).alias("piece"))
    split = pieces.select("group", F.regexp_extract_all("piece", F.lit(PIECE_WORD), 0).alias("words")).where(
        F.size("words") > 0)
    starts = split.select("group", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    run = [F.coalesce(F.get("words", F.col("at") + i), F.lit("")) for i in range(words)]
    found = starts.select("group", F.concat_ws(" ", *run[:-1]).alias("node"), run[-1].alias("last"))
    counted = found.mapInArrow(_combine, "group string, node string, last string, part long")
    return counted.repartition("group", "node")


def phrase_counts(edges: DataFrame, words: int, min_count: int) -> DataFrame:
    """All phrases of up to ``words`` words that occur ``min_count`` times or more: (group, phrase, f).

    Each node has the sum of what flows out of it. The empty phrase has the group's number of words.
    """
    longest = edges.groupBy("group", "node", "last").agg(F.sum("part").alias("f"))
    # Flows ask for the last word as well, though it is never null: so both read the same shuffled rows.
    flow = F.sum(F.when(F.col("last").isNotNull(), F.col("part")))
    levels = [longest.select("group", F.concat_ws(" ", "node", "last").alias("phrase"), "f"),
              edges.groupBy("group", F.col("node").alias("phrase")).agg(flow.alias("f"))]
    for _ in range(words - 2):
        levels.append(levels[-1].groupBy("group", F.regexp_replace("phrase", " [^ ]*$", "").alias("phrase")).agg(
            F.sum("f").alias("f")))
    total = levels[-1].groupBy("group").agg(F.sum("f").alias("f")).select("group", F.lit("").alias("phrase"), "f")
    # Runs that end in empty words are no phrases of their length; they count for the shorter ones. The condition
    # stands in one expression with the count: if Spark moved it before the shuffle, each level would need its own.
    whole = F.when(~F.endswith("phrase", F.lit(" ")), F.col("f"))
    return reduce(DataFrame.unionByName, [level.where(whole >= min_count) for level in levels]).unionByName(total)


def unary_paths(links: DataFrame) -> DataFrame:
    """Nodes on unary paths with the path's whole phrase: (group, node, path).

    ``links`` are edges (group, phrase) that take all of one node's flow to a node that gets no other. No text
    is endless, so links form no circle. Each node's pointer to an earlier node doubles its reach in every
    round; the words then meet once for each path, which is no longer than a piece of text.
    """
    first = F.regexp_replace("phrase", " [^ ]*$", "")
    last = F.regexp_replace("phrase", "^[^ ]* ", "")
    steps = links.select("group", last.alias("node"), first.alias("back"), F.lit(1).cast("long").alias("steps"))
    heads = links.select("group", first.alias("node")).join(
        steps.select("group", "node"), ["group", "node"], "left_anti").select(
        "group", "node", F.col("node").alias("back"), F.lit(0).cast("long").alias("steps"))
    pointers = cut_lineage(steps.unionByName(heads), "paths")
    while True:
        ahead = pointers.select("group", F.col("node").alias("back"), F.col("back").alias("further"),
                                F.col("steps").alias("more"))
        pointers = cut_lineage(pointers.join(ahead, ["group", "back"]).select(
            "group", "node", F.col("further").alias("back"), (F.col("steps") + F.col("more")).alias("steps"),
            (F.col("more") > 0).alias("moved")), "paths")
        if pointers.where("moved").isEmpty():
            break
        pointers = pointers.drop("moved")
    # The head gives all its words, each later node its last one.
    word = F.when(F.col("steps") == 0, F.col("node")).otherwise(F.regexp_extract("node", "[^ ]*$", 0))
    whole = pointers.groupBy("group", "back").agg(
        F.array_sort(F.collect_list(F.struct("steps", word.alias("word")))).alias("words"))
    return pointers.join(whole, ["group", "back"]).select(
        "group", "node", F.array_join(F.col("words.word"), " ").alias("path"))


def collocations(
    documents: DataFrame,
    words: int = 3,
    min_count: int = 10,
    absorb_percent: int = 50,
    top: int = 2000,
    text_column: str = "text",
    group_column: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``words`` words of each group, by how firmly their parts hang together.

    Returns (group, rank, phrase, a, l, r, n, score, path). ``a`` is how often the phrase occurs, at least
    ``min_count`` times. Of all its cuts into two parts, which occur ``l`` and ``r`` times, the one with the
    lowest score floor(1000000 * a * a / (l * r)) counts; ``n`` is the group's number of words. A phrase goes if
    a longer one that holds it has at least ``absorb_percent`` of its occurrences. ``path`` is the unbranched
    text that the phrase is a part of, or the phrase itself.

    Texts count as a whole, however long, with A to Z lower-cased; a null text is empty, a null group is
    ``und``. Repeated rows count each time. Ties go to the more frequent phrase, then by bytes. Other columns are
    ignored; without texts there are no rows.
    """
    # All parts of a frequent phrase are as frequent, so rarer ones are never asked for.
    frequent = cut_lineage(phrase_counts(graph_edges(documents, words, text_column, group_column), words, min_count),
                           "phrases")
    totals = frequent.where("phrase = ''").select("group", F.col("f").alias("n"))

    candidates = frequent.where(F.contains("phrase", F.lit(" ")))
    size = _length(F.col("phrase"))
    cuts = candidates.select("group", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", _part(F.col("phrase"), F.lit(1), F.col("k")).alias("left"),
                       _part(F.col("phrase"), F.col("k") + 1, size).alias("right"))
    scored = (cuts.join(frequent.select("group", F.col("phrase").alias("left"), F.col("f").alias("l")), ["group", "left"])
              .join(frequent.select("group", F.col("phrase").alias("right"), F.col("f").alias("r")), ["group", "right"]))
    # Sixteen digits a count keep the products exact: decimals have 38.
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    parts = scored.withColumns({"over": a * a * F.lit(SCORE_UNIT).cast("decimal(7,0)"),
                                "under": l * r}).withColumn("score", F.expr("over div under"))
    alone = F.bool_or((F.col("k") == words - 1) & (F.col("l") == F.col("a"))) & F.bool_or(
        (F.col("k") == 1) & (F.col("r") == F.col("a")))
    best = cut_lineage(parts.groupBy("group", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), (alone & (F.max("k") == words - 1)).alias("unary"),
    ).select("group", "phrase", "a", "cut.l", "cut.r", "cut.score", "unary"), "scored")

    inside = candidates.where(size > 2).select(
        "group", F.col("f").alias("longer"), F.explode(F.flatten(F.transform(
            F.sequence(F.lit(2), size - 1), lambda m: F.transform(
                F.sequence(F.lit(1), size - m + 1), lambda i: _part(F.col("phrase"), i, m))))).alias("phrase"))
    absorbed = inside.groupBy("group", "phrase").agg(F.max("longer").alias("longer"))
    kept = best.join(absorbed, ["group", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorb_percent))
    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", rank).where(F.col("rank") <= top)

    # A phrase of the longest kind lies on a path if it is a link; a shorter one if it is a node there.
    node = F.when(F.col("unary"), F.regexp_replace("phrase", " [^ ]*$", "")).when(
        _length(F.col("phrase")) == words - 1, F.col("phrase"))
    paths = unary_paths(best.where("unary").select("group", "phrase"))
    return (ranked.withColumn("node", node).join(paths, ["group", "node"], "left").join(totals, "group")
            .select("group", "rank", "phrase", "a", "l", "r", "n", "score", F.coalesce("path", "phrase").alias("path")))
