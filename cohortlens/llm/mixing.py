"""Mix sources to target weights by fitting each source's word budget.

Every source gets a budget in words. Whole passes over a source use up most of a budget larger than
the source; the rest is a subset-sum problem over the counts of documents of each exact length. The
documents that fill it are then picked by a seeded order within their length, so a rerun makes the
same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import count_words
from cohortlens.session import cut_lineage

# Documents of one source and length are ranked in hash ranges of about this many.
DOCUMENTS_PER_RANGE = 10_000
# The exact fit takes back as many words from the proportional pick as this many of the longest documents have,
# to have room to combine lengths.
FIT_DOCUMENTS = 16


def share_budget(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Each source's target: ``share`` of all words by weight, at most ``most`` times its own words.

    What a source cannot use is shared again by weight among those below their limit.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [i for i, n in enumerate(sizes) if n > 0]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def fill_exactly(lengths: np.ndarray, counts: np.ndarray, room: int) -> np.ndarray:
    """How many documents of each length fill the room best without exceeding it: a bounded knapsack.

    For each sum of words that can be reached, only the last length used and how often are kept.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    usable = [i for i in np.argsort(-lengths, kind="stable") if counts[i] > 0 and lengths[i] <= room]
    last, uses = np.full(room + 1, -1, dtype=np.int32), np.zeros(room + 1, dtype=np.int32)
    reached = np.zeros(room + 1, dtype=bool)
    reached[0] = True
    # No sum can come closer than the greatest multiple of the lengths' common divisor.
    best = room - room % int(np.gcd.reduce(lengths[usable])) if usable else 0
    for i in usable:
        if reached[best]:
            break
        step = int(lengths[i])
        # In a column, sums differ by the length: each is reached from the nearest one above that was reached.
        grid = np.zeros(-(-(room + 1) // step) * step, dtype=bool)
        grid[:room + 1] = reached
        grid = grid.reshape(-1, step)
        rows = np.arange(len(grid), dtype=np.int32)[:, None]
        steps = rows - np.maximum.accumulate(np.where(grid, rows, np.int32(-(1 << 30))), axis=0)
        steps = steps.ravel()[:room + 1]
        new = ~reached & (steps > 0) & (steps <= counts[i])
        last[new], uses[new] = i, steps[new]
        reached |= new
    words = int(np.flatnonzero(reached)[-1])
    while words:
        i, n = last[words], uses[words]
        taken[i] += n
        words -= int(n) * int(lengths[i])
    return taken


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to the budget.

    Each length first gives its proportional share, rounded down. The remaining budget, and a few
    documents taken back to make room, are fitted exactly with a bounded knapsack.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        more = min(int(counts[i] - taken[i]), left // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    room = FIT_DOCUMENTS * int(lengths.max())
    for i in np.argsort(lengths, kind="stable"):
        back = min(int(taken[i]), -(min(0, left - room) // int(lengths[i])))
        taken[i] -= back
        left += back * int(lengths[i])
    taken += fill_exactly(lengths, counts - taken, left)
    gap = budget - int((lengths * taken).sum())
    over = np.where(counts > taken, np.abs(lengths - gap), gap)
    if gap and over.min() < gap:  # one document too many comes closer than one too few
        taken[over.argmin()] += 1
    return taken


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    share: float,
    most: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document enters a mix of ``share`` times all words, split by source weights.

    Sources in order of code points, a null source last, take the weights in turn, repeating them.
    No source gives more than ``most`` times its words. Returns per document (``id_column``, size,
    source_size, target, times): its words, its source's words and target, and its copies in the mix.
    A null or empty text has size 0 and is never taken. Repeated rows are ranked one by one. Other
    columns are ignored, whatever their names; an empty table gives no rows. The driver holds one
    small row for each source.
    """
    sized = cut_lineage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        count_words(F.col(text_column)).alias("size")), "mix-sizes")
    spark = sized.sparkSession
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("words")).collect(),
                     key=lambda r: (r.source is None, r.source or ""))
    turn = [float(weights[i % len(weights)]) for i in range(len(sources))]
    targets = share_budget([r.words for r in sources], turn, share, most)
    plan = spark.createDataFrame(
        [(r.source, i, r.words, t) for i, (r, t) in enumerate(zip(sources, targets))],
        "source string, source_no int, source_size long, target double")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size", ignore_index=True)
        words, budget = int(lengths.source_size[0]), round(lengths.target[0])
        passes, rest = divmod(budget, words)
        picked = fit_lengths(lengths["size"].to_numpy(), lengths.documents.to_numpy(), rest)
        return lengths[["source_no", "size", "documents"]].assign(passes=passes, picked=picked)

    numbered = sized.join(plan, sized.source.eqNullSafe(plan.source)).drop("source")
    quotas = (numbered.where("size > 0").groupBy("source_no", "size", "source_size", "target")
              .agg(F.count(F.lit(1)).alias("documents"))
              .groupBy("source_no").applyInPandas(
                  fit, "source_no int, size long, documents long, passes long, picked long"))
    # Rank the documents of a length by hash: ranges are counted first, so that no task sorts a whole
    # length, and a document's rank is its place in its range after all earlier ranges.
    spread = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30))
    ranges = F.ceil(F.col("documents") / DOCUMENTS_PER_RANGE)
    placed = numbered.join(quotas, ["source_no", "size"], "left").withColumn("order", spread).withColumn(
        "range", F.coalesce(F.floor(F.col("order") * ranges / (1 << 30)), F.pmod("order", F.lit(1024))))
    key = ["source_no", "size"]
    earlier = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.where("size > 0").groupBy(*key, "range").agg(F.count(F.lit(1)).alias("n"))
              .select(*key, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    rank = F.row_number().over(Window.partitionBy(*key, "range").orderBy("order", "id"))
    times = F.col("passes") + (F.col("before") + F.col("rank") <= F.col("picked")).cast("long")
    return (placed.withColumn("rank", rank).join(before, [*key, "range"], "left")
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    F.coalesce(times, F.lit(0)).alias("times")))
