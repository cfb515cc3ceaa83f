"""Remove byte strings that an earlier document has too, found over content-chosen anchors.

Each window of the threshold length has an anchor: of its grams half as long, the one with the smallest
hash. Equal windows have equal anchors, and neighbouring windows mostly share theirs, so they are handled
together as one stretch. Anchors are compared across the corpus first. Where all stretches around an
anchor have the same text, the smallest id decides for all their windows at once. Only where the texts
differ, as at the edges of a shared passage, single windows are compared.

A block sends each anchor and each window once, with the smallest id it has there, and marks its own later
occurrences itself. However many documents share a passage, it costs one entry for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.blocks import (
    BLOCK_BYTES, MULTIPLIER, SECOND_MULTIPLIER, Block, count_blocks, covered, dealt, equal_groups, first_equal,
    inner_starts, mixed, rolling_hashes, runs, squeeze, table, text_blocks, unsqueeze)

SHORTEST = 25
SLICE = 1 << 15
PLACE_BITS = np.uint64(24)
# Checks travel as their upper six bytes and are never zero there.
LEAST_CHECK = np.uint64(1 << 16)

# ``settled`` passes on what a block learned from the comparison of anchors.
SENT_SCHEMA = "part int, block int, ids binary, places binary, keys binary, checks binary, settled binary"
ANSWER_SCHEMA = "block int, earlier binary, open binary, settled binary"


def smallest_grams(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the place of its gram with the smallest hash, and that hash."""
    gram = length // 2
    hashes = rolling_hashes(data, gram)
    # The place in the low bits makes the first of equal grams win.
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & low).astype(np.int64)
    return place, hashes[place]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the spans, one span after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) - np.repeat(before - starts, lengths)


class Stretches:
    """A block's windows in stretches with one anchor, and the stretches grouped by equal anchors.

    Documents lie in order of their ids, so the first of several equal things has the smallest id.
    """

    def __init__(self, block: Block, length: int) -> None:
        self.block, self.length = block, length
        self.ids = np.asarray(block.ids.fill_null(np.iinfo(np.int64).max).to_numpy(), dtype=np.int64)
        fits = inner_starts(block.starts, length)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        for low in range(0, len(fits), SLICE):
            data, inside = block.bytes[low:low + SLICE + length - 1], fits[low:low + SLICE]
            if not inside.any():
                continue
            place, anchors = smallest_grams(data, length)
            inside = inside[:len(place)]
            first = inside.copy()
            first[1:] &= ~inside[:-1] | (place[1:] != place[:-1])
            starts = np.flatnonzero(first)
            # A stretch ends before the next one, or where windows no longer fit.
            windows = np.add.reduceat(inside.astype(np.int64), starts)
            # The first and the last window overlap, so together they are the stretch's whole text.
            hashes = rolling_hashes(data, length)
            text = mixed(hashes[starts] * np.uint64(MULTIPLIER) + hashes[starts + windows - 1])
            text = mixed(text + windows.astype(np.uint64)) | LEAST_CHECK
            found.append((starts + low, windows, anchors[starts], text))
        self.starts, self.windows, self.anchors, self.texts = (np.concatenate(x) for x in zip(*found))
        self.first, self.group = equal_groups(self.anchors)
        self.differ = np.zeros(len(self.first), dtype=bool)
        self.differ[self.group[self.texts != self.texts[self.first][self.group]]] = True

    def ids_at(self, places: np.ndarray) -> np.ndarray:
        """The id of the document at each place."""
        return self.ids[np.searchsorted(self.block.starts, places, side="right") - 1]

    def groups_at(self, places: np.ndarray) -> np.ndarray:
        """For each group of stretches, whether one of the places lies in it."""
        marked = np.zeros(len(self.first), dtype=bool)
        marked[self.group[np.searchsorted(self.starts, places, side="right") - 1]] = True
        return marked

    def windows_of(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of all windows in the marked groups, in order, and two hashes of each."""
        chosen = groups[self.group]
        places = gather(self.starts[chosen], self.windows[chosen])
        keys, checks = np.empty(len(places), np.uint64), np.empty(len(places), np.uint64)
        edges = np.searchsorted(places, np.arange(0, len(self.block.bytes) + SLICE, SLICE))
        for number, (a, b) in enumerate(zip(edges, edges[1:])):
            if a < b:
                low = number * SLICE
                data = self.block.bytes[low:low + SLICE + self.length - 1]
                keys[a:b] = rolling_hashes(data, self.length)[places[a:b] - low]
                checks[a:b] = rolling_hashes(data, self.length, SECOND_MULTIPLIER)[places[a:b] - low] | LEAST_CHECK
        return places, keys, checks

    def send(self, places: np.ndarray, keys: np.ndarray, checks: np.ndarray, parts: int) -> list[tuple]:
        """Rows of ``SENT_SCHEMA``, dealt out by key; four bytes tell the keys of one part apart."""
        ids, keys = self.ids_at(places), mixed(keys)
        short, upper = (keys >> np.uint64(32)).astype(np.uint32), checks.view(np.uint8).reshape(-1, 8)[:, 2:]
        return [(part, self.block.number, squeeze(ids[i]), squeeze(places[i]), short[i].tobytes(),
                 upper[i].tobytes(), None) for part, i in dealt(keys, parts)]

    def send_anchors(self, parts: int) -> pa.Table:
        """Each anchor once, with a hash of the text around it, or zero where that differs."""
        texts = np.where(self.differ, np.uint64(0), self.texts[self.first])
        order = np.argsort(self.first)
        first = self.first[order]
        return table(SENT_SCHEMA, self.send(self.starts[first], self.anchors[first], texts[order], parts))

    def send_windows(self, answers: pa.Table, parts: int) -> pa.Table:
        """Each window once, of the anchors that have other text around them in other blocks."""
        places, keys, checks = self.windows_of(self.groups_at(numbers(answers, "open")))
        once = np.unique(first_equal(keys, checks))
        rows = self.send(places[once], keys[once], checks[once], parts)
        settled = squeeze(numbers(answers, "earlier"))
        return table(SENT_SCHEMA, [*rows, (self.block.number % parts, self.block.number, *[None] * 4, settled)])

    def removed(self, answers: pa.Table) -> np.ndarray:
        """Which bytes lie in a window that a document with a smaller id has."""
        elsewhere = numbers(answers, "earlier")
        ids = self.ids_at(self.starts)
        later = self.groups_at(numbers(answers, "settled"))[self.group]
        single = self.groups_at(elsewhere) | self.differ
        later |= ~single[self.group] & (ids > ids[self.first][self.group])
        places, keys, checks = self.windows_of(single)
        first = first_equal(keys, checks)
        gone = np.zeros(len(places), dtype=bool)
        gone[first[np.searchsorted(places, elsewhere)]] = True
        gone = gone[first] | (self.ids_at(places) > self.ids_at(places[first]))
        starts = np.concatenate([self.starts[later], places[gone]])
        lengths = np.concatenate([self.windows[later], np.ones(int(gone.sum()), np.int64)]) + self.length - 1
        return covered(starts, lengths, len(self.block.bytes))


def numbers(rows: pa.Table, column: str) -> np.ndarray:
    """The squeezed numbers of all rows that have some."""
    return np.concatenate([np.zeros(0, np.int64), *(unsqueeze(x.as_py()) for x in rows.column(column) if x.is_valid)])


def compare(rows: pa.Table) -> pa.Table:
    """For each block, the places whose key and check another block has with a smaller id (``earlier``).

    ``open`` has the other places whose key comes with several checks, or with the check zero, which
    stands for several.
    """
    found = [(b.as_py(), None, None, s.as_py()) for b, s in zip(rows.column("block"), rows.column("settled"))
             if s.is_valid]
    rows = rows.filter(rows.column("keys").is_valid())
    if not len(rows):
        return table(ANSWER_SCHEMA, found)
    ids, places = numbers(rows, "ids"), numbers(rows, "places")
    keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint32)
    checks = np.zeros((len(keys), 8), np.uint8)
    checks[:, 2:] = np.frombuffer(b"".join(rows.column("checks").to_pylist()), np.uint8).reshape(-1, 6)
    checks = checks.view(np.uint64).ravel()
    order = np.lexsort((checks, keys))
    new_key = np.r_[True, keys[order][1:] != keys[order][:-1]]
    new = new_key | np.r_[True, checks[order][1:] != checks[order][:-1]]
    starts, key_starts = np.flatnonzero(new), np.flatnonzero(new_key)
    earlier, open_ = np.empty(len(ids), dtype=bool), np.empty(len(ids), dtype=bool)
    earlier[order] = ids[order] > np.minimum.reduceat(ids[order], starts)[np.cumsum(new) - 1]
    sizes = np.diff(np.append(key_starts, len(ids)))
    differ = (np.add.reduceat(new.astype(np.int64), key_starts) > 1) | (checks[order][key_starts] == 0)
    open_[order] = np.repeat(differ & (sizes > 1), sizes)
    earlier &= checks != 0
    open_ &= ~earlier
    ends = np.cumsum([len(k.as_py()) // 4 for k in rows.column("keys")])
    for block, a, b in zip(rows.column("block").to_pylist(), np.r_[0, ends], ends):
        if earlier[a:b].any() or open_[a:b].any():
            found.append((block, squeeze(places[a:b][earlier[a:b]]), squeeze(places[a:b][open_[a:b]]), None))
    return table(ANSWER_SCHEMA, found)


def drop_earlier_strings(
    documents: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each document without the bytes of any ``length``-byte string that an earlier document has.

    Earlier means a smaller id, which must be a whole number; a null id comes last. Strings are judged on
    the input, overlaps count, and matches never cross documents. Returns (``id_column``, n_bytes,
    n_removed, n_spans, kept): ``n_spans`` counts the maximal removed runs, and ``kept`` has the remaining
    bytes, which need not be whole characters. A null text is empty. Rows that repeat an id do not remove
    each other's strings. ``length`` must be at least 25. Other columns are ignored; an empty table gives no
    rows. A task holds about ``block_bytes`` of text, or one document where that is longer, and about 20 times
    as much for its search; the result does not depend on it.
    """
    if length < SHORTEST:
        raise ValueError(f"length must be at least {SHORTEST} bytes")
    parts = count_blocks(documents, text_column, block_bytes)
    texts = text_blocks(documents.withColumn(id_column, F.col(id_column).cast("long")), id_column, text_column, parts)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows)
        removed = Stretches(block, length).removed(answers)
        kept, n_removed, n_spans = [], [], []
        for start, end in zip(block.starts, block.starts[1:]):
            gone = removed[start:end]
            kept.append(block.bytes[start:end][~gone].tobytes())
            n_removed.append(int(gone.sum()))
            n_spans.append(len(runs(gone)[0]) if n_removed[-1] else 0)
        return pa.table({id_column: block.ids, "n_bytes": pa.array(np.diff(block.starts)),
                         "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()),
                         "kept": pa.array(kept, pa.binary())})

    blocks = texts.groupBy("block")
    anchors = blocks.applyInArrow(lambda rows: Stretches(Block(rows), length).send_anchors(parts), SENT_SCHEMA)
    met = anchors.groupBy("part").applyInArrow(compare, ANSWER_SCHEMA)
    windows = blocks.cogroup(met.groupBy("block")).applyInArrow(
        lambda rows, answers: Stretches(Block(rows), length).send_windows(answers, parts), SENT_SCHEMA)
    decided = windows.groupBy("part").applyInArrow(compare, ANSWER_SCHEMA)
    return blocks.cogroup(decided.groupBy("block")).applyInArrow(
        cut, f"`{id_column}` long, n_bytes long, n_removed long, n_spans long, kept binary")
