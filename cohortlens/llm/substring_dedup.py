"""Remove passages of words that occur more than once, found over difference-cover anchors.

Positions whose remainder by a period lies in a difference cover serve as anchors: for any two places
there is a shift, smaller than the period, that takes both onto the cover. So two long matches always
share a short anchor that starts on a cover position in both. Only the anchors' hashes are compared
across the corpus. Where one repeats, the match is extended: the windows around it are compared in
full length. Everything else is left out of the second comparison.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.blocks import (
    BLOCK_BYTES, KEY_SCHEMA, MULTIPLIER, SECOND_MULTIPLIER, Block, all_places, count_blocks, covered, inner_starts,
    mixed, pack_keys, repeated, rolling_hashes, shared_elsewhere, text_blocks)

PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every remainder by 21 is a difference of two of these
SLICE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, both modulo 2^64."""
    def run(base: int) -> np.ndarray:
        return np.cumprod(np.r_[np.uint64(1), np.full(length, base, dtype=np.uint64)])

    return run(MULTIPLIER), run(pow(MULTIPLIER, -1, 1 << 64))


class BlockWords:
    """A hash for each word of a block, and the number of its documents' first words."""

    def __init__(self, block: Block) -> None:
        data = block.bytes
        word = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
        first = word.copy()
        first[1:] &= ~word[:-1]
        inner = block.starts[block.starts < len(data)]
        first[inner] = word[inner]
        starts = np.flatnonzero(first)
        after = np.append(~word, True)
        after[inner] = True
        breaks = np.flatnonzero(after)
        ends = breaks[np.searchsorted(breaks, starts, side="right")]
        self.bounds = np.searchsorted(starts, block.starts)
        self.hashes = np.empty(len(starts), dtype=np.uint64)
        low = 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE_BYTES, side="right")))
            base, end = starts[low], ends[high - 1]
            size = SLICE_BYTES
            while size < end - base:
                size *= 2
            powers, inverse = _powers(size)
            sums = np.r_[np.uint64(0), np.cumsum((data[base:end] + np.uint64(1)) * powers[:end - base])]
            at = starts[low:high] - base
            self.hashes[low:high] = mixed((sums[ends[low:high] - base] - sums[at]) * inverse[at])
            low = high

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places from which a window of this many words fits into its document, and their hashes."""
        places = np.flatnonzero(inner_starts(self.bounds, length))
        return places, rolling_hashes(self.hashes, length)[places]

    def checks(self, places: np.ndarray, length: int) -> np.ndarray:
        """A second hash of the windows at these places."""
        return rolling_hashes(self.hashes, length, SECOND_MULTIPLIER)[places]


def _anchors(words: BlockWords, length: int) -> tuple[np.ndarray, np.ndarray]:
    places, hashes = words.windows(length)
    on_cover = np.isin(places % PERIOD, COVER)
    return places[on_cover], hashes[on_cover]


def drop_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each document without the words of any ``window`` consecutive words that occur twice.

    A window counts as repeated if the same words start anywhere else, in the same or another document;
    all its occurrences are removed, and windows are judged on the input. Returns (``id_column``,
    n_words, n_removed, kept_text), the kept words joined by single spaces. Words are split at spaces
    and ASCII control blanks and compared as they are, by two 64-bit hashes. A null text has no words. A
    repeated row repeats all its windows. ``window`` must be at least 21. Other columns are ignored;
    an empty table gives no rows. A task holds about ``block_bytes`` of text, or one document where that is longer,
    and about 20 times as much for its search; the result does not depend on it.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"window must be at least {PERIOD} words")
    parts = count_blocks(documents, text_column, block_bytes)
    texts = text_blocks(documents, id_column, text_column, parts)

    def send_anchors(rows: pa.Table) -> pa.Table:
        block = Block(rows)
        places, hashes = _anchors(BlockWords(block), anchor)
        return pack_keys(block.number, hashes, places, parts)

    def send_windows(rows: pa.Table, shared: pa.Table) -> pa.Table:
        block = Block(rows)
        words = BlockWords(block)
        places, hashes = _anchors(words, anchor)
        found = places[repeated(hashes, np.searchsorted(places, all_places(shared)))]
        first = np.maximum(found - PERIOD + 1, 0)
        around = covered(first, found + 1 - first, len(words.hashes))
        places, hashes = words.windows(window)
        hashes, places = hashes[around[places]], places[around[places]]
        return pack_keys(block.number, hashes, places, parts, words.checks(places, window))

    def cut(rows: pa.Table, shared: pa.Table) -> pa.Table:
        block = Block(rows)
        words = BlockWords(block)
        places, hashes = words.windows(window)
        elsewhere = np.searchsorted(places, all_places(shared))
        found = places[repeated(hashes, elsewhere, words.checks(places, window))]
        kept = ~covered(found, window, len(words.hashes))
        data, texts, removed = block.bytes.tobytes(), [], []
        for start, end, first, last in zip(block.starts, block.starts[1:], words.bounds, words.bounds[1:]):
            stays = kept[first:last]
            texts.append(b" ".join(compress(data[start:end].split(), stays)).decode())
            removed.append(len(stays) - int(stays.sum()))
        return pa.table({id_column: block.ids, "n_words": pa.array(np.diff(words.bounds)),
                         "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts, pa.string())})

    blocks = texts.groupBy("block")
    anchors = shared_elsewhere(blocks.applyInArrow(send_anchors, KEY_SCHEMA))
    windows = shared_elsewhere(blocks.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, KEY_SCHEMA))
    kind = texts.schema["id"].dataType.simpleString()
    return blocks.cogroup(windows.groupBy("block")).applyInArrow(
        cut, f"`{id_column}` {kind}, n_words long, n_removed long, kept_text string")
