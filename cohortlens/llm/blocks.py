"""Blocks of documents, and the search for values that several blocks share.

Operators that look for passages repeated anywhere in a corpus work on blocks: a block's documents are
laid end to end in a fixed order, so a place in it is one number, which means the same in every pass
over the documents. Blocks follow from the documents alone. A lost executor's blocks are made anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.columns import whole_text

MULTIPLIER = 0x9E3779B97F4A7C15
SECOND_MULTIPLIER = 0xC2B2AE3D27D4EB4F  # for a second hash where 64 bits are too few
# A task needs about 20 bytes of memory for each byte of its block; larger executors can take larger blocks.
BLOCK_BYTES = 16 << 20
# Text for each row that blocks exchange, as long as they are smaller than they may be.
BYTES_PER_ROW = 256 << 10


def count_blocks(documents: DataFrame, text_column: str, block_bytes: int) -> int:
    """How many blocks the texts make, which depends on their bytes alone.

    Every block sends a row to every part, and there are as many parts as blocks. Blocks therefore grow with
    the root of the corpus, so that rows grow in proportion to it, until a block has ``block_bytes``.
    """
    size = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return max(1, ceil(size / block_bytes), isqrt(size // BYTES_PER_ROW))


def text_blocks(documents: DataFrame, id_column: str, text_column: str, blocks: int) -> DataFrame:
    """(block, id, text) with documents dealt to this many blocks; null texts are empty."""
    rows = documents.select(F.col(id_column).alias("id"), whole_text(F.col(text_column)).alias("text"))
    return rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int").alias("block"), "id", "text")


class Block:
    """A block's documents in order of id and text: their bytes end to end, and where each starts."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows.column("block")[0].as_py()
        self.ids = rows.column("id")
        texts = pc.cast(rows.column("text"), pa.large_binary()).combine_chunks()
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.bytes = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
        self.starts = bounds - bounds[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """The values' bits stirred, so that any part of them is evenly spread."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def rolling_hashes(values: np.ndarray, length: int, multiplier: int = MULTIPLIER) -> np.ndarray:
    """A 64-bit hash of the ``length`` consecutive values from each place on."""
    count = len(values) - length + 1
    if count <= 0:
        return np.array([], dtype=np.uint64)
    power, width, span = multiplier | 1, 1, values.astype(np.uint64) + np.uint64(1)
    result, done = np.zeros(count, dtype=np.uint64), 0
    while True:
        if length & width:
            result = result * np.uint64(power) + span[done:done + count]
            done += width
        width *= 2
        if width > length:
            return mixed(result)
        span = span[:-width // 2] * np.uint64(power) + span[width // 2:]
        power = power * power % (1 << 64)


def equal_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct key, and for each place the number of its key."""
    order = np.argsort(keys)
    new = np.ones(len(order), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    group = np.empty_like(order)
    group[order] = np.cumsum(new) - 1
    return np.minimum.reduceat(order, np.flatnonzero(new)) if len(order) else order, group


def first_equal(keys: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """For each place, the first place with the same key and check."""
    first, group = equal_groups(keys)
    found = first[group]
    if (checks != checks[found]).any():  # different values with one key
        _, by_check = equal_groups(checks)
        first, group = equal_groups(group * (len(group) + 1) + by_check)
        found = first[group]
    return found


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    steps = np.zeros(size + 1, dtype=np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + lengths, -1)
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def inner_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each place of documents with these bounds, whether a window of this length fits from there."""
    firsts, ends = bounds[:-1], bounds[1:]
    return covered(firsts, np.maximum(ends - firsts - length + 1, 0), int(bounds[-1]))


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked places."""
    edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as bytes; close neighbours take little room."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys that go to each part, in order."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    for number, places in enumerate(np.split(order, ends[:-1])):
        if len(places):
            yield number, places


def table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows as an Arrow table with the columns of a schema of ints, longs and binaries."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(c, k) for c, (_, k) in zip(columns, fields)], schema=pa.schema(fields))


KEY_SCHEMA = "part int, block int, keys binary, checks binary, places binary"
PLACE_SCHEMA = "block int, places binary"


def pack_keys(block: int, keys: np.ndarray, places: np.ndarray, parts: int,
              checks: np.ndarray | None = None) -> pa.Table:
    """A block's keys, each once with its first place, dealt out for ``shared_elsewhere``.

    However often a block has a key, it sends it once: a very frequent key costs its part no more than
    the number of blocks. With checks, keys are equal only if their checks are too.
    """
    once = np.unique(first_equal(keys, keys if checks is None else checks))
    keys, places = keys[once], places[once]
    checks = None if checks is None else checks[once]
    return table(KEY_SCHEMA, [(part, block, keys[i].tobytes(), None if checks is None else checks[i].tobytes(),
                               squeeze(places[i])) for part, i in dealt(keys, parts)])


def shared_elsewhere(packed: DataFrame) -> DataFrame:
    """For each block, rows of places whose keys another block has too (``PLACE_SCHEMA``)."""
    return packed.groupBy("part").applyInArrow(shared_places, PLACE_SCHEMA)


def shared_places(rows: pa.Table) -> pa.Table:
    """The places of one part's keys that several blocks have."""
    sent = rows.column("keys").to_pylist()
    keys = np.frombuffer(b"".join(sent), np.uint64)
    checks = np.frombuffer(b"".join(c or b"" for c in rows.column("checks").to_pylist()), np.uint64)
    shared = repeated(keys, np.zeros(0, np.int64), checks if len(checks) else None)
    ends, found = np.cumsum([len(k) // 8 for k in sent]), []
    for block, start, end, places in zip(rows.column("block").to_pylist(), np.r_[0, ends], ends, rows.column("places")):
        if shared[start:end].any():
            found.append((block, squeeze(unsqueeze(places.as_py())[shared[start:end]])))
    return table(PLACE_SCHEMA, found)


def repeated(keys: np.ndarray, elsewhere: np.ndarray, checks: np.ndarray | None = None) -> np.ndarray:
    """Which keys occur twice here, or equal one of those at the places shared with other blocks."""
    first = first_equal(keys, keys if checks is None else checks)
    found = np.bincount(first, minlength=len(keys)) > 1
    found[first[elsewhere]] = True
    return found[first]


def all_places(rows: pa.Table) -> np.ndarray:
    """The places of all rows of one block."""
    packed = [unsqueeze(p.as_py()) for p in rows.column("places")]
    return np.concatenate(packed) if packed else np.array([], dtype=np.int64)
