"""Pack documents into as few fixed-length token sequences as possible, by linear grouping.

Pieces are dealt evenly to shards of bounded size, each packed in one task. In a shard the large
pieces are grouped by length into groups of equal cardinality and rounded up to the longest of their
group. With so few sizes, whole configurations of a sequence are chosen and repeated as long as the
groups last. Actual documents then take the configurations' places, and small pieces go where they
fit best.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.llm.columns import whole_text
from cohortlens.session import cut_lineage

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
PIECES_PER_SHARD = 20_000
# Groups of equal cardinality that large pieces are rounded up in.
GROUPS = 1000


@lru_cache(maxsize=2)
def _encoding(vocabulary: str):
    """The byte-level vocabulary of a ``tokenizers`` file as an encoder for single texts."""
    import json

    import tiktoken

    with open(vocabulary, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    # Such files write each byte as a printable character: printable bytes as themselves, the others
    # as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in saved["model"]["vocab"].items() if token not in special}
    words = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("corpus", pat_str=words, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The text's token ids, as little-endian unsigned 32-bit numbers."""
    return np.array(_encoding(vocabulary).encode(text, allowed_special="all"), dtype="<u4")


def cut_pieces(
    documents: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The documents' token sequences, cut only where they are longer than ``capacity``.

    Each document's ids end with ``end_id``. Pieces have ``capacity`` tokens, except that a
    document's first piece may be shorter. Returns (``id_column``, piece, start, length, ids_crc32).
    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library, by default
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names; every
    executor needs it under that path.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = documents.select(F.col(id_column), whole_text(F.col(text_column)).alias("__text"))
    schema = f"`{id_column}` {texts.schema[0].dataType.simpleString()}, {PIECE_SCHEMA}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(token_ids(text.as_py(), path), np.uint32(end_id)).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                while start < len(ids):
                    rows.append(row)
                    found.append((len(rows), start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            first = np.maximum.accumulate(np.where(np.diff(rows, prepend=-1) != 0, np.arange(len(rows)), 0))
            values = np.array(found, dtype=np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array((np.arange(len(rows)) - first).astype(np.int32)),
                 *(pa.array(values[:, i]) for i in (1, 2, 3))],
                names=[id_column, "piece", "start", "length", "ids_crc32"])

    return texts.mapInArrow(cut, schema)


class _OpenSequences:
    """Sequences with room left, to be found by the least room that suffices."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.by_room, self.rooms = capacity, {}, 0

    def put(self, sequence: int, room: int) -> None:
        self.by_room.setdefault(room, []).append(sequence)
        self.rooms |= 1 << room

    def take(self, length: int) -> tuple[int, int] | None:
        fitting = self.rooms >> length
        if not fitting:
            return None
        room = length + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        return sequence, room


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[tuple[int, int]]:
    """The fullest sequence that holds the largest size still left: (size's index, how many)."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    reach, steps, limit = 1, [], (1 << (room + 1)) - 1
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            grown = (reach | reach << sizes[i]) & limit
            if grown == reach:
                break
            steps.append((i, reach))
            reach = grown
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {first: 1}
    for i, before in reversed(steps):
        if not before >> total & 1:
            used[i] = used.get(i, 0) + 1
            total -= sizes[i]
    return sorted(used.items())


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence number for each length, such that no sequence holds more than ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    sequence = np.full(len(lengths), -1, dtype=np.int64)
    full = order[lengths[order] == capacity]
    sequence[full] = np.arange(len(full))
    count = len(full)
    order = order[len(full):]
    large, small = order[lengths[order] > capacity // 8], order[lengths[order] <= capacity // 8]
    groups = [list(g) for g in np.array_split(large, min(GROUPS, len(large)) or 1) if len(g)]
    sizes, left = [int(lengths[g[0]]) for g in groups], [len(g) for g in groups]
    rooms = _OpenSequences(capacity)
    while any(left):
        configuration = best_configuration(sizes, left, capacity)
        for _ in range(min(left[i] // n for i, n in configuration)):
            room = capacity
            for i, n in configuration:
                left[i] -= n
                for document in (groups[i].pop() for _ in range(n)):
                    sequence[document] = count
                    room -= int(lengths[document])
            rooms.put(count, room)
            count += 1
    for document in small:
        length = int(lengths[document])
        found = rooms.take(length)
        if found is None:
            found, count = (count, capacity), count + 1
        sequence[document] = found[0]
        rooms.put(found[0], found[1] - length)
    return sequence


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with two more columns: sequence_id, and offset, the piece's place in its sequence.

    Pieces have a ``length`` from 1 to ``capacity``. A sequence has no gaps and at most ``capacity``
    tokens; its number says nothing else. An empty table gives no rows.
    """
    stored = cut_lineage(pieces, "packing-pieces")
    shards = -(-stored.count() // PIECES_PER_SHARD) or 1
    schema = StructType([*stored.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        number = int(shard.pop("__shard").iloc[0])
        shard = shard.sort_values(list(shard.columns), ignore_index=True)
        sequence = pack_lengths(shard["length"].to_numpy(), capacity)
        offset = shard["length"].groupby(sequence).cumsum() - shard["length"]
        return shard.assign(sequence_id=sequence * shards + number, offset=offset)

    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in stored.columns]), F.lit(shards))
    return stored.withColumn("__shard", spread).groupBy("__shard").applyInPandas(pack, schema)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048,
                   end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens.

    A null text counts as empty and gives one piece that holds only ``end_id``. Repeated rows are
    packed each time they occur. Other columns are ignored, whatever their names.
    """
    return pack_pieces(cut_pieces(documents, vocabulary, capacity, end_id, id_column, text_column), capacity)
