import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm.packing import pack_documents, pack_lengths, token_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("capacity", [2048, 7])
def test_pieces_hold_every_token_and_sequences_have_no_gaps(odd_documents, capacity):
    documents = odd_documents.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_documents(documents, capacity=capacity).collect():
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in documents.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = [pieces[r.doc_id][i] for i in range(len(pieces[r.doc_id]))]
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert sum(p.length for p in own) == len(ids) and all(p.length == capacity for p in own[1:])
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_repeated_rows_and_no_rows(odd_documents):
    assert pack_documents(odd_documents.where("doc_id = 4")).count() == 2
    assert pack_documents(odd_documents.limit(0)).count() == 0


def test_ids_equal_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for text in ("", "   ", "a  b   c\n\n\n d", "<|endoftext|> x", "it's 'S 're", "\t\t a\r\n b", "½² \x85x\x1c 𝔘\u3000 x"):
        assert token_ids(text, VOCABULARY).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("low, high", [(1, 2048), (600, 1400), (1, 100), (2048, 2048)])
def test_sequences_are_nearly_full(low, high):
    lengths = np.random.default_rng(low).integers(low, high + 1, 5000)
    sequence = pack_lengths(lengths, 2048)
    filled = np.bincount(sequence, weights=lengths)
    assert filled.max() <= 2048 and filled.min() > 0
    assert len(filled) <= -(-lengths.sum() // 2048) * 1.02 + 1
