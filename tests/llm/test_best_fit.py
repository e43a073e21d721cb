"""Best-fit packing against a packing document by document, and byte-level ids against the tokenizer's own."""

from __future__ import annotations

import bisect
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from yieldwatch.llm.best_fit import best_fit_plan, pack_whole_documents
from yieldwatch.llm.byte_tokens import ByteTokenizer


def rooms_left(lengths, capacity):
    """Room left in every sequence after best-fit decreasing, one document at a time."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else capacity) - length)
    return rooms


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_best_fit_document_by_document(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(4, 60))
    lengths = rng.integers(1, capacity + 1, int(rng.integers(0, 300)))
    filled, placed = {}, 0
    for p in best_fit_plan(np.bincount(lengths, minlength=capacity + 1), capacity):
        for k in range(p.end - p.start):
            sequence = p.sequence + k // p.each
            assert filled.get(sequence, 0) == p.offset + k % p.each * p.length
            filled[sequence] = filled.get(sequence, 0) + p.length
            placed += 1
    assert placed == len(lengths)
    assert sorted(capacity - n for n in filled.values()) == rooms_left(lengths, capacity)


ODD = [None, "", " ", "a \n b", "café noir  x\n\n y 　z", "don't, 'tis (it's) a<|endoftext|>b  <|endoftext|>,", "\x1c a\x85 b",
       "  lead", "tail  \n", "a,b.c-d_e x'y' \"'s\" 3.14 1,000€ ,\n.", "<|x|> |a| a|b", "word " * 3000]


def test_ids_equal_the_tokenizers_own():
    coder = ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = [ids[bounds[i]:bounds[i + 1]].tolist() for _, ids, bounds in coder.encode(pa.array(ODD)) for i in range(len(bounds) - 1)]
    assert found == [coder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in ODD]


def test_documents_stay_whole_and_sequences_gapless(spark):
    docs = spark.createDataFrame([(i % 10, text, 7) for i, text in enumerate(ODD * 3)], "doc_id long, text string, piece int")
    rows = pack_whole_documents(docs, with_ids=True).collect()
    assert len(rows) == 3 * (len(ODD) + 1)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
        assert row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4"))
    assert max(ends.values()) <= 2048
    long = sorted((r.piece, r.start, r.length) for r in rows if r.piece or r.length > 900)
    total = long[-1][1] + long[-1][2]
    assert long == [(0, 0, total - 2048)] * 3 + [(1, total - 2048, 2048)] * 3
    assert pack_whole_documents(docs.limit(0)).count() == 0
