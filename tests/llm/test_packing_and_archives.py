"""Exact round trips: tokens through windows, pages through archives."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.texts import documents
from yieldwatch.llm import warc
from yieldwatch.llm.packing import best_filling, pack_documents, plan_windows
from yieldwatch.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list:
    rng = random.Random(8)
    parts = ["it's", "They'RE", "don't", "'s", "<|endoftext|>", "<|x", "é", "É", "ﬁ", " ", "　", "123", "4a5", "...", "…,", "a,b", "ẞ",
             "word", "Σ", "ΑΣ", "\n", "\t", "漢字", "😀!", "_x_", "K", "̀", "-", "`a`", "\x00", "½", "x²", "İ"]
    return ["".join(rng.choices(parts + [" "] * 12, k=rng.randrange(1, 40))) for _ in range(500)] + [None, "", " ", "long " * 9000]


def test_ids_equal_the_tokenizers_own(vocabulary):
    plain = Tokenizer.from_file(vocabulary)
    texts = odd_texts()
    found = []
    for _, ids, bounds in WordTokenizer(vocabulary).encode(pa.array(texts)):
        found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_best_filling_is_the_best():
    rng = np.random.default_rng(0)
    for _ in range(200):
        counts = np.zeros(31, dtype=np.int64)
        for length in rng.integers(1, 31, rng.integers(1, 7)):
            counts[length] += 1
        pieces = np.repeat(np.arange(31), counts)
        sums = {int(pieces[-1])}
        for piece in pieces[:-1]:
            sums |= {s + int(piece) for s in sums if s + piece <= 30}
        filling = best_filling(counts, 30)
        assert all(counts[length] >= n for length, n in filling.items()) and filling[int(pieces[-1])]
        assert sum(length * n for length, n in filling.items()) == max(sums)
        left = counts.copy()
        for repeats, filling in plan_windows(counts, 30):
            for length, n in filling.items():
                left[length] -= repeats * n
        assert not left.any()


def test_windows_hold_every_token_once(spark, vocabulary):
    texts = [*odd_texts(), *["a few words"] * 300]
    rows = pack_documents(documents(spark, list(enumerate(texts))), vocabulary, capacity=256, with_ids=True).collect()
    plain, by_doc, by_sequence = Tokenizer.from_file(vocabulary), {}, {}
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
        by_doc.setdefault(r.doc_id, []).append((r.start, r.ids, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [x for _, piece, _ in sorted(by_doc[i]) for x in piece]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2] and by_doc[i][0][2] == len(ids)
    used = 0
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
        used += end
    assert used / (256 * len(by_sequence)) > 0.98
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    pages = [(i, f"http://x/{i}", f"<p>{'é' * (i % 7)}</p>" if i % 5 else "") for i in range(300)]
    pages += [(1000, None, None), (1001, "http://x/\r\nWARC-Type: response", "x" * 3_000_000), (None, "u", "lost")]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, refers_to string")
    folder = f"file://{tmp_path}"
    index = warc.write_archives(table, folder, frame_bytes=2000, bundle_bytes=4000)
    found = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    texts = {i: (t or "").encode() for i, _, t in pages if i is not None}
    last = {t: max(i for i in texts if texts[i] == t) for t in texts.values()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(text), base64.b32encode(hashlib.sha1(text).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last[text] == i else ("revisit", last[text]))
        assert bytes(r.payload) == (text if last[text] == i else b"")
    # Readers that know nothing of the seek table read the whole file.
    name = index.first().bundle
    with open(tmp_path / name, "rb") as f:
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")
    kinds = warc.read_archives(warc.write_archives(table, folder, least_bytes=10**9), folder).select("record_type").distinct()
    assert [r[0] for r in kinds.collect()] == ["response"]
    assert warc.write_archives(table.limit(0), folder).count() == 0


def test_the_tokenizer_gets_few_texts_at_a_time():
    class Noting:
        sizes = []

        def encode_batch_fast(self, texts, **options):
            self.sizes.append(len(texts))
            return real.encode_batch_fast(texts, **options)

    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    real, words.tokenizer = words.tokenizer, Noting()
    texts = [f"it's{i} x{i}" for i in range(1000)]
    ids = [list(found[bounds[i]:bounds[i + 1]]) for _, found, bounds in words.encode(pa.array(texts)) for i in range(len(bounds) - 1)]
    assert ids == [x.ids for x in real.encode_batch_fast(texts, add_special_tokens=False)]
    assert len(Noting.sizes) > 1 and max(Noting.sizes) <= 64
