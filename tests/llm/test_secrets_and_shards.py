"""Credential spans against Python's search, and shards against the permutation by hand.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from tests.llm.texts import documents
from yieldwatch.llm.secrets import find_secrets, mask_secrets, secret_digests
from yieldwatch.llm.sharding import place, shard_documents

BASE = [
    ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def by_hand(text):
    spans = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(BASE)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    counts = [sum(s[3] == kind for s in spans) for kind, *_ in BASE]
    return (*counts, hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)).encode()).hexdigest())


def texts():
    rng = random.Random(1)
    parts = ["password", "Secret", "API_KEY", "token", "apikey", "=", ":", " ", '"', "'", "=x", "abcdefgh", "AKIA", "A1B2C3D4E5F6G7",
             "0123456789abcdef", "é", "𝒳", "\n", ".", "short", "ſecret", "AKIAABCDEFGHIJKL", "f" * 32]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)] + [None, "", "password=" + "a" * 50000]


def test_base_spans_equal_a_search_by_hand(spark):
    rows = list(enumerate(texts()))
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256)
             for r in secret_digests(find_secrets(documents(spark, rows))).collect()}
    assert found == {i: by_hand(t) for i, t in rows}


def test_candidates_count_when_they_stay_with_their_owner(spark):
    own, copied = "Zx9" + "aB3dE5" * 4, "Qw7" + "cD4fG6" * 4
    rows = [(1, f"é {own} end", "a"), (2, copied, "a"), (3, copied, "b"), (4, copied, None), (4, copied, "b"), (5, "longwordwithoutanydigits", "c")]
    found = {r.doc_id: r.spans for r in secret_digests(find_secrets(documents(spark, rows))).collect()}
    assert found == {1: f"owned:2:{2 + len(own)}", 2: "", 3: "", 4: "", 5: ""}


def test_masking_keeps_rows_and_the_rest_of_the_text(spark):
    docs = documents(spark, [(1, "𝒳 password=" + "ab12" * 10 + " end AKIAABCDEFGHIJKL."), (2, None), (3, "clean")])
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert {r.doc_id: r.text for r in masked.collect()} == {1: "𝒳 [secret] end [secret].", 2: None, 3: "clean"}


def test_shards_follow_the_permutation(spark):
    for n in (0, 1, 2, 5, 24, 397):
        rows = [(i * 5 - 7, "é" * (i % 4) if i % 9 else None) for i in range(n)]
        found = sorted(shard_documents(documents(spark, rows), 24, seed=3).collect(), key=lambda r: r.doc_id)
        assert [(r.shard, r.slot) for r in found] == [place(i, n, 24, 3) for i in range(n)]
        assert [(r.size, r.text_crc32) for r in found] == [
            (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in rows]
        for shard in {r.shard for r in found}:
            slots = sorted(r.slot for r in found if r.shard == shard)
            assert slots == list(range(len(slots))) and len(slots) in (n // 24, n // 24 + 1)


def test_shards_with_repeated_and_missing_ids(spark):
    found = shard_documents(documents(spark, [(None, "a"), (None, None), (1, "b"), (1, "b")]), 3).collect()
    assert sorted((r.shard, r.slot) for r in found) == [(0, 0), (0, 1), (1, 0), (2, 0)]
