"""Periodic runs against a search of every period, and the collapsed texts."""

from __future__ import annotations

import numpy as np
import pytest

from yieldwatch.llm.runs import find_runs, periodic_runs, run_digests


def every_period(words):
    """``(start, end, period)`` of all runs, by trying each period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((s, e, p) for (s, e), p in found.items())


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_search_of_every_period(seed):
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(5):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90))
        if len(words) > 20 and rng.random() < 0.6:
            first, period = int(rng.integers(0, len(words) // 2)), int(rng.integers(1, 9))
            words[first:] = words[first + np.arange(len(words) - first) % period]
        texts.append(words)
    bounds = np.cumsum([0, *map(len, texts)])
    expected = [(s + b, e + b, p) for b, words in zip(bounds, texts) for s, e, p in every_period(words)]
    assert sorted(zip(*(c.tolist() for c in find_runs(np.concatenate(texts), bounds)))) == sorted(expected)


def test_long_texts_and_words_that_hide_from_hashes():
    n = 200_000
    assert [tuple(c) for c in find_runs(np.zeros(n, int), np.array([0, n]))] == [(0,), (n,), (1,)]
    assert [tuple(c) for c in find_runs(np.arange(n) % (n // 4), np.array([0, n]))] == [(0,), (n,), (n // 4,)]
    # No stretch of this sequence comes three times in a row, yet polynomial hashes modulo 2**64 take halves for equal.
    thue_morse = np.array([i.bit_count() & 1 for i in range(1 << 14)])
    assert len(find_runs(thue_morse, np.array([0, len(thue_morse)])).start) == 0


def test_repeated_lines_collapse(spark):
    texts = [(1, "start " + "a b\n" * 5 + "end"), (1, "start " + "a b\n" * 5 + "end"), (2, None), (3, ""), (4, "  one\ttwo "),
             (None, "x x x x x x"), (5, "x x x x x")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, runs int")
    rows = periodic_runs(docs).collect()
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows]
    assert sorted(found, key=str) == sorted([
        (1, [(1, 10, 2)], "start a b end"), (1, [(1, 10, 2)], "start a b end"), (2, [], ""), (3, [], ""),
        (4, [], "one two"), (None, [(0, 6, 1)], "x"), (5, [], "x x x x x")], key=str)
    digest = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    assert tuple(digest[1])[1:6] == (1, 1, 10, 2, 5000) and tuple(digest[2])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0
