"""Periodic runs of words, found in a grammar of the texts.

A run repeats a stretch of words over and over, such as a line copied down a
page.  Re-Pair replaces repeated neighbours by a new symbol until one symbol stands
for each text.  Any run then crosses, for the smallest symbol that holds it
whole, the boundary between that symbol's two parts.  So runs are looked for once
per distinct symbol, around its boundary only, and carried to every place
where the symbol stands.  What one symbol cuts off, a larger one holds whole;
overlapping finds of one period are merged to the longest.

Texts are compressed together, a batch at a time, so copies share their symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.words import chunks, mix, utf8

# A run holds its period at least this often, and at least this many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6
CHUNK_BYTES = 4 << 20
# Candidates looked at in one go.
_STEP = 1 << 20

_BASE = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) have the smallest period ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, where: np.ndarray) -> Runs:
        return Runs(*(column[where] for column in self))


def _joined(parts: list[Runs]) -> Runs:
    return Runs(*(np.concatenate([np.zeros(0, np.int64), *columns]) for columns in (zip(*parts) if parts else ((), (), ()))))


class Equality:
    """Tells whether stretches of words are equal, by hashes that are read off one running sum."""

    def __init__(self, words: np.ndarray):
        self.words = words
        powers = np.full(len(words) + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        self.powers = np.multiply.accumulate(powers)
        values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(29)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.powers[:-1])])

    def same(self, a: np.ndarray, shift: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether the ``n`` words from ``a`` equal those ``shift`` further on."""
        b = a + shift
        return (self.sums[a + n] - self.sums[a]) * self.powers[shift] == self.sums[b + n] - self.sums[b]

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words after ``at`` (or before it) equal those ``shift`` further on, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(at - middle if back else at, shift, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _numbered(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(i, k)`` for each ``k`` from 0 to ``sizes[i] - 1``."""
    i = np.repeat(np.arange(len(sizes)), sizes)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _counted(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(i, k)`` for each ``k`` from 1 to ``sizes[i]``, in pieces of bounded size."""
    first = 0
    ends = np.cumsum(sizes)
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, done + _STEP, side="right")), first + 1)
        i, k = _numbered(sizes[first:last])
        yield first + i, k + 1
        first = last


def crossing_runs(text: Equality, left: np.ndarray, middle: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, Runs]:
    """Runs within ``left[i]..right[i]`` that cross ``middle[i]``, with their ``i``; each as long as it can be there.

    One side of such a run holds its period twice, next to the boundary.
    """
    words, owners, found = text.words, [], []
    for after in (True, False):
        side = right - middle if after else middle - left
        for i, period in _counted(np.minimum(side // 2, (right - left) // LEAST_REPEATS)):
            # Where the two periods begin: at the boundary, or two periods before it.
            begin = middle[i] if after else middle[i] - 2 * period
            likely = words[begin] == words[begin + period]
            i, period, begin = i[likely], period[likely], begin[likely]
            twice = text.same(begin, period, period)
            i, period, begin = i[twice], period[twice], begin[twice]
            start = begin - text.reach(begin, period, begin - left[i], back=True)
            end = begin + period + text.reach(begin, period, right[i] - begin - period, back=False)
            whole = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
            owners.append(i[whole])
            found.append(Runs(start[whole], end[whole], period[whole]))
    owner, runs = np.concatenate([np.zeros(0, np.int64), *owners]), _joined(found)
    # A run of period p also has the periods 2p, 3p, ...: the smallest is kept.
    order = np.lexsort((runs.period, runs.end, runs.start, owner))
    owner, runs = owner[order], runs.take(order)
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (runs.start[1:] != runs.start[:-1]) | (runs.end[1:] != runs.end[:-1])
    return owner[new], runs.take(new)


def _every_second(places: np.ndarray) -> np.ndarray:
    """Of ascending places the first, third, ... of each stretch without a gap."""
    new = np.diff(places, prepend=-2) != 1
    return places[(places - places[new][np.cumsum(new) - 1]) % 2 == 0]


def _chosen_pairs(symbols: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose symbol is joined with the next one, and the kind of each such pair.

    A repeated pair is joined where it is more frequent than the pairs it overlaps, so the most
    frequent one is joined wherever it stands.  Where no pair repeats, symbols are joined two by two.
    """
    places = np.flatnonzero(inside)
    kind, pairs = pd.factorize(symbols[places] * (symbols.max() + 1) + symbols[places + 1])
    count = np.bincount(kind)
    # Equally frequent pairs rank by a hash, which has nothing to do with their places, so that many are joined at once.
    weight = (count << 40) + (mix(pairs) >> np.uint64(24)).astype(np.int64)
    weight[count == 1] = 0
    rank = np.full(len(symbols) + 2, -1, dtype=np.int64)
    rank[places + 1] = weight[kind]
    own = rank[1:-1]
    # Overlapping copies of one pair, as in "a a a", rank alike: the first of them decides for all.
    starts = np.flatnonzero(np.diff(own, prepend=-2))
    value = own[starts]
    peak = (value > 0) & (value > rank[starts]) & (value > np.append(value[1:], -1))
    chosen = _every_second(np.flatnonzero(np.repeat(peak, np.diff(np.append(starts, len(own))))))
    free = own == 0
    for near in (chosen - 1, chosen + 1):
        free[near[(near >= 0) & (near < len(free))]] = False
    chosen = np.sort(np.concatenate([chosen, _every_second(np.flatnonzero(free))]))
    kinds = np.zeros(len(symbols), dtype=np.int64)
    kinds[places] = kind
    return chosen, kinds[chosen]


def _merged(runs: Runs) -> Runs:
    """Finds of one period that share at least a period are parts of one run; of its periods the smallest is kept."""
    if not len(runs.start):
        return runs
    runs = runs.take(np.lexsort((-runs.end, runs.start, runs.period)))
    # Each period gets a stretch of numbers of its own, so one pass over all of them finds the furthest end so far.
    apart = runs.period * (2 * int(runs.end.max()) + 2)
    furthest = np.maximum.accumulate(runs.end + apart)
    new = np.ones(len(apart), dtype=bool)
    new[1:] = (runs.start + apart)[1:] + runs.period[1:] > furthest[:-1]
    first = np.flatnonzero(new)
    runs = Runs(runs.start[first], np.maximum.reduceat(runs.end, first), runs.period[first])
    runs = runs.take(np.lexsort((runs.period, runs.end, runs.start)))
    new = np.ones(len(runs.start), dtype=bool)
    new[1:] = (np.diff(runs.start) != 0) | (np.diff(runs.end) != 0)
    return runs.take(new)


def _verified(words: np.ndarray, runs: Runs) -> Runs:
    """The runs compared word by word; where two different stretches shared a hash, what is left of the run."""
    exact = []
    for start, end, period in zip(*(c.tolist() for c in runs)):
        differs = np.flatnonzero(words[start:end - period] != words[start + period:end])
        for a, b in zip([start, *(differs + start + 1)], [*(differs + start), end - period]):
            if b + period - a >= max(LEAST_WORDS, LEAST_REPEATS * period):
                exact.append((a, b + period, period))
    return Runs(*np.array(exact, dtype=np.int64).reshape(-1, 3).T)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> Runs:
    """All runs in texts given as word numbers; text ``i`` has ``words[bounds[i]:bounds[i + 1]]``.  Ordered by start, then end."""
    if not len(words):
        return _joined([])
    text = Equality(words)
    symbols, at = words.astype(np.int64), np.arange(len(words))
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found = []
    while True:
        inside = np.append(owner[at[1:]] == owner[at[:-1]], False)
        if not inside.any():
            return _verified(words, _merged(_joined(found)))
        chosen, kind = _chosen_pairs(symbols, inside)
        ends = np.append(at[1:], len(words))
        # One place stands for all of a kind; short symbols hold no run.
        _, first, kind = np.unique(kind, return_index=True, return_inverse=True)
        place = chosen[first]
        left, middle, right = at[place], at[place + 1], ends[place + 1]
        long = np.flatnonzero(right - left >= LEAST_WORDS)
        which, runs = crossing_runs(text, left[long], middle[long], right[long])
        if len(which):
            # To every place where the symbol stands.
            order = np.argsort(kind, kind="stable")
            from_, to = np.searchsorted(kind[order], long[which]), np.searchsorted(kind[order], long[which], side="right")
            run, nth = _numbered(to - from_)
            shift = at[chosen[order[from_[run] + nth]]] - left[long[which[run]]]
            found.append(Runs(runs.start[run] + shift, runs.end[run] + shift, runs.period[run]))
        symbols[chosen] = symbols.max() + 1 + kind
        keep = np.ones(len(symbols), dtype=bool)
        keep[chosen + 1] = False
        symbols, at = symbols[keep], at[keep]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between ASCII white space, all in a row, and the bounds of each text's."""
    split = pc.ascii_split_whitespace(texts)
    lists = split.offsets.to_numpy().astype(np.int64)
    flat = split.flatten()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    return flat.filter(pa.array(full)), before[lists - lists[0]]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: ``runs`` (array of ``start, length, period`` in words, by start, then period) and ``collapsed``.

    Words lie between ASCII white space.  ``collapsed`` is the text without the repeated part of
    its runs, its words joined by one space: of each run the first period stays.  A null or
    empty text has no run and the empty text.  Every row is treated for itself, repeated ones too.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            for first, last in chunks(utf8(texts)[1], CHUNK_BYTES):
                words, bounds = _words(texts.slice(first, last - first))
                runs = find_runs(words.dictionary_encode().indices.to_numpy(), bounds)
                runs = runs.take(np.lexsort((runs.period, runs.start)))
                owner = np.searchsorted(bounds, runs.start, side="right") - 1
                # Repeated words: one more run begins, or one fewer is left.
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, runs.start + runs.period, 1)
                np.add.at(depth, runs.end, -1)
                kept = np.cumsum(depth[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[bounds]
                collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept))),
                                           pa.scalar(" ", pa.large_string()))
                spans = pa.StructArray.from_arrays(
                    [pa.array(runs.start - bounds[owner]), pa.array(runs.end - runs.start), pa.array(runs.period)],
                    ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(bounds))).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), lists, collapsed.cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per text: the number of runs, the run with most repeats, and SHA-256 digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    # Most repeats first: length / period compared as fractions, then the smallest start and period.
    best = F.reduce(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda a, b: F.when(
        a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a))
    lines = F.concat_ws("", F.transform(runs, lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))))
    rows = found.withColumn("best", best)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
