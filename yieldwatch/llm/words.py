"""Hashes of whole texts' words, computed on Arrow buffers inside a task.

A word is a maximal run of bytes outside a separator set; ``A``-``Z`` count as
``a``-``z``.  A word's hash is a polynomial over its bytes modulo 2**64, read
off one running sum over the text's bytes, so no Python code runs per word.
Equal words always get equal hashes; different words share one with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; a longer text is taken alone.
CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int            # index of the first text in its array
    hashes: np.ndarray    # uint64, one per word
    bounds: np.ndarray    # int64, texts + 1
    starts: np.ndarray    # int64, byte offset of each word in ``data``
    ends: np.ndarray      # int64, exclusive
    data: np.ndarray      # uint8, the texts' bytes
    offsets: np.ndarray   # int64, texts + 1, byte bounds of each text in ``data``


def separators(pattern: str) -> np.ndarray:
    """A 256-entry table that marks the bytes of ``pattern``, a regular expression class like ``[\\x00-\\x2F]``."""
    import re

    return np.array([bool(re.fullmatch(pattern, chr(b))) and b < 128 for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null texts are empty."""
    array = array.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(array.buffers()[1], dtype=np.int64)[array.offset:array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of at most ``limit`` bytes together, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def words_of(array: pa.Array, separator: np.ndarray) -> Iterator[Words]:
    """The words of every text, in pieces of bounded size."""
    if not len(array):
        return
    everything, all_offsets = utf8(array)
    for first, last in chunks(all_offsets):
        offsets = all_offsets[first:last + 1] - all_offsets[first]
        data = everything[all_offsets[first]:all_offsets[last]]
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(separator[data], out=inside[1:-1])
        step = inside[1:] != inside[:-1]
        # A word also ends where its text ends.
        edges = np.flatnonzero(step)
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]))
        starts, ends = edges[0::2], edges[1::2]
        _Tables.reach(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = _BYTE_VALUES[data]
        values *= _Tables.up[:len(data)]
        np.cumsum(values, out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _Tables.down[starts])
        yield Words(first, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; empty when there are fewer."""
    m = len(words) - n + 1
    if m <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(m, dtype=np.uint64)
    for i in range(n):
        out *= _BASE
        out += words[i:i + m]
    return mix(out)


def letter_runs(texts: pa.Array) -> pa.Array:
    """Lists of the lower-case letter runs of each text."""
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words with a space before and after each, and how far each lies behind the last space."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)) if len(words) else [""]
    text = f" {joined[0]} "
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    at = np.arange(len(points))
    last = np.maximum.accumulate(np.where(points == 32, at, 0))
    # A closing space is predicted from its own word.
    since = at - np.concatenate([[0], last[:-1]])
    return points, since


def letter_hashes(points: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` code points that end at each place (places without so many are meaningless)."""
    out = np.zeros(len(points), dtype=np.uint64)
    for k in range(order):
        out[order - 1:] = out[order - 1:] * np.uint64(0x100000001B3) + points[k:len(points) - order + 1 + k] + np.uint64(1)
    return mix(out + np.uint64(order))


class WordValues:
    """Numbers that depend on a word alone, worked out once per distinct word.

    ``compute`` turns an array of distinct words (split at white space) into a matrix with a
    row per word.  The table of known words starts afresh beyond ``limit``.
    """

    def __init__(self, compute: Callable[[pa.Array], np.ndarray], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.words, self.values = pa.array([], pa.large_string()), None

    def of(self, texts: pa.Array, chunk_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first, values, bounds)``: text ``first + i`` has the rows ``values[bounds[i]:bounds[i + 1]]``."""
        if not len(texts):
            return
        texts = texts.cast(pa.large_string()).fill_null("")
        for first, last in chunks(utf8(texts)[1], chunk_bytes):
            split = pc.ascii_split_whitespace(texts.slice(first, last - first))
            bounds = split.offsets.to_numpy().astype(np.int64)
            words = split.flatten().dictionary_encode()
            known = pc.index_in(words.dictionary, self.words).fill_null(-1).to_numpy(zero_copy_only=False).copy()
            new = np.flatnonzero(known < 0)
            if self.values is None or len(self.words) + len(new) > self.limit:
                self.words, self.values, new = self.words[:0], None, np.arange(len(known))
            if len(new) or self.values is None:
                fresh = words.dictionary.take(pa.array(new, pa.int64()))
                known[new] = len(self.words) + np.arange(len(new))
                rows = self.compute(fresh)
                self.words = pa.concat_arrays([self.words, fresh.cast(pa.large_string())])
                self.values = rows if self.values is None else np.concatenate([self.values, rows])
            yield first, self.values[known[words.indices.to_numpy()]], bounds - bounds[0]

    def clear(self) -> None:
        """Forget all words, and give the memory back that a worker would otherwise hold until its next task."""
        self.words, self.values = self.words[:0], None
        pa.default_memory_pool().release_unused()


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows of each text; 0 for a text without any."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return out
