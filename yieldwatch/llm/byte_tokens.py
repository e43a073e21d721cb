"""Byte-level token ids of whole texts, each distinct piece of text encoded once per task.

A byte-level tokenizer never joins a character with white space after it, nor letters or digits with
punctuation other than apostrophes.  So a text can be cut there and each piece encoded for itself.
Such pieces, mostly a space and a word, repeat: only those that a task hasn't seen go to the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldwatch.llm.tokens import gather
from yieldwatch.llm.words import chunks, utf8

# Pieces remembered between batches; the table starts afresh beyond that.
KNOWN_PIECES = 1_000_000
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Last bytes of white space beyond ASCII (U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
# Where one of them stands, the text isn't cut, as longer pieces are right as well; but after 0xC3 it ends a letter.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
# ASCII letters and digits; and marks, without the apostrophe (of 's, 're and so on) and the bar of special tokens.
_WORD = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in "'|" for b in range(256)])


def pieces_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All pieces of the texts in a row, and the bounds of each text's pieces."""
    space, word, mark = _SPACE[data], _WORD[data], _MARK[data]
    start = np.zeros(len(data) + 1, dtype=bool)
    letter = np.ones(len(data), dtype=bool)
    letter[1:] = ~_MAYBE_SPACE[data[1:]] | (data[:-1] == 0xC3)
    start[1:-1] = space[1:] & ~space[:-1] & letter[:-1]
    start[1:-1] |= (word[1:] & mark[:-1]) | (mark[1:] & word[:-1])
    start[offsets] = True
    start[-1] = True
    edges = np.flatnonzero(start)
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(edges, offsets)


class ByteTokenizer:
    """Ids from a ``tokenizers`` file of the byte-level kind that puts no space before a text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it has
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array) -> None:
        found = self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)
        lists = [x.ids for x in found]
        self.known = pa.concat_arrays([self.known, pieces])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in lists], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in lists for i in x), np.uint32)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first, ids, bounds)``: text ``first + i`` has ``ids[bounds[i]:bounds[i + 1]]``; null is empty."""
        data, offsets = utf8(texts)
        for first, last in chunks(offsets, CHUNK_BYTES):
            own = data[offsets[first]:offsets[last]]
            pieces, bounds = pieces_of(own, offsets[first:last + 1] - offsets[first])
            coded = pieces.dictionary_encode()
            place = pc.index_in(coded.dictionary, self.known).fill_null(-1).to_numpy(zero_copy_only=False).copy()
            new = np.flatnonzero(place < 0)
            if len(self.known) + len(new) > KNOWN_PIECES:
                self._forget()
                new = np.arange(len(place))
            if len(new):
                place[new] = len(self.known) + np.arange(len(new))
                self._learn(coded.dictionary.take(pa.array(new)))
            ids, ends = gather(self.ids, self.bounds, place[coded.indices.to_numpy()])
            yield first, ids, ends[bounds]
