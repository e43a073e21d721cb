"""Token ids of whole texts, each distinct word encoded once per task.

The tokenizer splits at white space before it merges, so a text's ids are its
words' ids in a row.  Words repeat far more than texts do: a batch's distinct
words are looked up in a bounded table of earlier ones, and only new ones go to the
tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldwatch.llm.words import chunks, utf8

# Words kept between batches; the table starts afresh beyond that.
KNOWN_WORDS = 1_000_000
CHUNK_BYTES = 4 << 20
_GROUP = 256
# Texts given to the tokenizer at a time; its answers take far more memory than their ids.
_BATCH = 64

# Between letters or digits and ASCII punctuation the tokenizer always splits,
# except at apostrophes ('s, 're and so on are units of their own).
_MARK = r"[!-&(-/:-@\[-`{-~]"
_UNIT = rf"^(\pL+|{_MARK}+)$"


class WordTokenizer:
    """Ids from a ``tokenizers`` file whose tokens end words with ``</w>`` and never cross white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it has
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _one_by_one(self, texts: list[str]) -> Iterator[np.ndarray]:
        for i in range(0, len(texts), _BATCH):
            for found in self.tokenizer.encode_batch_fast(texts[i:i + _BATCH], add_special_tokens=False):
                yield np.array(found.ids, dtype=np.uint32)

    def _units(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds of distinct units.  A unit that is one run of letters or marks ends with its
        only ``</w>``, so many of them can be encoded as one text."""
        plain = pc.match_substring_regex(units, _UNIT).to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(units)
        where = np.flatnonzero(plain)
        texts = units.take(pa.array(where)).to_pylist()
        groups = [" ".join(texts[i:i + _GROUP]) for i in range(0, len(texts), _GROUP)]
        odd = list(np.flatnonzero(~plain))
        for g, ids in enumerate(self._one_by_one(groups)):
            mine = where[g * _GROUP:(g + 1) * _GROUP]
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(mine) and ends[-1] == len(ids):
                start = 0
                for i, end in zip(mine, ends.tolist()):
                    out[i] = ids[start:end]
                    start = end
            else:
                odd.extend(mine)
        if odd:
            for i, ids in zip(odd, self._one_by_one(units.take(pa.array(odd, pa.int64())).to_pylist())):
                out[i] = ids
        return np.concatenate([*out, np.zeros(0, np.uint32)]), np.cumsum([0, *map(len, out)])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and bounds of distinct words."""
        # Words with an apostrophe or what may be a special token are left whole.
        whole = pc.match_substring_regex(words, r"'|<\|")
        split = pc.replace_substring_regex(pc.ascii_lower(words), rf"(\pL|\pN)({_MARK})", r"\1 \2")
        split = pc.replace_substring_regex(split, rf"({_MARK})(\pL|\pN)", r"\1 \2")
        split = pc.split_pattern(pc.if_else(whole, words, split), " ")
        units = split.flatten().dictionary_encode()
        ids, bounds = self._units(units.dictionary)
        ids, inner = gather(ids, bounds, units.indices.to_numpy())
        lists = split.offsets.to_numpy().astype(np.int64)
        return ids, inner[lists - lists[0]]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first, ids, bounds)``: text ``first + i`` has ``ids[bounds[i]:bounds[i + 1]]``; null is empty."""
        if not len(texts):
            return
        texts = texts.cast(pa.large_string()).fill_null("")
        for first, last in chunks(utf8(texts)[1], CHUNK_BYTES):
            split = pc.ascii_split_whitespace(texts.slice(first, last - first))
            lists = split.offsets.to_numpy().astype(np.int64)
            words = split.flatten().dictionary_encode()
            known = pc.index_in(words.dictionary, self.words).fill_null(-1).to_numpy(zero_copy_only=False).copy()
            new = np.flatnonzero(known < 0)
            if len(new):
                if len(self.words) + len(new) > KNOWN_WORDS:
                    self._forget()
                    new = np.arange(len(known))
                fresh = words.dictionary.take(pa.array(new))
                ids, bounds = self._encode_words(fresh)
                known[new] = len(self.words) + np.arange(len(new))
                self.words = pa.concat_arrays([self.words, fresh.cast(pa.large_string())])
                self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
                self.ids = np.concatenate([self.ids, ids])
            ids, bounds = gather(self.ids, self.bounds, known[words.indices.to_numpy()])
            yield first, ids, bounds[lists - lists[0]]


def gather(values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists ``chosen`` of a list column given as values and bounds, in a row, with their own bounds."""
    lengths = (bounds[1:] - bounds[:-1])[chosen]
    out = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(bounds[chosen] - out[:-1], lengths) + np.arange(out[-1])], out
