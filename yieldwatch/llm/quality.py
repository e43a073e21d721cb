"""Text quality, by logistic regression on hashed word n-grams.

Words are runs of letters and digits, and runs of other marks; a word that repeats
the one before it is replaced by a repeat mark, so that stuttering text looks
alike in every vocabulary.  Single words and pairs are hashed into a fixed
table of weights.  The weights are trained one text at a time with
follow-the-regularised-leader updates, which keep most of them at exactly 0, and
a text's score is the sparse dot product of its n-gram shares with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.tables import held_out, training_sample
from yieldwatch.llm.words import mix, separators, words_of

BUCKETS = 1 << 20
THRESHOLD = 0.3
# How strongly a text's n-gram shares count.
SCALE = 20.0

_SPACE = separators(r"[\x00-\x20\x7F]")
_LETTER = separators(r"[0-9A-Za-z]")
_LETTER[128:] = True
_NOT_LETTER = ~_LETTER
_NOT_MARK = _LETTER | _SPACE
_REPEAT, _PAIR = np.uint64(0xA5A5A5A5A5A5A5A5), np.uint64(0x9E3779B97F4A7C15)


class QualityModel(NamedTuple):
    weights: np.ndarray
    offset: float


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, buckets, bounds)``: the n-grams of each text, repeats included."""
    for words, marks in zip(words_of(texts, _NOT_LETTER), words_of(texts, _NOT_MARK)):
        hashes = words.hashes.copy()
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])) + 1
        hashes[again] = _REPEAT
        # Both kinds in the order of the text.
        order = np.argsort(np.concatenate([words.starts, marks.starts]), kind="stable")
        every = np.concatenate([hashes, marks.hashes])[order]
        bounds = words.bounds + marks.bounds
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        # A pair for each word but a text's first, which stands for itself twice.
        before = np.concatenate([every[:1], every[:-1]])
        opening = np.concatenate([[True], text[1:] != text[:-1]])[:len(every)]
        pairs = mix(np.where(opening, every, before * _PAIR + every))
        buckets = np.column_stack([every, pairs]).ravel() & np.uint64(BUCKETS - 1)
        yield words.first, buckets.astype(np.int64), bounds * 2


def train(sample: list, epochs: int = 3, alpha: float = 0.1, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
          seed: int = 0) -> QualityModel:
    """Fit on ``(text, 0 or 1)`` rows, one text at a time."""
    texts = pa.array([t for t, _ in sample], pa.large_string())
    rows = [np.unique(buckets[bounds[i]:bounds[i + 1]], return_counts=True)
            for _, buckets, bounds in features(texts) for i in range(len(bounds) - 1)]
    good = [int(label) for _, label in sample]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            bucket, count = rows[i]
            at = np.append(bucket, BUCKETS)  # the last weight is the offset
            x = np.append(SCALE * count / max(count.sum(), 1), 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - good[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    every = weights(slice(None))
    return QualityModel(every[:-1].astype(np.float32), float(every[-1]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` with a probability for every text.

    A null or empty text has no n-grams and gets the offset's probability.
    Repeated rows are scored each for itself; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, buckets, bounds in features(batch.column(1)):
                total = np.concatenate([[0.0], np.cumsum(model.weights[buckets], dtype=np.float64)])
                share = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
                p = 1 / (1 + np.exp(-np.clip(SCALE * share + model.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(p)), pa.array(p)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def quality_report(docs: DataFrame, labels: DataFrame, fold: tuple[int, int] = (5, 0), max_rows: int = 3000,
                   max_chars: int = 24_000_000, threshold: float = THRESHOLD) -> DataFrame:
    """Learn from a bounded sample of labelled texts outside the held-out share, then score every text.

    Without labels of both kinds nothing can be learned and every score is 0.5.
    """
    held = held_out("doc_id", *fold).alias("held_out")
    sample = training_sample(docs, labels, "doc_id", "text", "quality", fold, max_rows, max_chars)
    if len({label for _, label in sample}) < 2:
        return docs.select("doc_id", held, F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    return score_quality(docs, train(sample)).select(
        "doc_id", held, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
