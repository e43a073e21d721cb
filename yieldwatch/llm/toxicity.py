"""Toxic texts, by averaged subword embeddings under a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so an unseen
misspelling shares most of its parts with the word it stands for.  A passage's
vector is the mean over its words, and a softmax layer turns it into a probability; vectors and
layer are trained together.  A text is as toxic as its worst passage, which
keeps a few insults from drowning in a long text.  Labels belong to whole
texts, so training takes the worst passage of a toxic text for its example.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.tables import held_out, training_sample
from yieldwatch.llm.words import WordValues, code_points, letter_hashes

SIZES = (3, 4, 5)      # characters of an n-gram, the spaces around a word included
BUCKETS = 1 << 18
WIDTH = 8
PASSAGE = 6            # words
THRESHOLD = 0.3


class ToxicityModel(NamedTuple):
    part_scores: np.ndarray  # by n-gram bucket: its vector times the softmax layer, toxic minus clean
    slope: float             # from a text's worst passage to its log odds
    offset: float


def _parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's n-grams and their bounds; a word without letters has none."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    points, since = code_points(plain)
    word = np.cumsum(points == 32) - 1
    word = np.where(points == 32, word - 1, word)
    found = [(word[at], letter_hashes(points, n)[at]) for n in SIZES for at in [np.flatnonzero(since >= n - 1)]]
    owner, parts = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return (parts[order] & np.uint64(BUCKETS - 1)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(words) + 1))


def _means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    sizes = np.maximum(np.diff(bounds), 1)
    return (total[bounds[1:]] - total[bounds[:-1]]) / (sizes if values.ndim == 1 else sizes[:, None])


def worst_passages(scores: np.ndarray, bounds: np.ndarray, passage: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """The highest mean over ``passage`` words in a row in each text, and where it starts; a shorter text is one passage."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    start = np.arange(len(scores))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = np.minimum(start + passage, bounds[1:][text])
    mean = (total[end] - total[start]) / (end - start)
    mean[(end - start < passage) & (start > bounds[:-1][text])] = -np.inf
    best, at = np.zeros(len(bounds) - 1), np.full(len(bounds) - 1, -1)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        best[full] = np.maximum.reduceat(mean, bounds[:-1][full])
        top = np.flatnonzero(mean == best[text])
        at[text[top[::-1]]] = top[::-1]
    return best, at


def train(sample: list, epochs: int = 18, rate: float = 0.2, seed: int = 0) -> ToxicityModel:
    """Fit on ``(text, 0 or 1)`` rows; vectors and softmax layer take every step together."""
    rng = np.random.default_rng(seed)
    split = pc.ascii_split_whitespace(pa.array([t for t, _ in sample], pa.large_string()))
    bounds, words = split.offsets.to_numpy().astype(np.int64), split.flatten().dictionary_encode()
    toxic, word = np.array([int(l) for _, l in sample]), words.indices.to_numpy()
    parts, part_bounds = _parts(words.dictionary)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    layer = rng.normal(0, 0.3, (WIDTH, 2))
    # Squared gradients so far: parts that are seen often take smaller steps.
    vector_steps, layer_steps = np.full(BUCKETS, 1e-8), np.full(layer.shape, 1e-8)
    has_words = np.flatnonzero(np.diff(bounds))
    for epoch in range(epochs):
        scores = _means((vectors @ (layer[:, 1] - layer[:, 0]))[parts], part_bounds)[word]
        worst = worst_passages(scores, bounds)[1][has_words]
        anywhere = rng.integers(bounds[:-1][has_words], np.maximum(bounds[1:][has_words] - PASSAGE, bounds[:-1][has_words]) + 1)
        # The first epochs see toxic texts all over, to find out which passages are the toxic ones.
        start = np.concatenate([anywhere if epoch < epochs // 3 else worst, np.where(toxic[has_words], worst, anywhere)])
        text = np.concatenate([has_words, has_words])
        order = rng.permutation(len(start))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            at = start[batch][:, None] + np.arange(PASSAGE)
            inside = at < bounds[1:][text[batch]][:, None]
            chosen = word[np.minimum(at, len(word) - 1)]
            share = inside / inside.sum(1, keepdims=True)
            row, column = np.nonzero(inside)
            w = chosen[row, column]
            length = part_bounds[w + 1] - part_bounds[w]
            ends = np.cumsum(length)
            piece = parts[np.repeat(part_bounds[w] - ends + length, length) + np.arange(length.sum())]
            owner = np.repeat(row, length)
            weight = np.repeat(share[row, column] / np.maximum(length, 1), length)
            mean = np.column_stack([np.bincount(owner, vectors[piece, d] * weight, len(batch)) for d in range(WIDTH)])
            logits = mean @ layer
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), toxic[text[batch]]] -= 1
            seen, place = np.unique(piece, return_inverse=True)
            change = (p @ layer.T)[owner] * weight[:, None]
            change = np.column_stack([np.bincount(place, change[:, d], len(seen)) for d in range(WIDTH)])
            vector_steps[seen] += (change ** 2).mean(1)
            vectors[seen] -= rate * change / np.sqrt(vector_steps[seen])[:, None]
            change = mean.T @ p
            layer_steps += change ** 2
            layer -= rate * change / np.sqrt(layer_steps)
    part_scores = vectors @ (layer[:, 1] - layer[:, 0])
    best = worst_passages(_means(part_scores[parts], part_bounds)[word], bounds)[0]
    return ToxicityModel(part_scores.astype(np.float32), *_log_odds(best, toxic))


def _log_odds(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton's steps, lightly held back where the classes part cleanly."""
    inputs, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        hessian = inputs.T @ (inputs * (p * (1 - p))[:, None]) + penalty * np.eye(2)
        beta -= np.linalg.solve(hessian, inputs.T @ (p - y) + penalty * beta)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` with a probability for every text.

    Null and empty texts, and texts without letters, score as a passage of no
    weight.  Repeated rows are scored each for itself; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value

        def compute(words: pa.Array) -> np.ndarray:
            block = 1 << 15
            found = [_means(model.part_scores[parts], bounds) for i in range(0, len(words), block)
                     for parts, bounds in [_parts(words.slice(i, block))]]
            return np.concatenate([*found, np.zeros(0)])

        known = WordValues(compute)
        for batch in batches:
            for first, values, bounds in known.of(batch.column(1)):
                best = worst_passages(values, bounds)[0]
                p = 1 / (1 + np.exp(-np.clip(model.slope * best + model.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(p)), pa.array(p)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame, fold: tuple[int, int] = (4, 2), max_rows: int = 2000,
                    max_chars: int = 16_000_000, threshold: float = THRESHOLD) -> DataFrame:
    """Learn from a bounded sample of labelled texts outside the held-out share, then score every text.

    Without labels of both kinds nothing can be learned and every score is 0.
    """
    held = held_out("doc_id", *fold).alias("held_out")
    sample = training_sample(docs, labels, "doc_id", "text", "toxic", fold, max_rows, max_chars)
    if len({label for _, label in sample}) < 2:
        return docs.select("doc_id", held, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    return score_toxicity(docs, train(sample)).select(
        "doc_id", held, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
