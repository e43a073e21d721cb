"""The language of a text, by character language models with interpolated Kneser-Ney smoothing.

One model per language predicts each letter of a word from the letters before
it.  The n-grams of all models lie in sorted arrays of hashes with one column of
probabilities per language, so a lookup is a binary search that serves every
model at once.  The lowest cross-entropy per character wins.  A text is rejected if
every language predicts it far worse than texts of its own that it wasn't trained on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch.llm.tables import MAX_LABELS, held_out, keep
from yieldwatch.llm.words import WordValues, chunks, code_points, letter_hashes, letter_runs, sums, utf8

ORDER = 4
DISCOUNT = 0.75
# A cross-entropy this many standard deviations above that of a language's own unseen texts is too high.
REJECT_SIGMAS = 8.0
# Fewer texts than this don't tell how far a language's texts differ.
ENOUGH = 20
# Characters of evidence that count towards the score.
EVIDENCE = 40
UNKNOWN = "und"
# What is summed over judged texts.
SUMS = ["texts", "chars", "cost", "squares"]


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: list[np.ndarray]     # by order: sorted hashes
    logs: list[np.ndarray]      # by order: log probability of the last letter, a column per language
    backoff: list[np.ndarray]   # by order: log weight of the next shorter context where this n-gram is the context
    mean: np.ndarray            # cross-entropy of unseen texts
    spread: np.ndarray          # standard deviation over texts
    noise: np.ndarray           # standard deviation over characters


def train(sample: list, order: int = ORDER) -> LanguageModel:
    """Fit the models on local ``(text, language)`` rows, and their limits on texts left out of a fit."""
    texts = {language: [t for t, l in sample if l == language] for language in sorted({row[1] for row in sample})}
    halves = [pa.table({"text": pa.array([t for own in texts.values() for t in own[half::2]], pa.large_string()),
                        "lang": pa.array([l for l, own in texts.items() for _ in own[half::2]], pa.string())}) for half in (0, 1)]
    counted = [gram_counts(rows, order) for rows in halves]
    first, second = (part.group_by(["lang", "gram"]).aggregate([("count", "sum")]) for part in counted)
    both = first.join(second, ["lang", "gram"], join_type="full outer", right_suffix="_other")
    grams = pa.table([both["lang"], both["gram"], *(both[c].fill_null(0) for c in ("count_sum", "count_sum_other"))],
                     ["lang", "gram", "first", "second"])
    return _train(grams, lambda models: pa.concat_tables([judged_texts(h, m.languages, costs_of(m)) for h, m in zip(halves, models)]), order)


def _groups(rows: pa.Table) -> Iterator[tuple[str, pa.Array]]:
    """``(language, texts)`` of ``rows``, in pieces of bounded size."""
    for language in sorted(rows["lang"].unique().to_pylist()):
        texts = rows["text"].filter(pc.equal(rows["lang"], language)).combine_chunks().cast(pa.large_string())
        for first, last in chunks(utf8(texts)[1]):
            yield language, texts.slice(first, last - first)


def gram_counts(rows: pa.Table, order: int = ORDER) -> pa.Table:
    """``(lang, gram, count)``: how often each letter follows the letters before it, in the words of ``(text, lang)`` rows.

    A gram is a letter, or the space that closes a word, after the ``order - 1`` characters before it; near
    the beginning of a word it starts with the space there.  All shorter n-grams are parts of these.  A language
    always has the gram of a single space, with count 0.  A gram can have several rows.
    """
    found = [pa.table({"lang": pa.array([], pa.string()), "gram": pa.array([], pa.string()), "count": pa.array([], pa.int64())})]
    for language, texts in _groups(rows):
        values = pc.value_counts(pc.ascii_split_whitespace(texts).flatten())
        lists = letter_runs(values.field("values"))
        runs, weight = lists.flatten(), values.field("counts").to_numpy()[pc.list_parent_indices(lists).to_numpy()]
        full = pc.not_equal(runs, "")
        runs, weight = runs.filter(full), weight[full.to_numpy(zero_copy_only=False)]
        grams, counts = np.array([" "]), np.zeros(1, np.int64)
        if len(runs):
            points, since = code_points(runs)
            ends = np.flatnonzero(since > 0)
            length = np.minimum(since[ends] + 1, order)
            hashes = np.zeros(len(ends), np.uint64)
            for n in range(2, order + 1):
                hashes = np.where(length == n, letter_hashes(points, n)[ends], hashes)
            _, first, gram = np.unique(hashes, return_index=True, return_inverse=True)
            # The space that closes a word belongs to it.
            word = np.cumsum(points == 32)[ends] - 1 - (points[ends] == 32)
            at = np.arange(order)
            place = (ends - length + 1)[first, None] + at
            letters = np.where(at < length[first, None], points[np.minimum(place, len(points) - 1)], 0).astype(np.uint32)
            grams = np.append(grams, letters.view(f"<U{order}")[:, 0])
            counts = np.append(counts, np.bincount(gram, weight[word]).astype(np.int64))
        found.append(pa.table({"lang": pa.array([language] * len(grams), pa.string()), "gram": pa.array(grams, pa.string()), "count": counts}))
    return pa.concat_tables(found)


def _fit(languages: list[str], grams: list[pa.Array], weights: list[np.ndarray], order: int) -> LanguageModel:
    """The models without limits, from the grams of each language and their counts."""
    counted = []
    for own, weight in zip(grams, weights):
        own, weight = own.filter(pa.array(weight > 0)), weight[weight > 0]
        points = np.frombuffer("".join(own.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        length = pc.utf8_length(own).to_numpy().astype(np.int64)
        ends = np.cumsum(length)
        # Only a gram's last letter counts; those before it are its context.
        since = np.arange(len(points)) - np.repeat(ends - length, length)
        last = np.zeros(len(points), np.int64)
        last[ends - 1] = weight
        counted.append((points, since, last))
    grams = [np.unique(np.concatenate([np.zeros(0, np.uint64), *(letter_hashes(p, n)[s >= n - 1] for p, s, _ in counted)])) for n in range(1, order + 1)]
    # Contexts need a row of their own: the opening space is one.
    grams[0] = np.unique(np.append(grams[0], letter_hashes(np.array([32], np.uint64), 1)))
    logs = [np.zeros((len(g), len(languages)), np.float64) for g in grams]
    backoff = [np.zeros((len(g), len(languages)), np.float64) for g in grams]
    for l, (points, since, weight) in enumerate(counted):
        lower = None
        for n in range(1, order + 1):
            here = np.flatnonzero((since >= n - 1) & (weight > 0))
            gram = np.searchsorted(grams[n - 1], letter_hashes(points, n)[here])
            counts = np.bincount(gram, weight[here], len(grams[n - 1]))
            if n < order:  # inside words, how many different letters come before, not how often it occurs
                longer = np.flatnonzero((since >= n) & (weight > 0))
                _, first = np.unique(letter_hashes(points, n + 1)[longer], return_index=True)
                kinds = np.bincount(np.searchsorted(grams[n - 1], letter_hashes(points, n)[longer[first]]), minlength=len(counts))
                counts = np.where(kinds > 0, kinds, counts)
            seen, first = np.unique(gram, return_index=True)
            if n == 1:
                total = counts.sum()
                p = np.maximum(counts - DISCOUNT, 0) / max(total, 1) + DISCOUNT * len(seen) / max(total, 1) / (len(grams[0]) + 1000)
                logs[0][:, l] = np.log(np.maximum(p, 1e-9))
            else:
                ends = here[first]
                context = np.searchsorted(grams[n - 2], letter_hashes(points, n - 1)[ends - 1])
                totals = np.bincount(context, counts[seen], len(grams[n - 2]))
                kinds = np.bincount(context, minlength=len(grams[n - 2]))
                share = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1e-9), 1.0)
                backoff[n - 2][:, l] = np.log(share)
                logs[n - 1][:, l] = -np.inf
                shorter = np.exp(lower[np.searchsorted(grams[n - 2], letter_hashes(points, n - 1)[ends]), l])
                p = np.maximum(counts[seen] - DISCOUNT, 0) / totals[context] + share[context] * shorter
                logs[n - 1][seen, l] = np.log(p)
            lower = logs[n - 1]
    # Where one language lacks an n-gram that another has, its value is that of the shorter one.
    model = LanguageModel(languages, grams, logs, backoff, *np.zeros((3, len(languages))))
    for l, (points, since, _) in enumerate(counted):
        for n in range(2, order + 1):
            here = np.flatnonzero(since >= n - 1)
            gram, first = np.unique(np.searchsorted(grams[n - 1], letter_hashes(points, n)[here]), return_index=True)
            ends = here[first]
            shorter = logs[n - 2][np.searchsorted(grams[n - 2], letter_hashes(points, n - 1)[ends])]
            weight = backoff[n - 2][np.searchsorted(grams[n - 2], letter_hashes(points, n - 1)[ends - 1])]
            logs[n - 1][gram] = np.where(np.isinf(logs[n - 1][gram]), shorter + weight, logs[n - 1][gram])
    return model


def judged_texts(rows: pa.Table, languages: list[str], costs: WordValues) -> pa.Table:
    """Sums over the texts with letters of ``(text, lang)`` rows, each in the model of its own language.

    ``(lang, texts, chars, cost, squares)``: their number and characters, and the sums of cross-entropy and of its
    square over characters.  A language can have several rows.
    """
    found = {}
    for language, texts in _groups(rows):
        if language in languages:
            for _, entropy, size in entropies(texts, costs):
                own = entropy[:, languages.index(language)]
                found[language] = found.get(language, 0) + np.array([(size > 0).sum(), size.sum(), own @ size, own ** 2 @ size])
    columns = np.array([*found.values()]).reshape(-1, len(SUMS)).T
    return pa.table([pa.array(found, pa.string()), *columns], ["lang", *SUMS])


def _train(grams: pa.Table, judge: Callable[[list[LanguageModel]], pa.Table], order: int = ORDER) -> LanguageModel:
    """Fit the models on ``(lang, gram, first, second)``, the counts in either half of the texts, and set their limits.

    Each half of a language's texts is judged by a model of the other half: ``judge`` takes the model
    for the first half and that for the second, and returns the rows of ``judged_texts``.  A
    language with too few texts predicts new ones badly, so its limits are those of the
    other languages, pooled, when their counts are thinned out to as few characters.  Where no
    language has enough texts, there is no limit.
    """
    grams = grams.sort_by([("lang", "ascending"), ("gram", "ascending")]).combine_chunks()
    languages = grams["lang"].unique().to_pylist()
    parts = [grams.filter(pc.equal(grams["lang"], language)).combine_chunks() for language in languages]
    letters = [part["gram"].combine_chunks() for part in parts]
    halves = [[part[half].to_numpy() for part in parts] for half in ("first", "second")]
    totals = [int(a.sum() + b.sum()) for a, b in zip(*halves)]

    def unseen(of: list[int], chars: int | None = None) -> dict[str, np.ndarray]:
        rng, models = np.random.default_rng(0), []
        for counts in (halves[1], halves[0]):
            known = {l: counts[l] for l in of if counts[l].any()}
            if chars is not None:
                known = {l: rng.binomial(c, min(chars / c.sum(), 1)) for l, c in known.items()}
            models.append(_fit([languages[l] for l in known], [letters[l] for l in known], [*known.values()], order))
        found = {}
        for row in judge(models).to_pylist():
            found[row["lang"]] = found.get(row["lang"], 0) + np.array([row[name] for name in SUMS])
        return found

    found = unseen([*range(len(languages))])
    enough = [l for l, language in enumerate(languages) if language in found and found[language][0] >= ENOUGH]
    pooled, limits = {}, []
    for l, language in enumerate(languages):
        values = found.get(language)
        if l not in enough:
            # Rounded down to a power of two, so that languages of like size share one fit.
            chars = 1 << max(totals[l].bit_length() - 1, 0)
            if chars not in pooled:
                pooled[chars] = sum(unseen(enough, chars).values()) if enough else None
            values = pooled[chars]
        if values is None:
            limits.append((np.inf, 0.0, 0.0))
            continue
        texts, size, cost, squares = values
        variance = max(squares / size - (cost / size) ** 2, 0)
        limits.append((cost / size, np.sqrt(variance), np.sqrt(variance * size / texts)))
    mean, spread, noise = np.array(limits).reshape(-1, 3).T
    model = _fit(languages, letters, [a + b for a, b in zip(*halves)], order)
    return model._replace(mean=mean, spread=spread, noise=noise)


def word_costs(words: pa.Array, model: LanguageModel, block: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Negative log probability of each word per language, and its predicted characters."""
    cost, size = np.zeros((len(words), len(model.languages))), np.zeros(len(words), np.int64)
    for first in range(0, len(words), block):
        points, since = code_points(words.slice(first, block))
        value = np.full((len(points), len(model.languages)), np.log(1e-9), np.float32)
        context = np.full(len(points), -1)
        for n, (grams, logs) in enumerate(zip(model.grams, model.logs), 1):
            if not len(grams):
                break
            place = np.flatnonzero(since >= n - 1)
            h = letter_hashes(points, n)[place]
            at = np.minimum(np.searchsorted(grams, h), len(grams) - 1)
            found = grams[at] == h
            value[place[found]] = logs[at[found]]
            if n > 1:  # a context that was seen, but not with this letter
                missed = place[~found]
                missed = missed[context[missed - 1] >= 0]
                value[missed] += model.backoff[n - 2][context[missed - 1]]
            context = np.full(len(points), -1)
            context[place[found]] = at[found]
        ends = np.flatnonzero(points == 32)
        cost[first:first + block] = -np.add.reduceat(value[1:], ends[:-1], axis=0, dtype=np.float64)
        size[first:first + block] = np.diff(ends)
    return cost, size


def costs_of(model: LanguageModel) -> WordValues:
    """Per word: the cost in each language, then the predicted characters of its letter runs."""
    def compute(words: pa.Array) -> np.ndarray:
        lists = letter_runs(words)
        runs = lists.flatten()
        cost, size = word_costs(runs, model)
        size = np.where(pc.equal(runs, "").to_numpy(zero_copy_only=False), 0, size)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        return sums(np.column_stack([np.where(size[:, None] > 0, cost, 0), size]), bounds - bounds[0])

    return WordValues(compute)


def entropies(texts: pa.Array, costs: WordValues) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, cross-entropies per language, characters)`` of whole texts, in pieces of bounded size."""
    for first, values, bounds in costs.of(texts):
        total = sums(values, bounds)
        yield first, total[:, :-1] / np.maximum(total[:, -1:], 1), total[:, -1]


def detect_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                    sigmas: float = REJECT_SIGMAS) -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` for every text.

    ``score`` is the winner's probability against the other languages.  A text is
    rejected if it is beyond the limit of every language, not just the winner's.  One
    that is null or has no letter is ``und`` with score 0 and rejected.
    Repeated rows are judged each for itself, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        costs = costs_of(model)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for first, entropy, size in entropies(batch.column(1), costs):
                best = entropy.argmin(1)
                least = entropy[np.arange(len(best)), best]
                score = 1 / np.exp(-(entropy - least[:, None]) * np.minimum(size, EVIDENCE)[:, None]).sum(1)
                limit = model.mean + sigmas * (model.spread + model.noise / np.sqrt(np.maximum(size, 1))[:, None])
                none = size == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(best)), pa.array(names[np.where(none, -1, best)], pa.string()),
                     pa.array(np.where(none, 0.0, score)), pa.array(none | (entropy > limit).all(1))],
                    ["doc_id", "lang_pred", "score", "rejected"])
        costs.clear()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def fit_language_model(docs: DataFrame, fold: tuple[int, int] = (4, 2), max_grams: int = 1 << 20) -> LanguageModel:
    """Train on every document with a ``lang`` outside the held-out share.

    The letters of all texts are counted, and all texts take part in the limits.  Only the model has a
    bounded size: of more than ``max_grams`` different n-grams, each language keeps its most frequent ones.
    """
    kinds = docs.where("lang is not null").select("lang").distinct().limit(MAX_LABELS + 1).count()
    if kinds > MAX_LABELS:
        raise ValueError(f"lang has more than {MAX_LABELS} different values")
    # Equal texts lie in the same half, so none is judged by a model that has seen it.
    rows = docs.where(~held_out("doc_id", *fold) & F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"),
        (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("first"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            for first in (True, False):
                found = gram_counts(rows.filter(pc.equal(rows["first"], first)))
                yield from found.append_column("first", pa.array([first] * len(found), pa.bool_())).to_batches()

    def times(half: Column) -> Column:
        return F.sum(F.when(half, F.col("count")).otherwise(0))

    grams = rows.mapInArrow(count, "lang string, gram string, count long, first boolean").groupBy("lang", "gram").agg(
        times(F.col("first")).alias("first"), times(~F.col("first")).alias("second"))
    # Grams of like frequency share a level, divided further by a hash.
    level = F.floor(F.log2(F.greatest(F.col("first") + F.col("second"), F.lit(1))) * 8) * 1000 + F.pmod(F.xxhash64("gram"), F.lit(1000))
    grams = keep(grams.withColumn("level", level), "language-grams")
    above = Window.partitionBy("lang").orderBy(F.desc("level"))
    levels = grams.groupBy("lang", "level").count().withColumn("reached", F.sum("count").over(above))
    levels = levels.where(F.col("reached") <= max_grams // max(kinds, 1)).select("lang", "level")
    frequent = grams.join(levels, ["lang", "level"], "left_semi").drop("level").toArrow()
    if not len(frequent):
        raise ValueError("no labelled text to learn languages from")

    halves = [rows.where("first").drop("first"), rows.where("not first").drop("first")]

    def judge(models: list[LanguageModel]) -> pa.Table:
        return reduce(DataFrame.union, map(_judged, halves, models)).groupBy("lang").agg(
            *[F.sum(name).alias(name) for name in SUMS]).toArrow()

    return _train(frequent, judge)


def _judged(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """``judged_texts`` of every part of ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = costs_of(shared.value)
        for batch in batches:
            yield from judged_texts(pa.Table.from_batches([batch]), shared.value.languages, costs).to_batches()
        costs.clear()

    return rows.mapInArrow(judge, ", ".join(["lang string", *(f"{name} double" for name in SUMS)]))


def language_report(docs: DataFrame, fold: tuple[int, int] = (4, 2)) -> DataFrame:
    """Train on the documents' own labels, then judge every document."""
    if docs.where("lang is not null and length(text) > 0").isEmpty():
        return docs.select("doc_id", held_out("doc_id", *fold).alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    judged = detect_language(docs, fit_language_model(docs, fold))
    return judged.select("doc_id", held_out("doc_id", *fold).alias("held_out"), "lang_pred", "score", "rejected")
