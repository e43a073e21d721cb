"""Benchmark passages in training texts, found through a distributed positional index.

The index stores postings of training words: which word stands where in which
document.  A passage of ``window`` benchmark words, even with a word changed here and there,
can only occur where nearly all words are benchmark words, so only such runs are
stored.  For every half passage the word with the shortest posting list is the anchor; its postings, shifted by the anchor's
offset in the item, are the places where the item can start.  There the item's
words are laid over the stored run, and stretches of ``window`` equal words are
exact matches.  Several anchors of an item at nearly the same shift, without an exact match, are
a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldwatch.llm.tables import keep
from yieldwatch.llm.words import separators, words_of

WINDOW = 10
WORD_BREAKS = separators(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
# ``A``-``Z`` are letters here: they are lower-cased before words are taken.
WORD_BREAKS[65:91] = False
# Slots of the filter that tells possible benchmark words from others: 2 MB at any size.
FILTER_SLOTS = 1 << 24
# One word in so many may be none of the benchmark's inside a run.
FOREIGN = 5


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


def benchmark_words(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item, item_id, terms)`` of items with a word; ``item`` tells texts under one id apart."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(2), WORD_BREAKS):
                rows = batch.slice(w.first, len(w.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), _lists(w.hashes.view(np.int64), w.bounds, pa.int64())],
                    ["item", "item_id", "terms"])

    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = items.select(F.xxhash64(name, text).alias("item"), name.alias("item_id"), text.alias("text")).distinct()
    return rows.mapInArrow(read, "item long, item_id string, terms array<long>").where("size(terms) > 0")


def _word_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of the slots that benchmark words fall into; other words in those slots do no harm."""
    slots = items.select(F.explode("terms").alias("t")).select(F.pmod("t", F.lit(FILTER_SLOTS)).cast("int").alias("s"))
    bits = np.zeros(FILTER_SLOTS // 8, dtype=np.uint8)
    for (s,) in slots.distinct().toLocalIterator():
        bits[s >> 3] |= 1 << (s & 7)
    return bits


def positional_index(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(row, doc_id, n_words, starts, lengths, terms)``: each document's runs of mostly benchmark words.

    Run ``i`` begins at word ``starts[i]``; the runs' word hashes follow each
    other in ``terms``.  Shorter items shorten the runs that are kept.
    """
    shortest = items.agg(F.min(F.least(F.size("terms"), F.lit(window)))).first()[0] or window
    bits = docs.sparkSession.sparkContext.broadcast(_word_filter(items))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1), WORD_BREAKS):
                slot = w.hashes & np.uint64(FILTER_SLOTS - 1)
                # A text's last word ends its run: each text gets a gap after it.
                gap = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
                hit = np.full(len(slot) + len(w.bounds) + 1, -shortest)
                hit[np.arange(len(slot)) + gap + 1] = bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                total = np.concatenate([[0], np.cumsum(hit)])
                dense = (total[shortest:] - total[:-shortest] >= shortest - shortest // FOREIGN).astype(np.int64)
                cover = np.zeros(len(hit) + 1, dtype=np.int64)
                cover[:len(dense)] += dense
                cover[shortest:shortest + len(dense)] -= dense[:len(cover) - shortest]
                edge = np.diff((np.cumsum(cover) > 0).astype(np.int8))
                start, end = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
                length = end - start
                text = np.searchsorted(w.bounds[1:] + np.arange(1, len(w.bounds)), start - 1, side="right")
                start = start - 1 - text
                runs = np.searchsorted(text, np.arange(len(w.bounds)))
                sums = np.concatenate([[0], np.cumsum(length)])
                terms = w.hashes[np.repeat(start - sums[:-1], length) + np.arange(sums[-1])].view(np.int64)
                rows = batch.slice(w.first, len(w.bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(w.bounds)), _lists(start - w.bounds[text], runs, pa.int32()),
                     _lists(length, runs, pa.int32()), _lists(terms, sums[runs], pa.int64())],
                    ["doc_id", "n_words", "starts", "lengths", "terms"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(read, f"doc_id {kind}, n_words long, starts array<int>, lengths array<int>, terms array<long>")
    return keep(found.withColumn("row", F.monotonically_increasing_id()), "postings")


def _anchors(items: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """``(term, item, at)``: of each half window of an item, the word with the fewest postings."""
    lengths = postings.groupBy("term").agg(F.count("*").alias("n"))
    words = items.select("item", F.posexplode("terms").alias("at", "term"))
    counted = words.join(lengths, "term").groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("at", "n", "term"))).alias("words"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, size, words in zip(*(c.to_pylist() for c in batch.columns)):
                n, term = np.full(size, -1), np.zeros(size, np.int64)
                for w in words:
                    n[w["at"]], term[w["at"]] = w["n"], w["term"]
                views = np.lib.stride_tricks.sliding_window_view(n, min(max(window // 2, 1), size))
                views = views[(views >= 0).all(1)], np.flatnonzero((views >= 0).all(1))
                out += [(int(term[at]), item, int(at)) for at in np.unique(views[0].argmin(1) + views[1])] if len(views[1]) else []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32()))],
                                                 ["term", "item", "at"])

    sized = items.select("item", F.size("terms").alias("size")).join(counted, "item").select("item", "size", "words")
    return sized.mapInArrow(choose, "term long, item long, at int")


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 8,
                  near_anchors: int = 3) -> DataFrame:
    """``(row, item_id, start, end, exact)``: stretches of document words that repeat benchmark passages.

    Exact matches are maximal stretches of at least ``window`` words equal to the item's (all of a
    shorter item).  A proximity match, with ``exact`` false, has ``near_anchors`` or more of an item's anchors whose
    shifts differ by less than ``slack`` words; its bounds are those of the anchors.
    """
    runs = index.where("size(starts) > 0").select("row", "terms", F.explode(F.expr(
        "transform(starts, (s, i) -> struct(s as start, lengths[i] as length, "
        "aggregate(slice(lengths, 1, i), 0, (a, x) -> a + x) as skip))")).alias("r"))
    runs = keep(runs.select("row", F.col("r.start").alias("run"), F.expr("slice(terms, r.skip + 1, r.length)").alias("words")), "runs")
    postings = runs.select("row", "run", F.posexplode("words").alias("pos", "term"))
    anchors = keep(_anchors(items, postings, window), "anchors")
    shifts = postings.join(anchors, "term").select("row", "run", "item", (F.col("pos") - F.col("at")).alias("shift"), "pos", "at")
    shifts = keep(shifts, "shifts")
    # An item's words are laid over the run once for each distinct shift.  A whole window has an anchor in
    # each of its halves, so one anchor alone is enough only for items shorter than that.
    needed = items.select("item", F.when(F.size("terms") >= max(window, 2), min(window, 2)).otherwise(1).alias("needed"))
    places = shifts.groupBy("row", "run", "item", "shift").agg(F.count("*").alias("n")).join(needed, "item").where("n >= needed")
    places = places.groupBy("row", "run", "item").agg(F.collect_list("shift").alias("shifts"))
    laid = places.join(runs, ["row", "run"]).join(items.select("item", "item_id", F.col("terms").alias("phrase")), "item")

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for k in range(len(batch)):
                row, run, item_id = (batch.column(c)[k].as_py() for c in range(3))
                words, phrase, at = (batch.column(c)[k].values.to_numpy() for c in (3, 4, 5))
                least = min(window, len(phrase))
                for shift in at.tolist():
                    low, high = max(shift, 0), min(shift + len(phrase), len(words))
                    same = np.zeros(high - low + 2, dtype=np.int8)
                    same[1:-1] = words[low:high] == phrase[low - shift:high - shift]
                    edge = np.diff(same)
                    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
                        if b - a >= least:
                            out.append((row, item_id, run + low + int(a), run + low + int(b), True))
            if out:
                kinds = pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                                 ["row", "item_id", "start", "end", "exact"])

    exact = keep(laid.select("row", "run", "item_id", "words", "phrase", "shifts").mapInArrow(
        lay, "row long, item_id string, start int, end int, exact boolean"), "passages")
    near = shifts.groupBy("row", "item", (F.col("run") + F.col("shift")).alias("line")).agg(
        F.collect_set(F.struct("at", (F.col("run") + F.col("pos")).alias("place"))).alias("hits"))
    close = Window.partitionBy("row", "item").orderBy("line").rangeBetween(0, slack - 1)
    near = near.select("row", "item", F.flatten(F.collect_list("hits").over(close)).alias("hits"))
    # A document word that stands for several anchors counts once.
    near = near.select("row", "item", F.array_min("hits.place").alias("start"), (F.array_max("hits.place") + 1).alias("end"), F.least(
        F.size(F.array_distinct("hits.at")), F.size(F.array_distinct("hits.place"))).alias("n"))
    near = near.where(F.col("n") >= near_anchors).join(items.select("item", "item_id"), "item").join(
        exact.select("row", "item_id").distinct(), ["row", "item_id"], "left_anti")
    return exact.union(near.select("row", "item_id", F.col("start").cast("int"), F.col("end").cast("int"), F.lit(False)))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from.

    Null texts have no words and match nothing, nor do items without words; a null item id counts as an empty one;
    repeated documents are judged each for itself.  With an empty benchmark every document is clean.
    """
    items = keep(benchmark_words(benchmark), "benchmark")
    index = positional_index(docs, items, window, id_col, text_col)
    found = find_passages(index, items, window)
    # Stretches sorted by start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("start", "end")))),
        F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["to"], s["end"]).alias("to"),
                              (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["to"]))).alias("n")),
        lambda a: a["n"])
    per_row = found.groupBy("row").agg(
        covered.alias("n_hit"), F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.countDistinct(F.when(~F.col("exact"), F.col("item_id"))).alias("n_near"))
    none = F.array().cast("array<string>")
    items_found = F.coalesce("items", none)
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return index.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).alias("n_near_items"))
