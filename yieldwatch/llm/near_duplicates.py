"""Documents that share most of their word n-grams, joined through PartEnum signatures.

Two sets of similar size whose Jaccard similarity reaches the limit differ in a bounded number
``k`` of elements.  PartEnum cuts the element domain into more parts than ``k``
differences can spoil.  Small sets have ``(k + 1) / 2`` large parts, one of which holds at most
one difference, and three small parts in each, two of which then agree: their
signatures are the contents of every two small parts of a large one.  Large sets have ``k + 1`` parts, one
of which agrees as a whole.  So every similar pair shares a signature.

Most documents have no similar partner, and the join finds that out early.  A
partner must hold at least the limit's share of a document's elements, so a
document with too many elements that occur nowhere else is set aside before
any signature is made.  For long documents this test looks at a hash sample of
their elements, with a margin that a similar pair fails with a chance below
1e-8; all later tests are exact.

Candidate pairs are first compared by parities, a few bits per element that can rule out a pair but never a
similar one; only what they leave is compared element by element.

A signature that many documents share doesn't lead to all their pairs: each of them is compared with one
document of the bucket, and what that leaves apart is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.blocks import compare_in_blocks
from yieldwatch.llm.components import components
from yieldwatch.llm.tables import keep, release, without
from yieldwatch.llm.words import mix, ngram_hashes, separators, words_of

WORDS = 5
PERCENT = 75
# Elements that the first test looks at, at least; the share of them that may occur nowhere else.
SAMPLE, MARGIN = 64, 0.7
# Ids that may be sent to every task, about 50 MB.
LISTED_IDS = 2_000_000
# Sets with at most so many differences combine small parts; larger ones take their parts whole.
COMBINED = 40
# A block of documents compared at once holds about so many 64-bit words at most, 32 MB.
BLOCK_WORDS = 1 << 22
SPACES = separators(r"[\x20\x09-\x0D]")


def shingle_sets(texts: pa.Array, n: int = WORDS) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first, sets)``: sorted hashes of each text's distinct runs of ``n`` words, or of its one shorter run."""
    for w in words_of(texts, SPACES):
        own = [w.hashes[a:b] for a, b in zip(w.bounds[:-1], w.bounds[1:])]
        yield w.first, [np.unique(ngram_hashes(x, min(n, len(x)))) if len(x) else x for x in own]


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _level(size: float, percent: int) -> int:
    """The elements of a set of ``size`` are thinned to one in ``2 ** level``."""
    return max(0, int(np.floor(np.log2(max(size * 100 / percent / SAMPLE, 1)))))


def _sketches(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, a fingerprint of the set, and its hash sample, those to be tested first."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), n):
                samples, tested = [], []
                for s in sets:
                    # A larger partner may be thinned more: only what it keeps as well can be tested.
                    own, partner = _level(len(s), percent), _level(len(s) * 100 / percent, percent)
                    samples.append(s if not own else s[:np.searchsorted(s, np.uint64(1 << (64 - own)))])
                    tested.append(len(s) if not partner else int(np.searchsorted(s, np.uint64(1 << (64 - partner)))))
                marks = [(int(s.sum()), int(np.bitwise_xor.reduce(mix(s)))) if len(s) else (0, 0) for s in sets]
                marks = np.array(marks, dtype=np.uint64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(marks[:, 0].view(np.int64) if len(marks) == 1 else np.ascontiguousarray(marks[:, 0]).view(np.int64)),
                     pa.array(np.ascontiguousarray(marks[:, 1]).view(np.int64)), pa.array(tested, pa.int32()), _lists(samples)],
                    ["doc_id", "n_shingles", "mark_a", "mark_b", "tested", "sample"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keep(docs.mapInArrow(read, f"doc_id {kind}, n_shingles long, mark_a long, mark_b long, tested int, sample array<long>"),
                "sketches")


def _with_partners(sketches: DataFrame, percent: int) -> DataFrame:
    """One document of each distinct set that may have a similar partner, and whether its row is ``repeated``."""
    mark = F.xxhash64("n_shingles", "mark_a", "mark_b").alias("mark")
    elements = sketches.select(mark, "tested", F.posexplode("sample").alias("at", "element"))
    alone = elements.groupBy("element").agg(
        F.min("mark").alias("mark"), F.max("mark").alias("other"), F.max(F.col("at") < F.col("tested")).alias("counts"))
    alone = alone.where("mark = other and counts").groupBy("mark").agg(F.count("*").alias("alone"))
    rows = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(mark, F.col("n_shingles").alias("n"), "tested", "doc_id").agg(
        (F.count("*") > 1).alias("repeated"))
    sets = rows.groupBy("mark", "n", "tested").agg(F.min("doc_id").alias("id"), F.min_by("repeated", "doc_id").alias("repeated"))
    few = F.coalesce("alone", F.lit(0))
    return keep(sets.join(alone, "mark", "left").where(
        F.when(F.col("tested") == F.col("n"), (F.col("n") - few) * 100 >= F.col("n") * percent)
        .otherwise(few <= F.col("tested") * MARGIN)).select("id", "repeated"), "wanted")


def _full_sets(docs: DataFrame, wanted: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The wanted documents' ``(id, n, elements, parities, signatures)``, and ``(id, n, alone)`` of those that can still have a partner.

    ``alone`` counts the elements that no other document has.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), n):
                own = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(2), pa.array([len(s) for s in sets], pa.int64()), _lists(sets),
                     _lists([parities(s) for s in sets]), _lists([signatures(s, percent) for s in sets])],
                    ["id", "repeated", "n", "elements", "parities", "signatures"])

    # A list of ids that fits into memory spares the texts a shuffle; a longer one is joined as usual.
    ids = F.broadcast(wanted) if wanted.count() <= LISTED_IDS else wanted
    texts = docs.join(ids, F.col("doc_id") == F.col("id")).select("doc_id", "text", "repeated")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = keep(texts.mapInArrow(read, f"id {kind}, repeated boolean, n long, elements array<long>, "
                                       "parities array<long>, signatures array<long>"), "sets")
    # Only documents that repeat as whole rows need a shuffle to become one.
    sets = rows.where("not repeated").union(rows.where("repeated").dropDuplicates(["id"])).drop("repeated")
    single = sets.select("id", F.explode("elements").alias("e")).groupBy("e").agg(F.min("id").alias("id"), F.max("id").alias("other"))
    alone = single.where("id = other").groupBy("id").agg(F.count("*").alias("alone"))
    able = sets.select("id", "n").join(alone, "id", "left").select("id", "n", F.coalesce("alone", F.lit(0)).cast("long").alias("alone"))
    return sets, keep(able.where((F.col("n") - F.col("alone")) * 100 >= F.col("n") * percent), "able")


def size_bands(percent: int, most: int) -> np.ndarray:
    """Lower bounds of size bands so that similar sets lie in the same or in neighbouring bands."""
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array([*bounds, bounds[-1] * 100 // percent + 1, bounds[-1] * 200 // percent + 2])


def signatures(elements: np.ndarray, percent: int = PERCENT, bands: np.ndarray | None = None) -> np.ndarray:
    """PartEnum signatures of a set: one for its own size band, one for the next, where larger partners are."""
    bands = size_bands(percent, len(elements)) if bands is None else bands
    own = int(np.searchsorted(bands, len(elements), side="right")) - 1
    mixed, out = mix(elements), []
    for band in (own, own + 1):
        largest = int(bands[band + 1]) - 1
        differences = 2 * (100 - percent) * largest // (100 + percent)
        small = 3 if differences <= COMBINED else 1
        needed = differences // 2 + 1 if small == 3 else differences + 1
        # Some more parts than needed, so that empty ones, which say little, can be left out.
        parts = needed + needed // 5 + 1
        place = ((elements >> np.uint64(7)) % np.uint64(small * parts)).astype(np.int64)
        content = np.zeros(small * parts, dtype=np.uint64)
        np.add.at(content, place, mixed)
        content, count = content.reshape(parts, small), np.bincount(place, minlength=small * parts).reshape(parts, small)
        if small == 3:  # every two of the three
            content = content.sum(1, keepdims=True, dtype=np.uint64) - content
            count = count.sum(1, keepdims=True) - count
        full = count > 0
        tag = np.arange(small * parts, dtype=np.uint64).reshape(parts, small) + np.uint64(band << 40)
        every = mix(content + mix(tag + np.uint64(1)))
        # With enough parts whose signatures all have content, a partner is met in one of those.
        out.append(every[full] if full.all(1).sum() >= needed else every.ravel())
    return np.concatenate(out)


def parities(elements: np.ndarray) -> np.ndarray:
    """For each hash value, whether an odd number of elements has it: at least two bits an element, as 64-bit words.

    Each element that only one of two sets has flips one bit, so the bits in which two sets differ are never
    more than the elements in which they do.
    """
    size = max(64, 1 << int(2 * len(elements) - 1).bit_length()) if len(elements) else 64
    odd = np.bincount((elements & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _folded(parities: np.ndarray, words: int) -> np.ndarray:
    """Rows of parities as those of fewer hash values, ``words`` words long."""
    return np.bitwise_xor.reduce(parities.reshape(len(parities), -1, words), axis=1)


def _buckets(sets: DataFrame, able: DataFrame, percent: int) -> DataFrame:
    """``(a, b, crowded)``: each document with one other of every signature they share, where it can have a partner there.

    ``crowded`` pairs met in a bucket that holds more documents, which may be each other's partners.
    """
    signed = keep(sets.select("id", "signatures").join(able, "id"), "signatures")
    rows = signed.select("id", "n", "alone", F.explode("signatures").alias("signature"))
    # The document with the smallest share of elements of its own is the likeliest partner of all others.
    # One number orders them; should two documents ever share it, both are taken.
    order = F.shiftleft(F.floor(F.col("alone") * 1000 / F.col("n")), 53) + F.shiftrightunsigned(F.xxhash64("id"), 11)
    hubs = rows.groupBy("signature").agg(F.min(order).alias("hub"), F.min("n").alias("least"), F.count("*").alias("size"))
    shared = F.col("n") - F.col("alone")
    possible = shared * 100 >= (F.col("alone") + F.greatest("least", shared)) * percent
    met = rows.join(hubs.where("size > 1"), "signature").where(possible & (order != F.col("hub")))
    named = able.select(order.alias("hub"), F.col("id").alias("a"))
    pairs = met.groupBy("hub", F.col("id").alias("b")).agg(F.max(F.col("size") > 2).alias("crowded")).join(named, "hub")
    return keep(pairs.select("a", "b", "crowded"), "candidates")


def _may_be_similar(a: np.ndarray, b: np.ndarray, sizes: int, percent: int) -> bool:
    """False only for sets, given by their parities, that are too different; ``sizes`` is the sum of theirs."""
    words = min(len(a), len(b))
    differ = np.bitwise_count(_folded(a[None], words) ^ _folded(b[None], words)).sum(dtype=np.int64)
    return differ * (100 + percent) <= sizes * (100 - percent)


def _similar(a: np.ndarray, b: np.ndarray, sizes: int, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < max(len(a), len(b)) * percent:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both * 100 >= (sizes - both) * percent


def _passing(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[np.ndarray, np.ndarray, int, int], bool],
             percent: int, name: str) -> DataFrame:
    """The pairs whose lists in ``column`` pass the test."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right, sizes = batch.column(2), batch.column(3), batch.column(4).to_pylist()
            good = [test(left[i].values.to_numpy().view(np.uint64), right[i].values.to_numpy().view(np.uint64), sizes[i], percent)
                    for i in range(len(batch))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    first = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col(column).alias("left"))
    second = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col(column).alias("right"))
    kind = sets.schema["id"].dataType.simpleString()
    both = pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "left", "right", F.expr("n_a + n_b"))
    return keep(both.mapInArrow(check, f"a {kind}, b {kind}"), name)


def _by_width(lists: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(places, matrix)`` of the lists of each length."""
    lists = lists.combine_chunks()
    widths = lists.value_lengths().to_numpy()
    places = [np.flatnonzero(widths == w) for w in np.unique(widths)]
    return [(at, lists.take(pa.array(at)).flatten().to_numpy().view(np.uint64).reshape(len(at), -1)) for at in places]


def _remaining(candidates: DataFrame, joined: DataFrame, sets: DataFrame, able: DataFrame, percent: int) -> DataFrame:
    """Links between the components in ``joined`` that meet in buckets.

    Buckets of two are settled.  Documents that met in larger ones form clusters, and
    those outside the largest component of their cluster are
    compared with the whole cluster, unless both are already in one component.
    Their parities are compared first, so only documents that may have such a link send their elements.
    """
    joined = joined.withColumnRenamed("component", "group")
    members = components(candidates.where("crowded").select("a", "b")).withColumnRenamed("component", "cluster").join(joined, "id", "left")
    members = keep(members.select("id", "cluster", F.coalesce("group", "id").alias("group")), "clusters")
    sizes = members.groupBy("cluster", "group").agg(F.count("*").alias("size")).groupBy("cluster").agg(
        F.max_by("group", F.struct("size", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    apart = keep(members.join(sizes, "cluster").join(able, "id").select("id", "cluster", "group", "largest", "n", "alone"), "apart")

    def promising(some: pa.Table, every: pa.Table) -> pa.Table:
        """The ids on either side that may have a link to the other."""
        asks, asked = np.zeros(len(some), bool), np.zeros(len(every), bool)
        n, alone, group = (every[c].to_numpy() for c in ("n", "alone", "group"))
        own_n, own_alone, own_group = (some[c].to_numpy() for c in ("n", "alone", "group"))
        for own_places, own in _by_width(some["parities"]):
            for places, others in _by_width(every["parities"]):
                words = min(own.shape[1], others.shape[1])
                theirs = _folded(others, words)
                for i, bits in zip(own_places, _folded(own, words)):
                    shared = np.minimum(own_n[i] - own_alone[i], n[places] - alone[places])
                    fits = (group[places] != own_group[i]) & (shared * 100 >= (own_n[i] + n[places] - shared) * percent)
                    at = np.flatnonzero(fits)
                    differ = np.bitwise_count(theirs[at] ^ bits).sum(1, dtype=np.int64)
                    at = at[differ * (100 + percent) <= (own_n[i] + n[places[at]]) * (100 - percent)]
                    asks[i] |= len(at) > 0
                    asked[places[at]] = True
        ids = pa.concat_arrays([some["id"].filter(pa.array(asks)).combine_chunks(), every["id"].filter(pa.array(asked)).combine_chunks()])
        return pa.table({"id": ids, "asks": pa.array(np.arange(len(ids)) < asks.sum())})

    kind = sets.schema["id"].dataType.simpleString()
    # The blocks are counted and then dealt on either side; written first, the rows are joined only once.
    marked = keep(apart.join(sets.select("id", "parities"), "id"), "marked")
    found = compare_in_blocks(marked.where("group != largest"), marked, "cluster", promising, f"id {kind}, asks boolean",
                              weight=F.size("parities"), most=BLOCK_WORDS)
    roles = found.groupBy("id").agg(F.max("asks").alias("asks"), F.max(~F.col("asks")).alias("asked"))
    apart = keep(keep(roles.join(apart, "id"), "promising").join(sets.select("id", "elements"), "id"), "compared")

    def compare(some: pa.Table, every: pa.Table) -> pa.Table:
        out = []
        if len(some) and len(every):
            other, theirs = every["elements"].combine_chunks(), every["group"].to_numpy()
            sizes = np.diff(other.offsets.to_numpy())
            order = np.argsort(other.flatten().to_numpy(), kind="stable")
            element, owner = other.flatten().to_numpy()[order], np.repeat(np.arange(len(every)), sizes)[order]
            ids = every["id"].to_pylist()
            alone = every["alone"].to_numpy()
            for id_, group, single, own in zip(*(some[c].to_pylist() for c in ("id", "group", "alone")), some["elements"]):
                own = own.values.to_numpy()
                shared = np.minimum(len(own) - single, sizes - alone)
                fits = (theirs != group) & (shared * 100 >= (len(own) + sizes - shared) * percent)
                if not fits.any():
                    continue
                start, end = np.searchsorted(element, own), np.searchsorted(element, own, side="right")
                hits = np.repeat(start - np.cumsum(end - start) + (end - start), end - start) + np.arange((end - start).sum())
                both = np.bincount(owner[hits], minlength=len(every))
                linked = np.flatnonzero(fits & (both * 100 >= (len(own) + sizes - both) * percent))
                # One link to each component is enough.
                _, one = np.unique(theirs[linked], return_index=True)
                out += [(id_, ids[i]) for i in linked[one]]
        kind = every.schema.field("id").type
        return pa.table({"a": pa.array([a for a, _ in out], kind), "b": pa.array([b for _, b in out], kind)})

    return keep(compare_in_blocks(apart.where("asks"), apart.where("asked"), "cluster", compare, f"a {kind}, b {kind}",
                                  weight=F.col("n"), most=BLOCK_WORDS), "late-links")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents link when their shared runs of ``words`` words are at least ``percent`` of
    all their runs; ``component_id`` is the smallest id that links lead to.  Texts
    that are null or have no words have an empty set and stand alone.  Ids must
    be unique apart from rows that repeat as a whole, which get the same
    result; a row without an id joins no component but that of equal texts.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sketches = _sketches(rows, words, percent)
    wanted = _with_partners(sketches, percent)
    release(docs.sparkSession)
    sets, able = _full_sets(rows, wanted, words, percent)
    release(docs.sparkSession)
    candidates = _buckets(sets, able, percent)
    release(docs.sparkSession)
    likely = _passing(candidates, sets, "parities", _may_be_similar, percent, "likely")
    links = _passing(likely, sets, "elements", _similar, percent, "links")
    release(docs.sparkSession)
    joined = components(links)
    late = _remaining(candidates, joined, sets, able, percent)
    release(docs.sparkSession)
    # The components found so far are stars already, so few rounds are left.
    joined = components(joined.union(late))
    mark = ["n_shingles", "mark_a", "mark_b"]
    equal = sketches.where("n_shingles > 0").groupBy(*mark).agg(F.min("doc_id").alias("id"))
    groups = equal.join(joined, "id", "left").select(*mark, F.coalesce("component", "id").alias("component"))
    return sketches.select("doc_id", *mark).join(groups, mark, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group of near-duplicates."""
    groups = near_duplicates(docs, **options)
    return without(docs, groups.where("doc_id != component_id").select("doc_id"), options.get("id_col", "doc_id"))
