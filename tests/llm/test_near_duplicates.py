"""Near-duplicate groups against all pairs, and the signatures' promise."""

from __future__ import annotations

import random
import re

import numpy as np

from tests.llm.texts import documents, edited, words
from yieldwatch.llm import near_duplicates as operator
from yieldwatch.llm.components import components
from yieldwatch.llm.near_duplicates import near_duplicates, one_of_each, signatures


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(5, len(found))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if found else set()


def groups_by_all_pairs(rows) -> dict:
    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(rng: random.Random) -> list:
    rows, line = [], words(rng, 12)
    for size in (1, 3, 4, 5, 6, 9, 20, 60, 150, 700):
        base = words(rng, size)
        for edits in (0, 0, 1, 1, 2, 3, size // 30, size // 25, size // 20, size // 15):
            rows.append(" ".join(edited(rng, base, edits)))
    base = words(rng, 120)
    rows += [" ".join(edited(rng, base, rng.randrange(7))) for _ in range(120)]  # many near copies, some too far apart
    rows += [" ".join(line + words(rng, rng.randrange(2, 60))) for _ in range(60)]  # one line in many texts
    rows += [rows[0].upper(), "", None, "  \t\n", "É é", "é é", "  x"]
    rng.shuffle(rows)
    return [(i * 3, t) for i, t in enumerate(rows)]


def test_groups_equal_all_pairs(spark):
    rows = corpus(random.Random(5))
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(rows)


def test_groups_with_joined_ids_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(operator, "LISTED_IDS", 0)
    monkeypatch.setattr(operator, "BLOCK_WORDS", 200)
    rows = corpus(random.Random(8))
    found = near_duplicates(documents(spark, rows + rows[:40])).collect()
    assert len(found) == len(rows) + 40
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_all_pairs(rows)


def test_parities_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(4)
    ruled_out = 0
    for _ in range(500):
        union = rng.integers(0, 2**63, int(rng.integers(2, 900))).astype(np.uint64)
        low, high = np.sort(rng.integers(0, len(union) + 1, 2))
        a, b = np.unique(union[:max(high, 1)]), np.unique(union[min(low, len(union) - 1):])
        both = len(np.intersect1d(a, b))
        similar = 100 * both >= 75 * (len(a) + len(b) - both)
        possible = operator._may_be_similar(operator.parities(a), operator.parities(b), len(a) + len(b), 75)
        assert possible or not similar
        ruled_out += not possible
    assert ruled_out > 300


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, None)]
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == [
        (-1, 0, -1), (-1, 2, 1), (1, 2, 1), (1, 2, 1), (2, 0, 2)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_document_stays(spark):
    docs = documents(spark, [(5, "a b c d e f g"), (3, "a b c d e f g"), (9, "other words"), (4, None)])
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(300):
        size = int(rng.integers(1, 400))
        union = rng.integers(0, 2**63, size * 2).astype(np.uint64)
        both = int(np.ceil(size * 0.75))
        a = np.unique(union[:both + int(rng.integers(0, size - both + 1))])
        b = np.unique(np.concatenate([union[:both], union[len(a):size]]))
        if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
            assert np.intersect1d(signatures(a), signatures(b)).size, (len(a), len(b))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, (3, 3), (None, 4), (7, 1)], "a long, b long")
    found = {r.id: r.component for r in components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 1 for i in [1, 7, *range(200, 260)]}}


def test_components_are_the_same_whether_neighbours_are_sent_or_shuffled(spark, monkeypatch):
    rng = random.Random(5)
    edges = spark.createDataFrame([(rng.randrange(300), rng.randrange(300)) for _ in range(200)], "a long, b long")
    sent = sorted(components(edges).collect())
    monkeypatch.setattr("yieldwatch.llm.components.LISTED_EDGES", 0)
    assert sorted(components(edges).collect()) == sent


def test_a_round_over_few_edges_needs_three_shuffles(spark):
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    edges = spark.createDataFrame([(1, i) for i in range(2, 60)], "a long, b long")
    context = spark.sparkContext
    context.setJobGroup("one-round", "components of a star")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        components(edges)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("one-round") for s in tracker.getJobInfo(job).stageIds}
    # One shuffle makes the edges distinct, three are those of the round that finds a star unchanged.
    # Each has 32 tasks that read it; those that read files are fewer.
    assert sum(s.numCompletedTasks for s in map(tracker.getStageInfo, stages) if s) < 6 * 32
