"""Vector groups against all pairs."""

from __future__ import annotations

import numpy as np

from yieldwatch.llm.embeddings import near_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = []
    for size in [1] * 150 + [2] * 40 + [3, 5, 8, 120]:
        centre = rng.normal(size=24)
        vectors += [(centre + rng.normal(size=24) * 0.04 * np.linalg.norm(centre) / 5) * rng.uniform(0.1, 9) for _ in range(size)]
    order = rng.permutation(len(vectors))
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(order, vectors)]
    unit = np.stack([np.array(v) / np.linalg.norm(v) for _, v in sorted(rows)])
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    odd = [(1000, None), (1001, []), (1002, [0.0] * 24), (1003, [1.0] * 23 + [float("nan")]), (1004, [1.0, None] * 12),
           (1005, [float("inf")] * 24), (1006, [1.0, 2.0]), (1007, [2.0, 4.0])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(
        [(*r, 1, "x") for r in rows + odd], "vec_id long, embedding array<double>, id int, unit string")).collect()}
    assert len(found) == len(rows) + len(odd)
    assert [found[i].n_links for i in range(len(rows))] == links.tolist()
    for i in range(len(rows)):
        least = min(np.flatnonzero(unit[i] @ unit.T >= 0.9))
        assert found[i].component_id <= least and found[i].kept == (found[i].component_id == i)
    assert [(found[i].n_links, found[i].component_id) for i in range(1000, 1008)] == [
        *[(0, i) for i in range(1000, 1006)], (1, 1006), (1, 1006)]


def test_recall_holds_when_the_table_outgrows_the_window(spark):
    rng = np.random.default_rng(2)
    one, other = rng.normal(size=(2, 6000, 32))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    rows = np.concatenate([one, 0.901 * one + np.sqrt(1 - 0.901 ** 2) * other])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<float>")
    # A small window stands for a table many times larger.
    linked = near_vectors(table, neighbours=4).where("n_links > 0").count()
    assert linked >= 0.98 * len(rows)


def test_a_vector_between_two_others_joins_both(spark):
    turns = np.radians([0, 50, 25])
    table = spark.createDataFrame([(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in enumerate(turns)],
                                  "vec_id long, embedding array<double>")
    # Without planes the one pass is in the order of the ids.
    found = near_vectors(table, passes=1, planes=0).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(1, 0), (1, 0), (2, 0)]


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
