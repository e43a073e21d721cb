"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.tables import keep, release

# A graph of at most so many edges has its smallest neighbours sent to every task, a few MB.
LISTED_EDGES = 100_000


def _large_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(F.broadcast(least) if few else least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(F.broadcast(least) if few else least, "u")
    moved = F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))
    return linked.select(F.inline(moved)).where("u != v")


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex that has an edge; the component is its smallest vertex.

    ``edges`` has two id columns of any names; loops, nulls, repeats and either
    direction are fine.  Alternating star steps turn each component into one
    star around its smallest vertex within a number of rounds that grows with
    the logarithm of its size.  No vertex's neighbours are ever gathered in one
    row, and each round's edges are written out.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    before = None
    while True:
        edges = keep(edges, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        few = now[0] <= LISTED_EDGES
        linked = _large_star(edges, few)
        # Few edges are sooner linked twice than shuffled once more.
        edges = _small_star(linked if few else linked.distinct(), few).distinct()
        release(edges.sparkSession)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
