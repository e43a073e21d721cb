"""Small corpora that the tests make up."""

from __future__ import annotations

import random


def words(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, text: list[str], edits: int) -> list[str]:
    text = list(text)
    for _ in range(edits):
        text[rng.randrange(len(text))] = f"e{rng.randrange(10**9)}"
    return text


def documents(spark, rows, schema: str = "doc_id long, text string, source string, lang string"):
    """A table with columns that clash with the operators' own names."""
    width = len(schema.split(","))
    filled = [(*row, *[None] * (width - len(row)), "x", 7, "y") for row in rows]
    return spark.createDataFrame(filled, f"{schema}, id string, n_shingles int, _id string")
