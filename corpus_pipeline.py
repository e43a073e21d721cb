"""Turn a folder of raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns token pieces with their place in training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldwatch.llm.decontamination import contamination
from yieldwatch.llm.language import detect_language, fit_language_model
from yieldwatch.llm.near_duplicates import one_of_each
from yieldwatch.llm.packing import pack_documents
from yieldwatch.llm.secrets import mask_secrets
from yieldwatch.llm.tables import keep, read, without


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in none of the languages that the labelled documents are in.

    Without any labelled document, every text with a letter is kept.
    """
    if docs.where("lang is not null and length(text) > 0").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Written first: Spark then knows how few they are, and needn't shuffle the texts to leave them out.
    rejected = keep(detect_language(docs, fit_language_model(docs)).where("rejected").select("doc_id"), "rejected")
    return without(docs, rejected)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without(docs, contamination(docs, read(spark, folder, "benchmark")).where("contaminated").select("doc_id"))


def masked_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return mask_secrets(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed into training windows."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", known_languages),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_benchmarks),
    ("secrets", masked_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents; each stage's result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"stage-{name}")
    return docs
