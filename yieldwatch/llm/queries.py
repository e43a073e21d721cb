"""Jobs of ``(spark, folder)`` that run each corpus operator over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldwatch.llm import warc
from yieldwatch.llm.best_fit import pack_whole_documents
from yieldwatch.llm.decontamination import contamination
from yieldwatch.llm.embeddings import near_vectors
from yieldwatch.llm.language import language_report
from yieldwatch.llm.near_duplicates import near_duplicates
from yieldwatch.llm.packing import pack_documents
from yieldwatch.llm.quality import quality_report
from yieldwatch.llm.secrets import find_secrets, secret_digests
from yieldwatch.llm.sharding import shard_documents
from yieldwatch.llm.tables import read
from yieldwatch.llm.toxicity import toxicity_report
from yieldwatch.llm.whitening import whitened_vectors

SHARDS = 24


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return near_duplicates(read(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and how many of them are copied examples."""
    return secret_digests(find_secrets(read(spark, folder, "documents")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed in training windows with little padding."""
    return pack_documents(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    place = warc.archive_folder(spark)
    index = warc.write_archives(read(spark, folder, "pages"), place)
    return warc.read_archives(index, place, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over the shards."""
    return shard_documents(read(spark, folder, "documents"), SHARDS)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    return toxicity_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point the same way."""
    return near_vectors(read(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that name theirs."""
    return language_report(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document's text is, learned from the labelled ones."""
    return quality_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's uncorrelated components of unit variance."""
    return whitened_vectors(read(spark, folder, "embeddings"))


def best_fit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in as few sequences as best fit finds, only long documents cut."""
    return pack_whole_documents(read(spark, folder, "documents"))
