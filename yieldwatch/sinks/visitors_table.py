"""The persisted visitors table, keyed by domain and day, merged batch by batch.

A merge keeps, per ``(domain, date)``, the newest successful day fetch
(greatest ``fetched_at``, then ``response_id``) among the stored row and the
batch's candidates.  That rule is commutative and idempotent, so the table
ends the same whatever the order or repetition of batches, and an older
response can never overwrite a newer one.  Only the days a batch touches are
rewritten, with dynamic partition overwrite, after the merged rows are
checkpointed to the shared folder so the rewrite does not read the files it
replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from yieldwatch.operators.visitors import daily_site_visitors
from yieldwatch.session import ensure_checkpoint_dir
from yieldwatch.sources.ingest import write_partitioned
from yieldwatch.sources.tables import read_if_stored

VISITORS_TABLE = StructType([
    StructField("domain", StringType()),
    StructField("date", DateType()),
    StructField("visitors", LongType()),
    StructField("response_id", LongType()),
    StructField("fetched_at", TimestampType()),
])


def read_visitors_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The stored table, or None before the first merge."""
    stored = read_if_stored(spark, table_path, VISITORS_TABLE)
    return None if stored is None else stored.select(*VISITORS_TABLE.names)


def upsert_site_visitors(spark: SparkSession, table_path: str, responses: DataFrame) -> DataFrame:
    """Merge a batch of stats responses into the visitors table; return the table."""
    ensure_checkpoint_dir(spark)
    candidates = daily_site_visitors(responses).select(*VISITORS_TABLE.names)
    existing = read_visitors_table(spark, table_path)
    if existing is not None:
        touched = candidates.select("date").distinct()
        merged = existing.join(F.broadcast(touched), "date", "left_semi").select(*VISITORS_TABLE.names)
        merged = merged.unionByName(candidates)
    else:
        merged = candidates
    winners = merged.groupBy("domain", "date").agg(
        F.max_by(F.struct("visitors", "response_id", "fetched_at"), F.struct("fetched_at", "response_id")).alias("w")
    ).select("domain", "date", "w.visitors", "w.response_id", "w.fetched_at")
    write_partitioned(winners.checkpoint(), table_path, "date")
    return read_visitors_table(spark, table_path)
