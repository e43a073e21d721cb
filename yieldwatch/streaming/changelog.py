"""Streaming plumbing shared by the streaming jobs.

Each streaming job runs a Spark streaming aggregation in ``update`` mode: the
state store (checkpointed) keeps the running aggregate per key, and every
micro-batch emits the keys it changed with their new values.  A
``foreachBatch`` sink writes those rows into a changelog folder, one
sub-folder per batch id, replacing the sub-folder when a batch is replayed
after a failure.  Together with the checkpoint this gives exactly-once
results: a restart neither loses nor doubles rows.  The current table is the
newest version of each key across the changelog.

There is no watermark: rows for old days must still count whenever they
arrive, so state is kept for every key, in RocksDB, which holds it on disk
instead of in the executors' memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldwatch.sources.tables import read_if_stored


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (names matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def changelog_writer(path: str):
    """A ``foreachBatch`` function that stores each batch's updated rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def start_update_stream(aggregated: DataFrame, state_dir: str, name: str, available_now: bool = True,
                        processing_time: str | None = None):
    """Start an aggregating stream into its changelog and return the running query.

    With ``available_now`` the query processes what has arrived and stops,
    which suits scheduled runs; otherwise it keeps running on
    ``processing_time``.
    """
    # A stream takes the session's settings as it starts.
    aggregated.sparkSession.conf.set(STATE_STORE, ROCKSDB)
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(os.path.join(state_dir, name, "changelog")))
        .option("checkpointLocation", os.path.join(state_dir, name, "checkpoint"))
        .queryName(f"{name}_{os.path.basename(state_dir.rstrip('/'))}")
    )
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def run_update_stream(aggregated: DataFrame, state_dir: str, name: str):
    """Run an aggregating stream over what has arrived, and wait for it."""
    query = start_update_stream(aggregated, state_dir, name)
    query.awaitTermination()
    return query


def _newest_per_key(rows: DataFrame, keys: list[str], schema: StructType) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(
        *[F.col(f.name).cast(f.dataType) for f in schema.fields]
    )


def _latest_snapshot(spark: SparkSession, state_dir: str, name: str):
    """``(rows, batch_id)`` of the newest compacted snapshot, or ``(None, -1)``."""
    path = os.path.join(state_dir, name, "compacted")
    compacted = read_if_stored(spark, path)
    if compacted is None:
        return None, -1
    upto = compacted.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return compacted.where(F.col("upto") == upto).drop("upto"), int(upto)


def current_table(spark: SparkSession, state_dir: str, name: str, keys: list[str],
                  schema: StructType) -> DataFrame:
    """The newest version of every key: the latest snapshot plus the batches after it.

    Batch folders are partitions of the changelog, so the batches a snapshot
    already holds are pruned from the scan.
    """
    snapshot, upto = _latest_snapshot(spark, state_dir, name)
    log = read_if_stored(spark, os.path.join(state_dir, name, "changelog"))
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select(*schema.names).withColumn("batch_id", F.lit(upto).cast("bigint")))
    if log is not None:
        parts.append(log.where(F.col("batch_id") > upto).select(*schema.names, F.col("batch_id").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _newest_per_key(rows, keys, schema)


def compact(spark: SparkSession, state_dir: str, name: str, keys: list[str], schema: StructType,
            every: int = 50) -> int | None:
    """Fold the changelog into a snapshot once ``every`` batches have gathered since the last one.

    The snapshot is written under ``compacted/upto=<last batch>``; nothing is
    removed, and readers switch to the newest snapshot.  Returns the batch the
    new snapshot covers, or None when none was written.
    """
    _snapshot, upto = _latest_snapshot(spark, state_dir, name)
    log = read_if_stored(spark, os.path.join(state_dir, name, "changelog"))
    if log is None:
        return None
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None or last - upto < every:
        return None
    table = current_table(spark, state_dir, name, keys, schema)
    table.write.mode("overwrite").parquet(os.path.join(state_dir, name, "compacted", f"upto={int(last)}"))
    return int(last)
