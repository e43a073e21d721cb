"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import gc
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldwatch.session import run_dir

# Different labels that a classifier can be asked to learn.
MAX_LABELS = 1000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def keep(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back.

    Later steps start from the files, so a lost executor never makes Spark
    repeat what came before, and values such as row positions stay as they are.
    """
    path = run_dir(rows.sparkSession, f"llm-{name}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are written.

    Spark does so once the driver has collected the objects that stand for them,
    which a driver with memory to spare may put off until the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def unused(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until ``rows`` has no such column."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those whose id is in the one column of ``ids``."""
    name = unused(docs, "removed")
    return docs.join(ids.toDF(name), F.col(id_col) == F.col(name), "left_anti")


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for one of ``parts`` shares of the rows, chosen by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame | None, id_col: str, text_col: str, label: str,
                    fold: tuple[int, int], max_rows: int, max_chars: int) -> list:
    """Labelled whole texts outside the held-out share, as driver rows ``(text, label)``.

    At most ``max_rows`` rows per label and ``max_chars`` characters in all are
    taken, in the order of a hash of the id, so the sample is the same on every
    run and never outgrows the driver.  Each label has an equal share of the
    characters; a text that doesn't fit into what is left of it is passed over.
    Only a label without any text that fits gives its shortest one all the same.
    More than ``MAX_LABELS`` different labels are an error, as no model here could tell them apart.

    The texts are chosen by id, length and hash alone, for all labels at once, and then
    fetched by a second scan; no text is shuffled.
    """
    named = (docs if labels is None else labels).where(F.col(label).isNotNull())
    kinds = named.select(label).distinct().limit(MAX_LABELS + 1).count()
    if kinds > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} different values")
    share = max_chars // max(kinds, 1)
    usable = docs.where(~held_out(id_col, *fold) & (F.length(text_col) > 0))
    keys = [F.xxhash64(id_col).alias("order"), F.length(text_col).alias("size"), F.xxhash64(text_col).alias("hash")]
    if labels is None:
        rows = usable.where(F.col(label).isNotNull()).select(*keys, F.col(label).alias("label"))
    else:
        rows = usable.select(F.col(id_col).alias("id"), *keys).join(
            named.select(F.col(id_col).alias("id"), F.col(label).alias("label")), "id").drop("id")
    # Texts beyond the whole share come last, the shortest of them first.  A label with very many
    # texts is cut down in parts, so the last task gets a number of rows that doesn't grow with the table.
    for part in (F.pmod("hash", F.lit(64)), F.lit(0)):
        first = Window.partitionBy("label", part).orderBy(F.greatest("size", F.lit(share)), "order", "hash")
        rows = rows.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= max_rows)
    chosen, used = [], {}
    for row in sorted(rows.collect(), key=lambda r: (r.label, r.rank)):
        if not used.get(row.label) or used[row.label] + row.size <= share:
            used[row.label] = used.get(row.label, 0) + row.size
            chosen.append(((row.order, row.hash), row.label))
    if not chosen:
        return []
    wanted = docs.sparkSession.createDataFrame([key for key, _ in chosen], "order long, hash long").distinct()
    fetched = usable.select(*keys, F.col(text_col).alias("text")).join(F.broadcast(wanted), ["order", "hash"], "left_semi")
    texts = {(r.order, r.hash): r.text for r in fetched.toLocalIterator()}
    return [(texts[key], kind) for key, kind in chosen]
