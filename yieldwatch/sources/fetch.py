"""Fetch visitor statistics from the analytics service, on the executors.

The work list is a DataFrame of ``(domain, period, date_from, date_to)``
requests, for example every registered site for yesterday, or the pending
pairs of an interrupted run.  It is spread over a fixed number of partitions
and each task calls the service for its rows through a *transport*, pausing
so that all tasks together stay under the service's rate limit.  Every
response, failed ones included, is returned as a row with its status and raw
body; parsing happens later, in the JVM, from the stored responses.

Fetching is a side effect: write the result once (``fetch_and_store``)
before using it, so that a re-planned or retried stage does not call the
service again.  A long work list is fetched in waves (``fetch_missing``), each
stored before the next begins, so a stopped run goes on where it was.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from yieldwatch.schemas import FETCHED_RESPONSE
from yieldwatch.session import ensure_checkpoint_dir, run_dir
from yieldwatch.sources.tables import read_if_stored

# The service's stats endpoint and request parameters: path, and the metric asked for.
STATS_PATH = "/stats/timeseries"
STATS_METRICS = "visitors"
# Seconds to wait for one stats response.
FETCH_TIMEOUT_SECONDS = 30.0

# Statuses by which the service asks for patience, how often a request is sent in all,
# and the seconds to wait before the second time; each further wait doubles, up to the longest.
BUSY_STATUSES = (429, 503)
MAX_ATTEMPTS = 4
FIRST_WAIT_SECONDS = 1.0
LONGEST_WAIT_SECONDS = 60.0

# What a request is known by.
REQUEST_KEYS = ["domain", "period", "date_from", "date_to"]

# A transport answers one stats request with ``(status, body)``.
Transport = Callable[[str, str, dt.date, dt.date], tuple[int, str]]


def stats_params(domain: str, period: str, date_from: dt.date, date_to: dt.date) -> dict[str, str]:
    """Query parameters of one stats request: a day, or a custom range ``start,end``."""
    if period == "day":
        date = f"{date_from:%Y-%m-%d}"
    else:
        date = f"{date_from:%Y-%m-%d},{date_to:%Y-%m-%d}"
    return {"site_id": domain, "period": period, "date": date, "metrics": STATS_METRICS}


class HttpStatsTransport:
    """Calls the stats endpoint over HTTPS with a bearer token.

    The token lives in the transport object, which each task builds from the
    factory it receives; it never appears in a column.
    """

    def __init__(self, api_base: str, token: str, timeout: float = FETCH_TIMEOUT_SECONDS):
        self.api_base = api_base.rstrip("/")
        self.token = token
        self.timeout = timeout

    def __call__(self, domain: str, period: str, date_from: dt.date, date_to: dt.date) -> tuple[int, str]:
        query = urllib.parse.urlencode(stats_params(domain, period, date_from, date_to))
        request = urllib.request.Request(
            f"{self.api_base}{STATS_PATH}?{query}",
            headers={"Authorization": f"Bearer {self.token}", "Content-Type": "application/json"},
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 0, json.dumps({"error": str(err)})


def _fetch_partitions(transport_factory: Callable[[], Transport], min_interval: float, clock=time, attempts: int = 1):
    """The task that fetches its rows, calls at least ``min_interval`` seconds apart.

    While the service answers that it is busy, a request is sent up to ``attempts`` times, after growing
    pauses; the whole task pauses with it.  Every answer becomes a row.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        last = None
        for batch in batches:
            rows = []
            for item in batch.itertuples(index=False):
                for attempt in range(attempts):
                    pause = min(FIRST_WAIT_SECONDS * 2 ** (attempt - 1), LONGEST_WAIT_SECONDS) if attempt else 0.0
                    if last is not None:
                        wait = max(min_interval, pause) - (clock.monotonic() - last)
                        if wait > 0:
                            clock.sleep(wait)
                    last = clock.monotonic()
                    try:
                        status, body = transport(item.domain, item.period, item.date_from, item.date_to)
                    except Exception as err:  # one site's failure must not stop the others
                        status, body = 0, json.dumps({"error": f"{type(err).__name__}: {err}"})
                    rows.append({
                        "domain": item.domain,
                        "period": item.period,
                        "date_from": item.date_from,
                        "date_to": item.date_to,
                        "fetched_at": pd.Timestamp.now(tz="UTC"),
                        "status": int(status),
                        "body": body,
                    })
                    if status not in BUSY_STATUSES:
                        break
            yield pd.DataFrame(rows, columns=FETCHED_RESPONSE.names)

    return fetch


def day_requests(sites: DataFrame, day: dt.date) -> DataFrame:
    """Work list asking every site (a ``domain`` column) for one day."""
    d = F.lit(day).cast("date")
    return sites.select("domain", F.lit("day").alias("period"), d.alias("date_from"), d.alias("date_to"))


def range_requests(sites: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Work list asking every site for one custom range."""
    return sites.select(
        "domain", F.lit("custom").alias("period"),
        F.lit(start).cast("date").alias("date_from"), F.lit(end).cast("date").alias("date_to"),
    )


def fetch_visitor_stats(work: DataFrame, transport_factory: Callable[[], Transport],
                        max_requests_per_second: float = 10.0, partitions: int = 4, attempts: int = 1) -> DataFrame:
    """Responses of every request in ``work``, fetched by ``partitions`` parallel tasks.

    Each task gets ``max_requests_per_second / partitions`` of the budget.
    ``response_id`` is a hash of the request and its fetch time, stable once
    the rows are stored.
    """
    interval = partitions / max_requests_per_second if max_requests_per_second > 0 else 0.0
    spread = work.where(F.col("domain").isNotNull()).repartition(partitions)
    fetched = spread.mapInPandas(_fetch_partitions(transport_factory, interval, attempts=attempts), FETCHED_RESPONSE)
    response_id = F.abs(F.xxhash64("domain", "period", "date_from", "date_to", "fetched_at"))
    return fetched.select(response_id.alias("response_id"), *FETCHED_RESPONSE.names)


def fetch_and_store(work: DataFrame, transport_factory: Callable[[], Transport], path: str,
                    max_requests_per_second: float = 10.0, partitions: int = 4) -> DataFrame:
    """Fetch once, append the responses to the stored table at ``path``, return this batch."""
    fetched = fetch_visitor_stats(work, transport_factory, max_requests_per_second, partitions)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    batch_path = f"{path.rstrip('/')}/batch={stamp}"
    fetched.write.mode("error").parquet(batch_path)
    return work.sparkSession.read.parquet(batch_path)


def fetch_missing(work: DataFrame, transport_factory: Callable[[], Transport], path: str,
                  max_requests_per_second: float = 10.0, partitions: int = 4, wave: int = 2000) -> DataFrame:
    """Fetch what the table at ``path`` has no response to yet; returns all of it.

    ``path`` belongs to one run.  Its requests are sent in waves of at most ``wave``,
    and a wave's responses appear together once it is complete.  Started again after a
    stop, the run asks only for what isn't stored; a task that fails within a wave repeats
    its own requests, but only one set of answers is kept.
    """
    spark = work.sparkSession
    missing = work.select(*REQUEST_KEYS).where(F.col("domain").isNotNull()).distinct()
    schema = StructType([StructField("response_id", LongType()), *FETCHED_RESPONSE.fields])
    stored = read_if_stored(spark, path, schema)
    if stored is not None:
        missing = missing.join(stored.select(*REQUEST_KEYS).distinct(), REQUEST_KEYS, "left_anti")
    waves, count = in_waves(missing, wave)
    for number in range(count):
        requests = waves.where(F.col("wave") == number).drop("wave")
        fetch_visitor_stats(requests, transport_factory, max_requests_per_second, partitions, MAX_ATTEMPTS).write.mode(
            "append").parquet(path)
    stored = read_if_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def in_waves(work: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``work`` with the number of each row's ``wave`` of at most ``size`` rows, and how many waves there are.

    The rows are written with a folder per wave, so taking one wave reads no other.
    """
    ensure_checkpoint_dir(work.sparkSession)
    # Numbering takes two passes, which must see the same order.
    listed = work.checkpoint()
    schema = StructType([*work.schema.fields, StructField("wave", LongType())])
    numbered = listed.rdd.zipWithIndex().map(lambda row: (*row[0], row[1] // size))
    path = run_dir(work.sparkSession, "fetch_waves")
    work.sparkSession.createDataFrame(numbered, schema, verifySchema=False).write.partitionBy("wave").parquet(path)
    return work.sparkSession.read.schema(schema).parquet(path), -(-listed.count() // size)
