"""Small hand-built inputs for the edge-case tests."""

from __future__ import annotations

import datetime as dt

from yieldwatch import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def costs(spark, rows):
    """Cost rows ``(site_id, timestamp, cost)``; campaign is the site id."""
    data = [(site, site, ts(when), cost) for site, when, cost in rows]
    return spark.createDataFrame(data, schemas.COST_SNAPSHOTS)


def revenue(spark, rows):
    """Revenue rows ``(site_id, domain, timestamp, date, revenue_micros)``."""
    data = [(site, dom, ts(when), d(day), "/unit", micros) for site, dom, when, day, micros in rows]
    return spark.createDataFrame(data, schemas.REVENUE_SNAPSHOTS)


def requests(spark, rows):
    """Request rows ``(site_id, domain, date, requests)``."""
    data = [(site, dom, d(day), "/unit", n) for site, dom, day, n in rows]
    return spark.createDataFrame(data, schemas.REQUEST_COUNTS)


def registry_pages(spark, bodies):
    """Registry pages in order, one body each."""
    data = [(i + 1, ts("2024-03-01 11:00:00"), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(data, schemas.REGISTRY_PAGES)


def responses(spark, rows):
    """Responses ``(response_id, domain, period, date_from, date_to, fetched_at, status, body)``."""
    data = [(rid, dom, period, d(a), d(b), ts(f), status, body) for rid, dom, period, a, b, f, status, body in rows]
    return spark.createDataFrame(data, schemas.VISITOR_RESPONSES)


def collect(df, order=None):
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [tuple(r) for r in rows]
