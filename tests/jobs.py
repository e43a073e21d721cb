"""Lookup of job functions by name across the plan modules."""

from __future__ import annotations

from yieldwatch.plans import (
    alert_jobs,
    ingest_jobs,
    request_jobs,
    streaming_jobs,
    visitor_jobs,
    warehouse_jobs,
)

MODULES = [alert_jobs, request_jobs, visitor_jobs, warehouse_jobs, ingest_jobs, streaming_jobs]


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
