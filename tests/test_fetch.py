"""The distributed stats fetch, against a transport that answers from memory."""

from __future__ import annotations

import datetime as dt
import json

from yieldwatch.sources import fetch
from yieldwatch.operators import visitors

DAY = dt.date(2024, 1, 15)


class FakeService:
    """Made-up analytics service: fixed visitors per domain, one failing site."""

    def __call__(self, domain, period, date_from, date_to):
        if domain == "down.example":
            raise ConnectionError("refused")
        if domain == "busy.example":
            return 429, '{"error":"Too many requests"}'
        n = len(domain)
        return 200, json.dumps({"results": [{"date": f"{date_from:%Y-%m-%d}", "visitors": n}]})


def test_fetch_stores_every_response_and_isolates_failures(spark, tmp_path):
    sites = spark.createDataFrame([("a.example",), ("down.example",), ("busy.example",), (None,)], "domain string")
    stored = fetch.fetch_and_store(fetch.day_requests(sites, DAY), FakeService, str(tmp_path / "responses"),
                                   max_requests_per_second=1000, partitions=2)
    rows = {r.domain: r.status for r in stored.collect()}
    assert rows == {"a.example": 200, "down.example": 0, "busy.example": 429}
    assert stored.select("response_id").distinct().count() == 3
    day = {r.domain: (r.visitors, r.fetch_ok) for r in visitors.visitors_for_day(stored, DAY).collect()}
    assert day == {"a.example": (9, True), "down.example": (0, False), "busy.example": (0, False)}


def test_request_parameters():
    assert fetch.stats_params("a.example", "day", DAY, DAY) == {
        "site_id": "a.example", "period": "day", "date": "2024-01-15", "metrics": "visitors"}
    assert fetch.stats_params("a.example", "custom", DAY, dt.date(2024, 1, 21))["date"] == "2024-01-15,2024-01-21"


def test_throttle_spaces_calls():
    class Clock:
        def __init__(self):
            self.now, self.slept = 0.0, []

        def monotonic(self):
            return self.now

        def sleep(self, s):
            self.slept.append(s)
            self.now += s

    import pandas as pd
    clock = Clock()
    run = fetch._fetch_partitions(FakeService, 0.5, clock)
    batch = pd.DataFrame({"domain": ["a", "b", "c"], "period": ["day"] * 3, "date_from": [DAY] * 3,
                          "date_to": [DAY] * 3})
    out = list(run(iter([batch])))
    assert len(out[0]) == 3 and len(clock.slept) == 2


def test_a_long_work_list_is_planned_once(spark, tmp_path):
    planned = spark.sparkContext.accumulator(0)

    def noted(rows):
        for batch in rows:
            planned.add(batch.num_rows)
            yield batch

    sites = spark.range(50).selectExpr("concat(id, '.example') as domain").mapInArrow(noted, "domain string")
    stored = fetch.fetch_missing(fetch.day_requests(sites, DAY), FakeService, str(tmp_path / "stored"), 1e6, 2, wave=4)
    assert stored.count() == stored.select("domain").distinct().count() == 50
    assert planned.value == 50
    waves, count = fetch.in_waves(fetch.day_requests(sites, DAY), 4)
    assert count == 13 and sorted(r["count"] for r in waves.groupBy("wave").count().collect()) == [2] + [4] * 12
