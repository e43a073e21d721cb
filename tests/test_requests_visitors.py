"""Request, visitor and traffic rules on hand-written rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.rows import collect, registry_pages, requests, responses
from yieldwatch.operators import requests as req_ops
from yieldwatch.operators import traffic, visitors
from yieldwatch.operators.ranking import parse_selection
from yieldwatch.sources.registry import site_registry

DAY = dt.date(2024, 1, 15)

REQUESTS = [
    (1, "a.example", "2024-01-14", 70),         # another day
    (1, "a.example", "2024-01-15", 600),        # sums to a band edge
    (1, "a.example", "2024-01-15", 400),
    (1, "a.example", "2024-01-15", -50),        # a correction, dropped
    (1, "m.a.example", "2024-01-15", 999),      # the site's second domain
    (2, "b.example", "2024-01-15", 1_000_000),  # top band edge
    (3, "c.example", "2024-01-15", 10_000),     # not in the site list
    (4, "d.example", "2024-01-15", 0),          # disappears
    (8, "a.example", "2024-01-15", 500),        # shared domain
    (9, None, "2024-01-15", 5),                 # null domain, its own group
    (9, "A.example ", "2024-01-15", None),      # null requests, dropped
]


def day_body(pairs):
    return json.dumps({"results": [{"date": day, "visitors": n} for day, n in pairs]})


@pytest.fixture(scope="module")
def req(spark):
    return requests(spark, REQUESTS)


@pytest.fixture(scope="module")
def sites(spark):
    # Made-up site list: escaped and raw non-ASCII forms, a duplicate, a null and a number.
    pages = registry_pages(spark, [
        '[{"domain": "a.example"}, {"domain": "b.example"}, {"domain": null}]',
        'not json',
        '[{"domain": "z.example"}, {"domain": 5}, {"domain": "\\u00e7a.example"}, {"domain": "ça.example"},'
        ' {"domain": "a.example"}, {"timezone": "UTC"}]',
    ])
    return site_registry(pages)


@pytest.fixture(scope="module")
def resp(spark):
    # Made-up stats responses, one per case.
    return responses(spark, [
        (1, "a.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200,
         day_body([("2024-01-14", 40), ("2024-01-15", 100)])),
        (2, "b.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200, '{"results":[]}'),
        (3, "c.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200, "{}"),
        (4, "d.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 500, '{"error":"x"}'),
        (5, "e.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200, "oops"),
        (6, "f.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200,
         day_body([("2024-01-15 00:00:00", 7)])),
        (7, "g.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200,
         day_body([("2024-01-15", 3), ("2024-01-15", 9)])),
        (8, "z.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200,
         day_body([("2024-01-15", 1001)])),
        (9, "z.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 15:00:00", 503, "<html>"),
        (10, "a.example", "custom", "2024-01-14", "2024-01-15", "2024-01-16 12:00:00", 200,
         day_body([("2024-01-14", 40), ("2024-01-15", 100)])),
        (11, "h.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 12:00:00", 200, '{"results": [{"date'),
    ])


def test_request_bands_have_half_open_edges(req):
    pairs = req_ops.requests_by_site(req, DAY, DAY)
    assert collect(req_ops.request_bands(pairs), ["band_order"]) == [
        (1, "0-1K", 3), (2, "1K-10K", 1), (3, "10K-100K", 1), (4, "100K-1M", 0), (5, "1M+", 1)
    ]


def test_band_counts_add_up(req):
    pairs = req_ops.requests_by_site(req, DAY, DAY)
    assert sum(r.n for r in req_ops.request_bands(pairs).collect()) == pairs.count()


def test_pair_totals_equal_daily_totals(req):
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
    pairs = req_ops.requests_by_site(req, start, end).agg({"total_requests": "sum"}).first()[0]
    daily = req_ops.requests_by_day(req, start, end).agg({"total_requests": "sum"}).first()[0]
    assert pairs == daily == 1_012_574


def test_null_domain_is_its_own_group(req):
    rows = {(r.site_id, r.domain): r.total_requests for r in req_ops.requests_by_site(req, DAY, DAY).collect()}
    assert rows[(9, None)] == 5 and (9, "A.example ") not in rows


def test_site_labels(req):
    largest = dict((r.site_id, r.domain) for r in req_ops.site_totals(req, DAY, DAY).collect())
    assert largest[1] == "a.example"
    earliest = dict((r.site_id, r.domain) for r in
                    req_ops.site_totals(req, dt.date(2024, 1, 14), DAY, "earliest").collect())
    assert earliest[1] == "a.example"


def test_summary_and_extremes(req):
    pairs = req_ops.requests_by_site(req, DAY, DAY)
    s = req_ops.request_summary(pairs).first()
    assert (s.n_rows, s.n_sites, s.n_domains, s.total_requests) == (6, 5, 4, 1_012_504)
    e = req_ops.request_extremes(req_ops.requests_by_day(req, DAY, DAY)).first()
    assert (e.max_requests, e.max_domain, e.min_requests, e.min_domain) == (1_000_000, "b.example", 5, None)


def test_empty_range_summary(req):
    s = req_ops.request_summary(req_ops.requests_by_site(req, dt.date(2020, 1, 1), dt.date(2020, 1, 1))).first()
    assert (s.n_rows, s.n_sites, s.total_requests, s.avg_requests_per_row) == (0, 0, 0, None)


def test_top_sites_detail_keeps_every_domain(req):
    rows = collect(req_ops.top_sites_detail(req, DAY, DAY, k=1), ["domain"])
    assert [r[0] for r in rows] == [2]
    three = collect(req_ops.top_sites_detail(req, DAY, DAY, k=3), ["site_id", "domain"])
    assert {(r[0], r[2]) for r in three} == {(1, "a.example"), (1, "m.a.example"), (2, "b.example"),
                                             (3, "c.example")}


def test_selection_by_position(req):
    rows = collect(req_ops.selected_sites_detail(req, DAY, DAY, [3, 3, 99]), ["domain"])
    assert {(r[0], r[2]) for r in rows} == {(1, "a.example"), (1, "m.a.example")}
    with pytest.raises(ValueError):
        req_ops.selected_sites_detail(req, DAY, DAY, [99])
    with pytest.raises(ValueError):
        parse_selection([])
    assert parse_selection("top10") == list(range(1, 11))
    assert parse_selection("all") is None


def test_registry_positions_and_domains(sites):
    rows = collect(sites, ["position"])
    assert [r[0] for r in rows] == list(range(1, 10))
    assert [r[1] for r in rows] == ["a.example", "b.example", None, "z.example", None, "ça.example",
                                    "ça.example", "a.example", None]


def test_visitor_cases(resp):
    day = {r.domain: (r.visitors, r.fetch_ok) for r in visitors.visitors_for_day(resp, DAY).collect()}
    assert day == {
        "a.example": (100, True), "b.example": (0, True), "c.example": (0, True), "d.example": (0, False),
        "e.example": (0, False), "f.example": (0, True), "g.example": (3, True), "z.example": (0, False),
        "h.example": (0, False),
    }
    table = {r.domain: r.visitors for r in visitors.daily_site_visitors(resp).collect()}
    assert table == {"a.example": 100, "b.example": 0, "c.example": 0, "f.example": 7, "g.example": 12,
                     "z.example": 1001}
    period = {r.domain: r.visitors for r in
              visitors.visitors_for_period(resp, dt.date(2024, 1, 14), DAY).collect()}
    assert period == {"a.example": 140}


def test_series_only_from_successful_responses(resp):
    rows = collect(visitors.visitor_series(resp), ["response_id", "bucket_index"])
    assert {r[0] for r in rows} == {1, 6, 7, 8, 10}
    f = [r for r in rows if r[0] == 6][0]
    assert f[3] == "2024-01-15 00:00:00" and f[4] == DAY and f[5] == 7


def test_failed_fetches_are_listed_with_attempts(resp):
    rows = {r.domain: (r.status, r.attempts) for r in visitors.failed_visitor_fetches(resp).collect()}
    assert rows == {"d.example": (500, 1), "e.example": (200, 1), "z.example": (503, 2), "h.example": (200, 1)}


def test_report_summary_and_bands(sites, resp):
    report = visitors.visitors_report(sites, resp, DAY)
    assert {r.domain: r.visitors for r in report.collect()} == {
        "a.example": 100, "b.example": 0, "z.example": 0, "ça.example": 0}
    bands = collect(visitors.visitor_bands(report), ["band_order"])
    assert [r[2] for r in bands] == [3, 1, 0, 0, 0]
    s = visitors.visitor_summary(report).first()
    assert (s.n_sites, s.total_visitors, s.busiest_domain, s.quietest_domain, s.n_zero) == (
        4, 100, "a.example", "b.example", 3)


def test_pending_fetches(sites, resp):
    rows = {(r.domain, r.date): r.attempts
            for r in visitors.pending_visitor_fetches(sites, resp, DAY, dt.date(2024, 1, 16)).collect()}
    assert rows[("ça.example", DAY)] == 0
    assert ("z.example", DAY) not in rows and rows[("z.example", dt.date(2024, 1, 16))] == 0
    assert ("a.example", DAY) not in rows and rows[("a.example", dt.date(2024, 1, 16))] == 0


def test_traffic_zero_and_missing_visitors_differ(req, sites, resp):
    rows = {(r.site_id, r.domain): (r.visitors, r.requests_per_visitor, r.visitors_per_request)
            for r in traffic.traffic_report(req, sites, resp, DAY, DAY).collect()}
    assert rows[(1, "a.example")] == (100, 10.0, 0.1)
    assert rows[(8, "a.example")] == (100, 5.0, 0.2)
    assert rows[(2, "b.example")] == (0, None, 0.0)
    assert rows[(1, "m.a.example")] == (None, None, None)
    assert rows[(3, "c.example")] == (None, None, None)
    s = traffic.traffic_summary(traffic.traffic_report(req, sites, resp, DAY, DAY)).first()
    assert (s.n_sites, s.n_domains, s.total_requests, s.total_visitors) == (5, 4, 1_012_504, 200)


def test_selected_traffic_fills_only_chosen_sites(req, sites, resp):
    rows = {(r.site_id, r.domain): r.visitors
            for r in traffic.selected_traffic_report(req, sites, resp, DAY, DAY, [2, 2, 50]).collect()}
    assert rows[(2, "b.example")] == 0 and rows[(1, "a.example")] is None
    with pytest.raises(ValueError):
        traffic.selected_traffic_report(req, sites, resp, DAY, DAY, [50])


def test_site_filter(req, spark):
    from yieldwatch.operators.requests import filter_sites
    assert filter_sites(req, None).count() == req.count() == filter_sites(req, []).count()
    assert {r.site_id for r in filter_sites(req, [1, 8, 8]).collect()} == {1, 8}
    ids = spark.createDataFrame([(2,), (2,)], "site_id bigint")
    assert filter_sites(req, ids).count() == 1


def test_day_predicates_for_remote_reads():
    from yieldwatch.sources.jdbc import day_predicates
    assert day_predicates("date", dt.date(2024, 2, 28), dt.date(2024, 3, 1)) == [
        "date = '2024-02-28'", "date = '2024-02-29'", "date = '2024-03-01'"]


def test_request_starts_and_stops(spark):
    rows = requests(spark, [
        (1, "a.example", "2024-01-13", 5),      # the day before the range is compared too
        (1, "a.example", "2024-01-14", 5),
        (1, "m.a.example", "2024-01-16", 7),    # back after a one-day gap, another domain
        (2, "b.example", "2024-01-14", 3),
        (2, "b.example", "2024-01-15", -3),     # only a correction: no requests that day
        (2, "b.example", "2024-01-15", None),
        (3, "c.example", "2024-01-13", 1),
        (3, "c.example", "2024-01-14", 0),      # zero counts as none
        (4, "d.example", "2024-01-16", 2),      # last day of the range: no stop reported after it
        (4, "d.example", "2024-01-16", 2),      # repeated row adds up
    ])
    got = collect(req_ops.site_request_changes(rows, dt.date(2024, 1, 14), dt.date(2024, 1, 16)),
                  ["site_id", "date"])
    assert got == [
        (1, dt.date(2024, 1, 15), "stopped", 5, None),
        (1, dt.date(2024, 1, 16), "started", None, 7),
        (2, dt.date(2024, 1, 14), "started", None, 3),
        (2, dt.date(2024, 1, 15), "stopped", 3, None),
        (3, dt.date(2024, 1, 14), "stopped", 1, None),
        (4, dt.date(2024, 1, 16), "started", None, 4),
    ]


def test_visitor_drops_against_the_previous_week(spark):
    def day(rid, domain, date, visitors, status=200, fetched="12:00:00"):
        body = day_body([(date, visitors)]) if status == 200 else "error"
        return (rid, domain, "day", date, date, f"{date} {fetched}", status, body)

    rows = [day(i, "a.example", f"2024-01-{i:02d}", 100) for i in range(1, 8)]
    rows += [
        day(20, "a.example", "2024-01-08", 49),                          # below half of 100: flagged
        day(21, "a.example", "2024-01-09", 500, status=503, fetched="13:00:00"),  # a failed refetch is ignored
        day(22, "a.example", "2024-01-09", 10),                          # mean now (6*100 + 49) / 7
        day(30, "b.example", "2024-01-05", 100),
        day(31, "b.example", "2024-01-06", 100),
        day(32, "b.example", "2024-01-07", 100),
        day(33, "b.example", "2024-01-08", 0),                           # only three earlier days: no baseline
        day(40, "c.example", "2024-01-01", 100),
        day(41, "c.example", "2024-01-02", 100),
        day(42, "c.example", "2024-01-03", 100),
        day(43, "c.example", "2024-01-04", 100),
        day(44, "c.example", "2024-01-05", 50),                          # exactly half: not below
    ]
    got = collect(visitors.visitor_drops(responses(spark, rows), dt.date(2024, 1, 2), dt.date(2024, 1, 9)),
                  ["domain", "date"])
    assert got == [
        ("a.example", dt.date(2024, 1, 8), 49, 7, 100.0),
        ("a.example", dt.date(2024, 1, 9), 10, 7, (600 + 49) / 7),
    ]
