"""Normal forms of domains, and the map from request domains to analytics sites."""

from __future__ import annotations

import json

import pytest

from tests.rows import collect, d, registry_pages, requests, responses
from yieldwatch.operators.domain_matching import analytics_domain_map, normal_form
from yieldwatch.operators.traffic import matched_traffic_report


@pytest.mark.parametrize("domain, expected", [
    ("  WWW.Example.com\t", "example.com"),
    ("www.www.example.com", "www.example.com"),
    ("xn--bcher-kva.example", "bücher.example"),
    ("XN--BCHER-KVA.example", "bücher.example"),
    ("bücher.example", "bücher.example"),
    ("shop.xn--99999999999.example", "shop.xn--99999999999.example"),  # made up: encodes nothing
    ("xn--ü.example", "xn--ü.example"),
    ("", ""),
])
def test_normal_form(domain, expected):
    assert normal_form(domain) == expected


def test_map_prefers_the_exact_string(spark):
    listed = ["News.example", "www.news.example", "bücher.example", "other.example"]
    pages = registry_pages(spark, [json.dumps([{"domain": x} for x in listed]), "oops"])
    asked = requests(spark, [(1, "www.news.example", "2024-01-15", 5), (1, " NEWS.example", "2024-01-15", 2),
                             (2, "xn--bcher-kva.example", "2024-01-15", 0), (2, "none.example", "2024-01-15", 1),
                             (3, None, "2024-01-15", 1), (3, "", "2024-01-15", 1), (1, "www.news.example", "2024-01-16", 5)])
    rows = analytics_domain_map(asked, pages)
    assert collect(rows, ["site_id", "domain"]) == [
        (1, " NEWS.example", "News.example", "alike", 2),
        (1, "www.news.example", "www.news.example", "exact", 2),
        (2, "none.example", None, "none", 0),
        (2, "xn--bcher-kva.example", "bücher.example", "alike", 1),
    ]
    day = d("2024-01-15")
    fetched = responses(spark, [(1, "News.example", "day", "2024-01-15", "2024-01-15", "2024-01-16 05:00:00", 200,
                                 '{"results":[{"date":"2024-01-15","visitors":4}]}')])
    report = matched_traffic_report(asked, rows, fetched, day, day)
    assert {(r.domain, r.visitors) for r in report.collect()} == {
        ("www.news.example", 0), (" NEWS.example", 4), ("none.example", None), (None, None), ("", None)}
