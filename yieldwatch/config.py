"""Parameters shared by the jobs, with their defaults."""

from __future__ import annotations

import datetime as dt

# Business time zone: a cost's day is the local calendar day of its timestamp.
BUSINESS_TZ = "America/Sao_Paulo"

# Revenue is stored in millionths of the currency, cost in whole units.
REVENUE_DIVISOR = 1_000_000.0
COST_DIVISOR = 1.0

# The alert keeps sites whose revenue is at most this value (inclusive).
MAX_REVENUE = 1.0

# Days of revenue rows searched for a fallback domain, ending on the report day.
LOOKBACK_DAYS = 1

# Site 0 carries unattributed spend and is left out of the alert by default.
EXCLUDE_SITE_ZERO = True

# Length of the ranked lists (top costs, top requests, top visitors, ...).
TOP_K = 10

# Rows in the digest message and in the raw-row sample.
DIGEST_SAMPLE = 50
DAY_SAMPLE_ROWS = 3
PREVIEW_ROWS = 5

# Default pattern of the column search.
COLUMN_PATTERN = "request"

# Report names used by the alert writer and the digest.
ALERT_REPORT_NAME = "sites_cost_pos_lowrev_yday_with_domain.csv"

# Request-volume bands, half-open [lower, upper); the last band is unbounded.
REQUEST_BANDS = [
    ("0-1K", 0, 1_000),
    ("1K-10K", 1_000, 10_000),
    ("10K-100K", 10_000, 100_000),
    ("100K-1M", 100_000, 1_000_000),
    ("1M+", 1_000_000, None),
]

# Visitor bands, both edges included; the last band is unbounded.
VISITOR_BANDS = [
    ("0", 0, 0),
    ("1-100", 1, 100),
    ("101-1000", 101, 1_000),
    ("1001-10000", 1_001, 10_000),
    ("10001+", 10_001, None),
]

# Quantiles of the approximate request distribution.
REQUEST_QUANTILES = [0.5, 0.9, 0.99]

# The tables a complete warehouse is expected to hold.
EXPECTED_TABLES = [
    "revenue_snapshots",
    "cost_snapshots",
    "request_counts",
    "registry_pages",
    "visitor_responses",
    "catalog_columns",
]

# Run window used when a job is started without explicit dates: the report
# day of the daily jobs, and the inclusive range of the range jobs (the whole
# span the stored tables cover).  Production runs pass their own dates.
DEFAULT_REPORT_DAY = dt.date(2024, 1, 15)
DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 2, 29)

# Minimum number of alert days that makes a site chronic.
CHRONIC_MIN_DAYS = 3

# Default range of the period (custom) visitor queries: one weekly stats fetch.
DEFAULT_PERIOD_START = dt.date(2024, 1, 15)
DEFAULT_PERIOD_END = dt.date(2024, 1, 21)
