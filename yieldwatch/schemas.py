"""Declared schemas of the raw tables.

Reading with a declared schema fixes column names and types, so a file with a
drifted type fails at the scan instead of producing wrong sums downstream.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVENUE_SNAPSHOTS = StructType([
    StructField("site_id", LongType()),
    StructField("domain", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("date", DateType()),
    StructField("ad_unit", StringType()),
    StructField("revenue_micros", DoubleType()),
])

COST_SNAPSHOTS = StructType([
    StructField("site_id", LongType()),
    StructField("campaign_id", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("cost", DoubleType()),
])

CAMPAIGN_STATS = StructType([
    StructField("site_id", LongType()),
    StructField("campaign_id", LongType()),
    StructField("date", DateType()),
    StructField("device", StringType()),
    StructField("campaign_name", StringType()),
    StructField("status", StringType()),
    StructField("clicks", LongType()),
])

REQUEST_COUNTS = StructType([
    StructField("site_id", LongType()),
    StructField("domain", StringType()),
    StructField("date", DateType()),
    StructField("ad_unit", StringType()),
    StructField("requests", LongType()),
])

REGISTRY_PAGES = StructType([
    StructField("page", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

VISITOR_RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("domain", StringType()),
    StructField("period", StringType()),
    StructField("date_from", DateType()),
    StructField("date_to", DateType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

# Cost rows after ingestion carry their local calendar day.
INGESTED_COSTS = StructType(COST_SNAPSHOTS.fields + [StructField("local_date", DateType())])

CATALOG_COLUMNS = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("data_type", StringType()),
    StructField("comment", StringType()),
])

TABLES = {
    "revenue_snapshots": REVENUE_SNAPSHOTS,
    "cost_snapshots": COST_SNAPSHOTS,
    "campaign_stats": CAMPAIGN_STATS,
    "request_counts": REQUEST_COUNTS,
    "registry_pages": REGISTRY_PAGES,
    "visitor_responses": VISITOR_RESPONSES,
    "catalog_columns": CATALOG_COLUMNS,
}

# Schema of one stored stats response after a fetch.
FETCHED_RESPONSE = StructType([
    StructField("domain", StringType()),
    StructField("period", StringType()),
    StructField("date_from", DateType()),
    StructField("date_to", DateType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])
