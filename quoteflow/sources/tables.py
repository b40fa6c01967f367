"""Readers for the raw tables of the price workload.

Every table is read with a declared schema, never inferred, so Catalyst can
prune columns and push filters into the Parquet scan.  A table lives at
``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "coins": (
        "coin_id bigint, slug string, symbol string, name string, base_rank int, "
        "first_listed timestamp, is_active boolean"
    ),
    "feeds": (
        "feed string, venue string, region string, quote_currency string, "
        "tracked array<bigint>, host_tz string, created_at timestamp"
    ),
    "price_ticks": (
        "tick_id bigint, feed string, coin_id bigint, symbol string, ts timestamp, "
        "received_at timestamp, price double, volume double"
    ),
    "listing_responses": (
        "response_id bigint, feed string, polled_at timestamp, http_status int, body string"
    ),
    "history_responses": (
        "request_id bigint, feed string, coin_id bigint, time_start timestamp, "
        "time_end timestamp, `interval` string, requested_at timestamp, http_status int, "
        "body string"
    ),
    "snapshot_messages": (
        "topic string, `partition` int, `offset` bigint, key binary, value binary, "
        "`timestamp` timestamp, timestampType int"
    ),
    "delivered_messages": (
        "topic string, `partition` int, `offset` bigint, key binary, value binary, "
        "`timestamp` timestamp, timestampType int, batch_id bigint, delivered_at timestamp"
    ),
    "history_docs": (
        "doc_id string, feed string, source string, inserted_at timestamp, "
        "`timestamp` string, quotes array<struct<slug: string, symbol: string, price: double>>"
    ),
    "stored_snapshots": (
        "doc_id string, feed string, inserted_at timestamp, "
        "`timestamp` string, quotes array<struct<slug: string, symbol: string, price: double>>"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
