"""Streaming jobs over delivered sales files.

Each job runs the delivery stream over the folder of delivered line tables
until every landed file is processed (``trigger(availableNow=True)``), then
returns what the stream has produced. Each call is a stream of its own
(a fresh warehouse and checkpoint), so it covers everything delivered so far.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.sources.warehouse import Warehouse
from strata.streaming.deliveries import SalesDeliveryStream


def _run(spark: SparkSession, source_dir: str) -> SalesDeliveryStream:
    stream = SalesDeliveryStream(
        spark, source_dir, Warehouse(spark, f"dwh_stream_{uuid.uuid4().hex[:8]}"), file_glob="extract_lines*.parquet",
    )
    stream.run_available()
    return stream


def stream_sales_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales lines, repaired as silver, as appended by the stream."""
    return _run(spark, source_dir).silver_rows()


def stream_daily_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily repaired sales totals kept up to date by the stream, late lines included."""
    return _run(spark, source_dir).daily_totals()


def stream_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered sales file: accepted lines and those more than 30 days older than the file."""
    return _run(spark, source_dir).late_lines()
