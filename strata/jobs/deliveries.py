"""Jobs that ingest delivered CSV lines into bronze, with a quarantine for rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.jobs.common import sources, warehouse
from strata.sources import deliveries
from strata.sources.deliveries import CUSTOMER_FEED, SALES_FEED, Feed


def _ingest(spark: SparkSession, source_dir: str, feed: Feed, table: str) -> DataFrame:
    wh = warehouse(spark)
    parsed = deliveries.ingest(sources(spark, source_dir).extract_lines, feed)
    # One pass writes every parsed line; accepted rows and the quarantine are
    # both views over that one version.
    version, rows = wh.stage(parsed, "bronze", f"{table}_delivery_lines")
    wh.validate(version, rows)
    wh.publish(
        "bronze", f"{table}_delivered", version,
        columns=deliveries.ACCEPTED_PREFIX + schemas.columns(feed.schema), where="reject_reason IS NULL",
    )
    wh.publish(
        "bronze", f"{table}_quarantine", version,
        columns=deliveries.REJECTED_COLUMNS, where="reject_reason IS NOT NULL",
    )
    return wh.table("bronze", f"{table}_delivered")


def ingest_sales_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze sales rows from the first delivery of each sales file."""
    return _ingest(spark, source_dir, SALES_FEED, "crm_sales_details")


def ingest_customer_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed bronze customer rows from the first delivery of each customer file."""
    return _ingest(spark, source_dir, CUSTOMER_FEED, "crm_cust_info")


def delivery_reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file and time: data, accepted and rejected lines, for the load log."""
    return deliveries.delivery_summary(sources(spark, source_dir).extract_lines)
