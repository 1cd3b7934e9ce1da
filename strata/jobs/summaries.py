"""Approximate reports and layer reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import layers
from strata.plans import approx, reconcile


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return approx.approx_distinct_customers_by_month(layers(spark, source_dir))


def approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line sales amount per product category."""
    return approx.approx_sales_quantiles_by_category(layers(spark, source_dir))


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products (normalised raw sales key) with at least 1% of all sales lines, with line counts."""
    return approx.approx_heavy_products(layers(spark, source_dir))


def layer_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts from bronze through silver to gold, with every drop explained."""
    return reconcile.layer_row_reconciliation(layers(spark, source_dir))


def sales_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales amounts in raw lines, repaired silver lines and the gold fact."""
    return reconcile.sales_amount_reconciliation(layers(spark, source_dir))
