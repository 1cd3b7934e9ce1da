"""Jobs that keep customer history, merge deliveries, and keep surrogate keys stable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import nk
from strata.jobs.common import own_warehouse, sources, warehouse, write_and_read
from strata.plans import gold, history, silver
from strata.sources import deliveries
from strata.sources.deliveries import CUSTOMER_FEED


def _delivered_customers(spark: SparkSession, source_dir: str):
    """Parsed lines of the first delivery of each customer file (accepted and rejected)."""
    return deliveries.ingest(sources(spark, source_dir).extract_lines, CUSTOMER_FEED)


def upsert_customer_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge delivered customers into silver so it equals a rebuild over bronze plus deliveries.

    Silver is loaded from bronze first; the deliveries are then merged into
    the stored table. Rejected delivery lines go to
    ``bronze.crm_cust_info_delivery_rejects``.
    """
    wh = own_warehouse(spark, "customers")
    history.upsert_customers(wh, sources(spark, source_dir).crm_cust_info)
    version, rows = wh.stage(_delivered_customers(spark, source_dir), "bronze", "crm_cust_info_delivery_parse")
    wh.validate(version, rows)
    parsed = spark.table(version)
    wh.refresh_table(deliveries.rejected_rows(parsed), "bronze", "crm_cust_info_delivery_rejects")
    return history.upsert_customers(wh, deliveries.accepted_rows(parsed, CUSTOMER_FEED))


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of every customer from bronze and delivered rows, written as a history table."""
    src = sources(spark, source_dir)
    delivered = deliveries.accepted_rows(_delivered_customers(spark, source_dir), CUSTOMER_FEED)
    rows = src.crm_cust_info.unionByName(delivered.select(*history.CUSTOMER_COLUMNS))
    return write_and_read(warehouse(spark), history.customer_versions(rows), "silver", "crm_cust_info_history")


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer dimension over every version received, published as gold ``dim_customers_history``."""
    src = sources(spark, source_dir)
    delivered = deliveries.accepted_rows(_delivered_customers(spark, source_dir), CUSTOMER_FEED)
    rows = src.crm_cust_info.unionByName(delivered.select(*history.CUSTOMER_COLUMNS))
    s = silver.build_silver(src.all_bronze())
    dim = history.customer_dimension_history(history.customer_versions(rows), s["erp_cust_az12"], s["erp_loc_a101"])
    return write_and_read(warehouse(spark), dim, "gold", "dim_customers_history")


def stable_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product key maps kept stable across two refreshes.

    The first refresh numbers the members found in bronze; the second adds
    the customers that arrived in delivered files. Members seen before keep
    their keys; new ones get keys after the largest so far. Customers are
    keyed by id, products by normalised product number.
    """
    wh = own_warehouse(spark, "keys")
    src = sources(spark, source_dir)
    s = silver.build_silver(src.all_bronze())
    customers = s["crm_cust_info"].select(F.col("cst_id").cast("string").alias("natural_key"))
    products = gold.current_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]).select(nk("prd_key").alias("natural_key"))
    delivered = deliveries.accepted_rows(_delivered_customers(spark, source_dir), CUSTOMER_FEED)
    arrived = delivered.select(F.col("cst_id").cast("string").alias("natural_key"))

    history.refresh_key_map(wh, "customer_key_map", customers, "initial")
    product_map = history.refresh_key_map(wh, "product_key_map", products, "initial")
    customer_map = history.refresh_key_map(wh, "customer_key_map", arrived, "deliveries")
    return customer_map.select(F.lit("customer").alias("entity"), "*").unionByName(
        product_map.select(F.lit("product").alias("entity"), "*")
    )
