"""Jobs that build and publish the silver tables and the gold star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.jobs.common import own_warehouse, silver_frames, sources, warehouse, write_and_read
from strata.plans import catalog, gold, pipeline, silver


def _silver_table(spark: SparkSession, source_dir: str, table: str, build) -> DataFrame:
    raw = sources(spark, source_dir).bronze(table)
    return write_and_read(warehouse(spark), build(raw), "silver", table, schemas.SILVER[table])


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM customers, written as silver ``crm_cust_info``."""
    return _silver_table(spark, source_dir, "crm_cust_info", silver.silver_customers)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM product versions, written as silver ``crm_prd_info``."""
    return _silver_table(spark, source_dir, "crm_prd_info", silver.silver_products)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM sales lines, written as silver ``crm_sales_details``."""
    return _silver_table(spark, source_dir, "crm_sales_details", silver.silver_sales)


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP demographics, written as silver ``erp_cust_az12``."""
    return _silver_table(spark, source_dir, "erp_cust_az12", silver.silver_demographics)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP locations, written as silver ``erp_loc_a101``."""
    return _silver_table(spark, source_dir, "erp_loc_a101", silver.silver_locations)


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP categories copied into silver ``erp_px_cat_g1v2``."""
    return _silver_table(spark, source_dir, "erp_px_cat_g1v2", silver.silver_categories)


def _publish_gold_object(wh, name: str, df: DataFrame) -> DataFrame:
    check = pipeline.check_dense_keys(pipeline.DIMENSION_KEYS[name])
    return write_and_read(
        wh, df, "gold", name, schemas.GOLD[name],
        check=check,
        comments=catalog.COLUMN_DESCRIPTIONS[name],
        description=catalog.OBJECT_DESCRIPTIONS[name],
    )


def publish_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Publish both dimensions and the fact of one run as a whole; return what was written."""
    wh = warehouse(spark)
    done = pipeline.publish_silver_as_star(wh, silver_frames(spark, source_dir))
    return {name: spark.table(version) for name, (version, _) in done.items()}


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension, published as gold ``dim_customers``."""
    s = silver_frames(spark, source_dir)
    dim = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return _publish_gold_object(warehouse(spark), "dim_customers", dim)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-product dimension, published as gold ``dim_products``."""
    s = silver_frames(spark, source_dir)
    dim = gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return _publish_gold_object(warehouse(spark), "dim_products", dim)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact, published as gold ``fact_sales`` together with both dimensions."""
    return publish_star(spark, source_dir)["fact_sales"]


def star_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with the attributes of its customer and product."""
    return gold.Attributes(silver_frames(spark, source_dir)).star_sales()


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all six silver tables from the raw tables in one run; rows per table."""
    return pipeline.load_silver(spark, warehouse(spark), sources(spark, source_dir).all_bronze())


def expire_table_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver on three days, then free all but the two newest versions of each table."""
    wh = own_warehouse(spark, "versions")
    loaded_at: dict[str, dt.datetime] = {}
    for day in range(3):
        load_ts = silver.LOAD_TS + dt.timedelta(days=day)
        pipeline.load_silver(spark, wh, sources(spark, source_dir).all_bronze(), load_ts=load_ts)
        loaded_at |= {wh.current_version("silver", t): load_ts for t in schemas.SILVER_TABLES}
    rows = []
    for table in schemas.SILVER_TABLES:
        before = wh.stored_versions("silver", table)
        wh.expire_versions("silver", table, keep=2)
        left = wh.stored_versions("silver", table)
        rows.append((table, len(before), len(left), min(loaded_at[v] for v in left), wh.table("silver", table).count()))
    return spark.createDataFrame(rows, "table_name string, versions_before int, versions_after int, oldest_load timestamp_ntz, rows bigint")


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver from the raw tables, then publish the gold star schema; rows per object."""
    wh = warehouse(spark)
    pipeline.load_silver(spark, wh, sources(spark, source_dir).all_bronze())
    return pipeline.publish_gold(spark, wh)


def publish_gold_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish gold, then list every gold column with position, type and description."""
    wh = warehouse(spark)
    publish_gold(spark, source_dir)
    return catalog.published_catalog(spark, wh.database("gold"))
