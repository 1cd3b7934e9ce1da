"""Reading source tables under their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata import schemas


def read_table(spark: SparkSession, source_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with an explicit schema (never inferred)."""
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class SourceTables:
    """The six raw CRM/ERP extracts and the delivered lines of one source folder.

    Each table is read lazily; Catalyst prunes columns and pushes filters
    into the Parquet scan for whatever a job selects.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def bronze(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name, schemas.BRONZE[name])

    @cached_property
    def crm_cust_info(self) -> DataFrame:
        return self.bronze("crm_cust_info")

    @cached_property
    def crm_prd_info(self) -> DataFrame:
        return self.bronze("crm_prd_info")

    @cached_property
    def crm_sales_details(self) -> DataFrame:
        return self.bronze("crm_sales_details")

    @cached_property
    def erp_cust_az12(self) -> DataFrame:
        return self.bronze("erp_cust_az12")

    @cached_property
    def erp_loc_a101(self) -> DataFrame:
        return self.bronze("erp_loc_a101")

    @cached_property
    def erp_px_cat_g1v2(self) -> DataFrame:
        return self.bronze("erp_px_cat_g1v2")

    @cached_property
    def extract_lines(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "extract_lines", schemas.EXTRACT_LINES)

    @cached_property
    def erp_extract_lines(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "erp_extract_lines", schemas.EXTRACT_LINES)

    def all_bronze(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.BRONZE_TABLES}
