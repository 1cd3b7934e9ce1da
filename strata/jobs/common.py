"""Shared plumbing of the jobs: sources, in-memory layers, publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.plans import silver
from strata.plans.frames import Layers
from strata.sources.tables import SourceTables
from strata.sources.warehouse import Warehouse

WAREHOUSE_NAME = "dwh"


def sources(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def silver_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six silver tables, computed from the raw tables (not stored)."""
    return silver.build_silver(sources(spark, source_dir).all_bronze())


def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, WAREHOUSE_NAME)


def own_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new, empty warehouse, for jobs whose result depends on what their warehouse already holds."""
    return Warehouse(spark, f"{WAREHOUSE_NAME}_{purpose}_{uuid.uuid4().hex[:8]}")


def write_and_read(
    wh: Warehouse, df: DataFrame, layer: str, table: str, schema: StructType | None = None, **kwargs
) -> DataFrame:
    """Publish ``df`` as ``layer.table`` and return the exact version written."""
    wh.refresh_table(df, layer, table, schema, **kwargs)
    return wh.spark.table(wh.current_version(layer, table))


def layers(spark: SparkSession, source_dir: str) -> Layers:
    """Bronze read from ``source_dir``; silver and gold computed on demand."""
    return Layers(sources(spark, source_dir).all_bronze())
