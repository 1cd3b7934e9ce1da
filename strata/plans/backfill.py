"""Backfill of the silver sales table, one order year at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.dates import parse_int_date
from strata.plans.silver import repair_sales_columns
from strata.sources.batches import BatchedTable
from strata.sources.warehouse import Warehouse

SALES = schemas.SILVER["crm_sales_details"]
UNDATED = "undated"


def sales_batches(wh: Warehouse) -> BatchedTable:
    """The silver sales table as one that grows by years; the table itself stamps the load time."""
    table = BatchedTable(wh, "silver", "crm_sales_details", SALES, {"dwh_create_date": "localtimestamp()"})
    columns = schemas.columns(SALES)
    wh.publish_view("silver", "crm_sales_details", f"SELECT {', '.join(columns)} FROM {table.table} WHERE {table.visible()}", columns)
    return table


def backfill_silver_sales(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Append the repaired sales lines by order year, those without an order date last; reports every year loaded.

    Years that are there already are skipped, so a backfill that was stopped
    goes on where it was. Each year reads only the raw lines whose integer date
    lies in it, a filter that the scan applies.
    """
    table = sales_batches(wh)
    found = raw.select(F.year(parse_int_date("sls_order_dt")).alias("year")).distinct().collect()
    years = sorted((r["year"] for r in found), key=lambda y: (y is None, y or 0))
    done = table.done()
    for year in years:
        name = UNDATED if year is None else str(year)
        if name in done:
            continue
        lines = raw if year is None else raw.where(F.col("sls_order_dt").between(year * 10_000, year * 10_000 + 9_999))
        repaired = repair_sales_columns(lines)
        own = repaired.where(F.col("sls_order_dt").isNull() if year is None else F.year("sls_order_dt") == year)
        table.append(own.select(*(F.col(f.name).cast(f.dataType) for f in SALES.fields if f.name != "dwh_create_date")), name)
    loaded = table.rows().groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("sales"), F.count_if(F.col("dwh_create_date").isNull()).alias("unstamped")
    )
    report, total = [], 0
    for r in sorted(loaded.collect(), key=lambda r: (r["batch"] == UNDATED, r["batch"])):
        total += r["lines"]
        report.append((None if r["batch"] == UNDATED else int(r["batch"]), r["lines"], r["sales"], total, r["unstamped"]))
    return wh.spark.createDataFrame(report, "order_year int, lines bigint, sales bigint, lines_after bigint, unstamped bigint")
