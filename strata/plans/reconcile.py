"""Reconciliations between layers: every row and every amount accounted for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.functions.dates import parse_int_date
from strata.functions.measures import repaired_amount
from strata.operators.ranking import sum_or_zero
from strata.plans.frames import Layers

ROW_RECONCILIATION = StructType(
    [StructField("entity", StringType())]
    + [
        StructField(c, LongType())
        for c in ("bronze_rows", "dropped_null_key", "dropped_duplicate", "dropped_history", "silver_rows", "gold_rows")
    ]
)


def layer_row_reconciliation(layers: Layers) -> DataFrame:
    """Row counts from bronze through silver to gold, with every drop explained.

    silver_rows = bronze_rows - dropped_null_key - dropped_duplicate, and
    gold_rows = silver_rows - dropped_history + rows added by join fan-out.
    Each count is one aggregation over its table; the three report rows are
    assembled from those few numbers.
    """
    b, s, g = layers.bronze, layers.silver, layers.star
    cust = b["crm_cust_info"].agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("cst_id").isNull()).alias("null_id")).first()
    silver_customers = s["crm_cust_info"].count()
    products = b["crm_prd_info"].count()
    prd = s["crm_prd_info"].agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prd_end_dt").isNotNull()).alias("closed")).first()
    sales = b["crm_sales_details"].count()
    silver_sales = s["crm_sales_details"].count()
    rows = [
        ("customers", cust["n"], cust["null_id"], cust["n"] - cust["null_id"] - silver_customers, 0, silver_customers, g.customers_rows),
        ("products", products, 0, 0, prd["closed"], prd["n"], g.products_rows),
        ("sales", sales, 0, 0, 0, silver_sales, g.fact_sales.count()),
    ]
    return layers.bronze["crm_cust_info"].sparkSession.createDataFrame(rows, ROW_RECONCILIATION)


def sales_amount_reconciliation(layers: Layers) -> DataFrame:
    """Yearly sales amounts in raw lines, repaired silver lines and the gold fact.

    The raw and repaired sums come from one pass over the raw lines (the
    repair is a row-level expression); the fact is aggregated by year on its
    own; the two small yearly tables are joined, NULL year matching NULL.
    """
    raw = layers.bronze["crm_sales_details"]
    repaired = repaired_amount("sls_sales", "sls_quantity", "sls_price")
    lines = raw.select(
        F.year(parse_int_date("sls_order_dt")).alias("year"), F.col("sls_sales").alias("raw"), repaired.alias("repaired")
    )
    by_year = lines.groupBy("year").agg(
        sum_or_zero("raw").alias("bronze_sales"),
        sum_or_zero("repaired").alias("silver_sales"),
        F.count_if(~F.col("repaired").eqNullSafe(F.col("raw"))).alias("repaired_lines"),
        F.count(F.lit(1)).alias("silver_lines"),
    )
    fact = (
        layers.star.fact_sales.groupBy(F.year("order_date").alias("fact_year"))
        .agg(sum_or_zero("sales_amount").alias("gold_sales"), F.count(F.lit(1)).alias("fact_lines"))
    )
    joined = by_year.join(fact, by_year["year"].eqNullSafe(fact["fact_year"]), "left")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        "bronze_sales",
        "silver_sales",
        F.coalesce(F.col("gold_sales"), F.lit(0)).cast("bigint").alias("gold_sales"),
        F.col("repaired_lines").cast("bigint").alias("repaired_lines"),
        (F.coalesce(F.col("fact_lines"), F.lit(0)) - F.col("silver_lines")).cast("bigint").alias("fanout_lines"),
    )
