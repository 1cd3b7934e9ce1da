"""Approximate reports with bounded memory per task.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``): both merge
partial sketches from every map task, so a group of any size costs a fixed
amount of memory. Heavy hitters are counted exactly with a map-side
combined aggregation, whose output per task is bounded by the number of
distinct products and which spills to disk when it must; the reported set
is small (at most 100 products can each hold 1% of lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import month_start
from strata.functions.keys import nk
from strata.operators.ranking import group_by_spelling
from strata.plans.frames import Layers

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most lines / accuracy.
QUANTILE_ACCURACY = 10_000
# Products holding at least this share of all sales lines are heavy.
HEAVY_SHARE = 0.01


def repeat_rows(df: DataFrame, times: str, most: int = 100_000) -> DataFrame:
    """Each row as often as its column ``times`` says, in place of that column.

    ``most`` rows at a time are laid out in memory, however often a row is repeated.
    """
    blocks = df.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(times) - 1, F.lit(most).cast("bigint"))))
    block = F.array_repeat(F.lit(True), F.least(F.lit(most), F.col(times) - F.col("_start")).cast("int"))
    return blocks.withColumn("_copy", F.explode(block)).drop(times, "_start", "_copy")


def approx_distinct_customers_by_month(layers: Layers) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    s = layers.silver["crm_sales_details"].where(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()
    )
    return s.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.approx_count_distinct("sls_cust_id", DISTINCT_RSD).alias("approx_customers")
    )


def approx_sales_quantiles_by_category(layers: Layers) -> DataFrame:
    """Median, 90th and 99th percentile of line sales amount per product category."""
    ranks = layers.attributes.spelling_ranks("category")
    # Lines of one product and amount are counted before products are joined, so only the counts are shuffled.
    counted = layers.attributes.product_totals(
        [F.count(F.lit(1)).alias("_lines")], ["category"], ranks, {"sales_amount": F.col("sales_amount")},
    )
    sold = repeat_rows(counted.where(F.col("sales_amount").isNotNull()), "_lines")
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = group_by_spelling(
        sold, ["category"], [], [F.count(F.lit(1)).alias("lines"), q.alias("_q")],
        ranks=ranks,
    )
    return out.select(
        "category",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_heavy_products(layers: Layers) -> DataFrame:
    """Products (normalised raw sales key) with at least 1% of all sales lines, with line counts."""
    keyed = layers.bronze["crm_sales_details"].select(nk("sls_prd_key").alias("product_key")).where(
        F.col("product_key").isNotNull()
    )
    counts = keyed.groupBy("product_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return counts.where(F.col("approx_lines") >= F.lit(HEAVY_SHARE * total))
