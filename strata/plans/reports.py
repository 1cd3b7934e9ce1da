"""Business reports over the gold star schema and the silver sales lines.

Every report is an aggregation that Spark computes partially on the map side
before shuffling, so a customer or product holding a large share of lines
costs no more than any other. Where a report needs a second step (ranks,
running totals, shares), it runs on the already-aggregated rows, which are
one per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import age_in_years, month_index, month_start
from strata.functions.keys import nk
from strata.operators.dimensional import assign_surrogate_key
from strata.operators.ranking import group_by_spelling, share_of_total, sum_or_zero, top_with_ties
from strata.plans.concurrent import run_all
from strata.plans.frames import Layers
from strata.plans.silver import RUN_DATE
from strata.session import checkpoint_dir


def _count() -> F.Column:
    return F.count(F.lit(1))


def sales_by_country_category(layers: Layers) -> DataFrame:
    """Sales, quantity, orders and lines per customer country and product category."""
    ranks = layers.attributes.spelling_ranks("country", "category")
    return group_by_spelling(
        layers.star_sales(["country"], ["category"], ranks),
        ["country", "category"],
        [],
        [
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.countDistinct("order_number").alias("orders"),
            _count().alias("lines"),
        ],
        ranks=ranks,
    )


def monthly_sales_trend(layers: Layers) -> DataFrame:
    """Sales, quantity, orders and distinct customers per order month."""
    return (
        layers.star_sales(["customer_id"], [])
        .where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.countDistinct("order_number").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            _count().alias("lines"),
        )
    )


def running_total_sales(layers: Layers) -> DataFrame:
    """Monthly sales with a running total restarting each year, and the average unit price."""
    monthly = (
        layers.star_sales([], []).where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"), F.avg("price").alias("avg_price"))
    )
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "month",
        "total_sales",
        F.sum(F.coalesce(F.col("total_sales"), F.lit(0))).over(ytd).cast("bigint").alias("running_total"),
        "avg_price",
    )


def product_performance_yoy(layers: Layers) -> DataFrame:
    """Each product's yearly sales compared with its own average year and with its previous year."""
    ranks = layers.attributes.spelling_ranks("product_number")
    sold = layers.attributes.product_totals([F.sum("sales_amount").alias("sales_amount")], ["product_number"], ranks, {"year": F.year("order_date")})
    yearly = group_by_spelling(
        sold.where(F.col("product_number").isNotNull() & F.col("year").isNotNull()),
        ["product_number"],
        ["year"],
        [sum_or_zero("sales_amount").alias("total_sales")],
        ranks=ranks,
    )
    product = Window.partitionBy(nk("product_number"))
    by_year = Window.partitionBy(nk("product_number")).orderBy("year")
    prev = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("total_sales").over(by_year))
    out = yearly.select(
        F.min("product_number").over(product).alias("product_number"),
        "year",
        "total_sales",
        F.avg("total_sales").over(product).alias("avg_sales"),
        prev.cast("bigint").alias("prev_year_sales"),
    )
    change = (
        F.when(F.col("total_sales") > F.col("prev_year_sales"), "increase")
        .when(F.col("total_sales") < F.col("prev_year_sales"), "decrease")
        .when(F.col("total_sales") == F.col("prev_year_sales"), "no change")
    )
    return out.select(
        "product_number",
        "year",
        "total_sales",
        "avg_sales",
        (F.col("total_sales") - F.col("avg_sales")).alias("diff_from_avg"),
        "prev_year_sales",
        change.alias("change"),
    )


def customer_sales_summary(layers: Layers) -> DataFrame:
    """Per customer: orders, lines, sales, quantity, first and last order, lifespan in months."""
    ranks = layers.attributes.spelling_ranks("customer_number")
    bought = layers.attributes.customer_totals(
        [
            F.countDistinct("order_number").alias("orders"),
            _count().alias("lines"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        ],
        ["customer_id"],
        ranks,
    )
    out = group_by_spelling(
        bought.where(F.col("customer_id").isNotNull()),
        [],
        ["customer_id"],
        [
            F.max("orders").alias("orders"),
            *(F.sum(c).cast("bigint").alias(c) for c in ("lines", "total_sales", "total_quantity")),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        ],
        smallest=["customer_number"],
        ranks=ranks,
    )
    return out.withColumn(
        "lifespan_months", (month_index("last_order") - month_index("first_order")).cast("int")
    )


def product_sales_summary(layers: Layers) -> DataFrame:
    """Per product: orders, customers, sales, quantity, first and last sale, average price."""
    ranks = layers.attributes.spelling_ranks("product_number", "category")
    sold = layers.attributes.product_totals(
        [
            F.countDistinct("order_number").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.min("order_date").alias("first_sale"),
            F.max("order_date").alias("last_sale"),
            F.avg("price").alias("avg_price"),
        ],
        ["product_number"],
        ranks,
        customer_columns=["customer_id"],
    )
    return group_by_spelling(
        sold.where(F.col("product_number").isNotNull()),
        ["product_number"],
        [],
        [
            F.max("orders").alias("orders"),
            F.max("customers").alias("customers"),
            *(F.sum(c).cast("bigint").alias(c) for c in ("total_sales", "total_quantity")),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.max("avg_price").alias("avg_price"),
        ],
        smallest=["category"],
        ranks=ranks,
    )


def category_share(layers: Layers) -> DataFrame:
    """Each product category's share of total sales."""
    ranks = layers.attributes.spelling_ranks("category")
    totals = group_by_spelling(
        layers.attributes.product_totals([F.sum("sales_amount").alias("sales_amount")], ["category"], ranks), ["category"], [], [sum_or_zero("sales_amount").alias("total_sales")],
        ranks=ranks,
    )
    return totals.select("category", "total_sales", share_of_total("total_sales").alias("share"))


def top_products_per_category(layers: Layers, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by sales amount in each category, ties included."""
    ranks = layers.attributes.spelling_ranks("category", "product_number")
    totals = group_by_spelling(
        layers.attributes.product_totals([F.sum("sales_amount").alias("sales_amount")], ["product_number"], ranks).where(F.col("product_number").isNotNull()),
        ["category", "product_number"],
        [],
        [sum_or_zero("sales_amount").alias("total_sales")],
        ranks=ranks,
    )
    top = top_with_ties(totals, [nk("category")], [F.col("total_sales").desc()], k)
    return top.select("category", "product_number", "total_sales", "rank")


def top_customers_per_country(layers: Layers, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest sales in each country, ties included."""
    ranks = layers.attributes.spelling_ranks("country")
    totals = group_by_spelling(
        layers.star_sales(["customer_id"], [], ranks).where(F.col("customer_id").isNotNull()),
        ["country"],
        ["customer_id"],
        [sum_or_zero("sales_amount").alias("total_sales")],
        ranks=ranks,
    )
    top = top_with_ties(totals, [nk("country")], [F.col("total_sales").desc()], k)
    return top.select("country", "customer_id", "total_sales", "rank")


def _first_orders(layers: Layers) -> DataFrame:
    return (
        layers.star_sales(["customer_id"], [])
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"))
    )


def new_customers_by_month(layers: Layers) -> DataFrame:
    """Customers whose first dated order falls in each month."""
    return (
        _first_orders(layers)
        .groupBy(month_start("first_order").alias("month"))
        .agg(_count().alias("new_customers"))
    )


def cohort_retention(layers: Layers) -> DataFrame:
    """Per monthly cohort of first-time buyers, how many are active in each later month.

    A customer's active months are collected as a set during the one
    shuffle by customer, partially on the map side, so even the busiest
    customer contributes at most one entry per month.
    """
    active = (
        layers.star_sales(["customer_id"], [])
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("order_date")).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    counts = active.groupBy(
        "cohort_month", (month_index("month") - month_index("cohort_month")).cast("int").alias("month_offset")
    ).agg(_count().alias("active_customers"))
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(cohort)
    return counts.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_customers")


def shipping_lead_time_by_month(layers: Layers) -> DataFrame:
    """Per order month: lines, dated lines, average and longest days to ship, late shipments."""
    s = layers.silver["crm_sales_details"].where(F.col("sls_order_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return s.groupBy(month_start("sls_order_dt").alias("month")).agg(
        _count().alias("lines"),
        F.count("sls_ship_dt").alias("dated_lines"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("shipped_late"),
    )


def sales_by_order_status(layers: Layers) -> DataFrame:
    """Per order month and delivery status: lines and sales.

    A line is 'unshipped' without a ship date, 'late' when shipped after its
    due date, 'on_time' when shipped on or before it, and 'no_due_date' when
    shipped without a due date to compare with. Lines without an order date
    are kept under a NULL month, so the counts add up to every sales line.
    """
    ship, due = F.col("sls_ship_dt"), F.col("sls_due_dt")
    status = (
        F.when(ship.isNull(), F.lit("unshipped"))
        .when(due.isNull(), F.lit("no_due_date"))
        .when(ship > due, F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return (
        layers.silver["crm_sales_details"]
        .groupBy(month_start("sls_order_dt").alias("month"), status.alias("status"))
        .agg(_count().alias("lines"), F.sum("sls_sales").cast("bigint").alias("sales"))
    )


def basket_size_distribution(layers: Layers) -> DataFrame:
    """How many orders have each number of lines."""
    per_order = layers.silver["crm_sales_details"].groupBy("sls_ord_num").agg(_count().alias("lines_per_order"))
    return per_order.groupBy("lines_per_order").agg(_count().alias("orders"))


def orders_per_customer_distribution(layers: Layers) -> DataFrame:
    """How many customers placed each number of distinct orders."""
    per_customer = (
        layers.silver["crm_sales_details"]
        .where(F.col("sls_cust_id").isNotNull())
        .groupBy("sls_cust_id")
        .agg(F.countDistinct("sls_ord_num").alias("orders_per_customer"))
    )
    return per_customer.groupBy("orders_per_customer").agg(_count().alias("customers"))


def repeat_customer_rate_by_year(layers: Layers) -> DataFrame:
    """Per year: buying customers, those with two or more orders, and their share."""
    per_customer = (
        layers.silver["crm_sales_details"]
        .where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("year"), "sls_cust_id")
        .agg(F.countDistinct("sls_ord_num").alias("_orders"))
    )
    out = per_customer.groupBy("year").agg(
        _count().alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers")
    )
    return out.withColumn("repeat_rate", F.try_divide(F.col("repeat_buyers").cast("double"), F.col("buyers")))


def average_order_value_by_month(layers: Layers) -> DataFrame:
    """Average repaired sales amount per order, by order month."""
    out = (
        layers.silver["crm_sales_details"]
        .where(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(F.countDistinct("sls_ord_num").alias("orders"), sum_or_zero("sls_sales").alias("total_sales"))
    )
    return out.withColumn("avg_order_value", F.try_divide(F.col("total_sales").cast("double"), F.col("orders")))


def customer_concentration(layers: Layers, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest repaired sales and their cumulative share."""
    sales = layers.silver["crm_sales_details"]
    grand_total = sales.agg(F.sum("sls_sales").cast("double").alias("g")).first()["g"]
    totals = (
        sales.where(F.col("sls_cust_id").isNotNull())
        .groupBy("sls_cust_id")
        .agg(sum_or_zero("sls_sales").alias("total_sales"))
    )
    top = top_with_ties(totals, [], [F.col("total_sales").desc()], k)
    share = F.try_divide(F.col("total_sales").cast("double"), F.lit(grand_total).cast("double"))
    upto = Window.orderBy(F.col("total_sales").desc(), F.col("sls_cust_id").asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return top.select(
        "sls_cust_id", "total_sales", "rank", share.alias("share"), F.sum(share).over(upto).alias("cumulative_share")
    )


RFM_MEASURES = {"recency_score": "recency_days", "frequency_score": "orders", "monetary_score": "total_sales"}


def customer_rfm_scores(layers: Layers, as_of: dt.date = RUN_DATE, grades: int = 5) -> DataFrame:
    """Every buying customer's recency, order frequency and sales, each scored from 1 to ``grades``.

    A score tells how large a share of all customers does strictly worse, so
    equal values share a score. Only the values at the ``grades - 1`` limits
    are needed: they are read off a distributed numbering of the sorted
    customers, and no task ranks them all.
    """
    bought = layers.silver["crm_sales_details"].where(F.col("sls_cust_id").isNotNull()).groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.date_diff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
        F.countDistinct("sls_ord_num").alias("orders"),
        sum_or_zero("sls_sales").alias("total_sales"),
    )
    checkpoint_dir(bought.sparkSession)
    bought = bought.checkpoint()
    customers = bought.count()
    # From worst to best; without a dated order is worst of all.
    merits = {"recency_days": F.coalesce(-F.col("recency_days").cast("bigint"), F.lit(-(2**40))), "orders": F.col("orders"), "total_sales": F.col("total_sales")}
    limits = [-(-customers * g // grades) for g in range(1, grades)]

    def score(measure: str) -> F.Column:
        merit = merits[measure]
        numbered = assign_surrogate_key(bought.select(merit.alias("merit")), "place", [F.col("merit").asc()])
        at = {r["place"]: r["merit"] for r in numbered.where(F.col("place").isin(limits)).collect()}
        return sum((F.when(merit > at[place], 1).otherwise(0) for place in limits if place in at), F.lit(1)).cast("int")

    scores = run_all([(lambda m=m: score(m)) for m in RFM_MEASURES.values()])
    return bought.select("customer_id", "recency_days", "orders", "total_sales", *(s.alias(n) for s, n in zip(scores, RFM_MEASURES, strict=True)))


def sales_by_gender_marital(layers: Layers) -> DataFrame:
    """Sales and customers by customer gender and marital status."""
    ranks = layers.attributes.spelling_ranks("gender", "marital_status")
    star = layers.star_sales(["customer_id", "gender", "marital_status"], [], ranks)
    return group_by_spelling(
        star,
        ["gender", "marital_status"],
        [],
        [F.countDistinct("customer_id").alias("customers"), F.sum("sales_amount").cast("bigint").alias("total_sales"), _count().alias("lines")],
        ranks=ranks,
    )


def sales_by_age_band(layers: Layers) -> DataFrame:
    """Sales and customers by the customer's age at the order date, in ten-year bands."""
    star = layers.star_sales(["customer_id", "birthdate"], [])
    band = (F.floor(age_in_years("birthdate", "order_date") / 10) * 10).cast("int")
    return star.groupBy(band.alias("age_band")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        _count().alias("lines"),
    )


def product_line_mix_by_year(layers: Layers) -> DataFrame:
    """Each product line's sales and share of its year's sales."""
    totals = (
        layers.attributes.product_totals([F.sum("sales_amount").alias("sales_amount")], ["product_line"], by={"year": F.year("order_date")})
        .where(F.col("year").isNotNull())
        .groupBy("year", "product_line")
        .agg(sum_or_zero("sales_amount").alias("total_sales"))
    )
    return totals.select("year", "product_line", "total_sales", share_of_total("total_sales", ["year"]).alias("share"))


def customer_profile_by_country_gender(layers: Layers) -> DataFrame:
    """Customer dimension rows and distinct customers by country and gender."""
    return group_by_spelling(
        layers.attributes.customers,
        ["country", "gender"],
        [],
        [_count().alias("dim_rows"), F.countDistinct("customer_id").alias("customers")],
    )


def product_margin_report(layers: Layers) -> DataFrame:
    """Per current product: cost beside average realised unit price and the margin."""
    per_key = (
        layers.star.fact_sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_count().alias("lines"), F.avg("price").alias("avg_price"))
    )
    dims = layers.star.dim_products.select("product_key", "product_number", "category", "cost")
    out = dims.join(per_key, "product_key", "left")
    return out.select(
        "product_key",
        "product_number",
        "category",
        "cost",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "avg_price",
        (F.col("avg_price") - F.col("cost")).alias("margin"),
    )


def products_bought_together(layers: Layers, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with their lift over chance.

    A product counts once per order, and spellings that differ in case or
    trailing spaces are one product. Lines without an order number or a
    product are left out.
    """
    lines = layers.bronze["crm_sales_details"].where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
    bought = lines.select("sls_ord_num", nk("sls_prd_key").alias("product")).distinct()
    orders = bought.groupBy("product").agg(_count().alias("orders"))
    all_orders = lines.agg(F.count_distinct("sls_ord_num")).scalar()
    a, b = (bought.withColumnRenamed("product", name) for name in ("product_a", "product_b"))
    pairs = (
        a.join(b, "sls_ord_num")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(_count().alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    for side in "ab":
        pairs = pairs.join(orders.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def historical_sales_margin(layers: Layers) -> DataFrame:
    """Sales, cost and margin per order month and category, each line at the cost valid on its order date.

    A line's product version is the one that started last up to its order
    date. Sales are first summed per product and day, and versions become
    ranges that do not overlap, so each sum meets one version at most and a
    best seller brings no more rows than there are days.
    """
    latest = F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("version")
    starts = (
        layers.silver["crm_prd_info"].where(F.col("prd_start_dt").isNotNull())
        .groupBy(nk("prd_key").alias("number"), F.col("prd_start_dt").alias("since")).agg(latest)
    )
    until = F.lead("since").over(Window.partitionBy("number").orderBy("since"))
    versions = starts.select("number", "since", until.alias("until"), "version.prd_cost", "version.cat_id")
    sales, quantity = F.col("sls_sales").cast("bigint"), F.col("sls_quantity").cast("bigint")
    daily = (
        layers.silver["crm_sales_details"].groupBy(nk("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day"))
        .agg(
            _count().alias("lines"),
            F.sum(sales).alias("sales"),
            F.sum(quantity).alias("quantity"),
            F.sum(F.when(quantity.isNotNull(), sales)).alias("known_sales"),
            F.sum(F.when(sales.isNotNull(), quantity)).alias("known_quantity"),
        )
    )
    valid = (F.col("product") == F.col("number")) & (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return (
        daily.join(versions, valid, "left")
        .groupBy(month_start("day").alias("order_month"), F.col("cat_id").alias("category_id"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("sales").alias("sales"),
            F.sum(F.col("quantity") * F.col("prd_cost")).alias("cost"),
            F.sum(F.col("known_sales") - F.col("known_quantity") * F.col("prd_cost")).alias("margin"),
        )
    )
