"""Report jobs over the gold star schema and the silver sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import layers
from strata.plans import reports


def sales_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, orders and lines per customer country and product category."""
    return reports.sales_by_country_category(layers(spark, source_dir))


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity, orders and distinct customers per order month."""
    return reports.monthly_sales_trend(layers(spark, source_dir))


def running_total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with a running total restarting each year, and the average unit price."""
    return reports.running_total_sales(layers(spark, source_dir))


def product_performance_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's yearly sales against its own average year and its previous year."""
    return reports.product_performance_yoy(layers(spark, source_dir))


def customer_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, lines, sales, quantity, first and last order, lifespan in months."""
    return reports.customer_sales_summary(layers(spark, source_dir))


def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: orders, customers, sales, quantity, first and last sale, average price."""
    return reports.product_sales_summary(layers(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product category's share of total sales."""
    return reports.category_share(layers(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` best-selling products by sales amount in each category, ties included."""
    return reports.top_products_per_category(layers(spark, source_dir))


def top_customers_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` customers with the largest sales in each country, ties included."""
    return reports.top_customers_per_country(layers(spark, source_dir))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose first dated order falls in each month."""
    return reports.new_customers_by_month(layers(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly cohort of first-time buyers, how many are active in each later month."""
    return reports.cohort_retention(layers(spark, source_dir))


def shipping_lead_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: lines, dated lines, average and longest days to ship, late shipments."""
    return reports.shipping_lead_time_by_month(layers(spark, source_dir))


def sales_by_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: lines and sales that are unshipped, late, on time or without a due date."""
    return reports.sales_by_order_status(layers(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have each number of lines."""
    return reports.basket_size_distribution(layers(spark, source_dir))


def orders_per_customer_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers placed each number of distinct orders."""
    return reports.orders_per_customer_distribution(layers(spark, source_dir))


def repeat_customer_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: buying customers, those with two or more orders, and their share."""
    return reports.repeat_customer_rate_by_year(layers(spark, source_dir))


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average repaired sales amount per order, by order month."""
    return reports.average_order_value_by_month(layers(spark, source_dir))


def customer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` customers with the largest repaired sales and their cumulative share."""
    return reports.customer_concentration(layers(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buying customer scored from 1 to 5 on recency, order frequency and sales."""
    return reports.customer_rfm_scores(layers(spark, source_dir))


def sales_by_gender_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and customers by customer gender and marital status."""
    return reports.sales_by_gender_marital(layers(spark, source_dir))


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and customers by the customer's age at the order date, in ten-year bands."""
    return reports.sales_by_age_band(layers(spark, source_dir))


def product_line_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product line's sales and share of its year's sales."""
    return reports.product_line_mix_by_year(layers(spark, source_dir))


def customer_profile_by_country_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows and distinct customers by country and gender."""
    return reports.customer_profile_by_country_gender(layers(spark, source_dir))


def product_margin_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current product: cost beside average realised unit price and the margin."""
    return reports.product_margin_report(layers(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share two or more orders, with how much more often than by chance."""
    return reports.products_bought_together(layers(spark, source_dir))


def historical_sales_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cost and margin per order month and category, at the cost valid on each order date."""
    return reports.historical_sales_margin(layers(spark, source_dir))
