"""Reports agree with their reference SQL."""

import datetime as dt

import pytest
from strata.plans import gold
from strata.plans import reports as report_plans
from strata.plans.frames import Layers
from strata.schemas import BRONZE

REPORT_JOBS = [
    "sales_by_country_category", "monthly_sales_trend", "running_total_sales", "product_performance_yoy",
    "customer_sales_summary", "product_sales_summary", "category_share", "top_products_per_category",
    "top_customers_per_country", "new_customers_by_month", "cohort_retention", "shipping_lead_time_by_month",
    "basket_size_distribution", "orders_per_customer_distribution", "repeat_customer_rate_by_year",
    "average_order_value_by_month", "customer_concentration", "sales_by_gender_marital", "sales_by_age_band",
    "product_line_mix_by_year", "customer_profile_by_country_gender", "product_margin_report", "sales_by_order_status",
    "products_bought_together", "historical_sales_margin", "customer_rfm_scores",
]


def test_order_status_on_built_lines(spark):
    # Made-up sales lines: one per status, a shipped-on-due-date line, and one without an order date.
    lines = [
        ("SO1", "P1", 1, 20240105, 20240110, 20240115, 100, 1, 100),
        ("SO2", "P1", 1, 20240106, 20240120, 20240115, 50, 1, 50),
        ("SO3", "P1", 2, 20240107, 0, 20240115, 30, 1, 30),
        ("SO4", "P1", 2, 20240108, 20240109, None, 20, 1, 20),
        ("SO5", "P1", 3, 0, 20240110, 20240109, 10, 1, 10),
        ("SO6", "P1", 3, 20240215, 20240220, 20240220, 5, 1, 5),
    ]
    bronze = {name: spark.createDataFrame([], schema) for name, schema in BRONZE.items()}
    bronze["crm_sales_details"] = spark.createDataFrame(lines, BRONZE["crm_sales_details"])
    got = {tuple(r) for r in report_plans.sales_by_order_status(Layers(bronze)).collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got == {
        (jan, "on_time", 1, 100), (jan, "late", 1, 50), (jan, "unshipped", 1, 30), (jan, "no_due_date", 1, 20),
        (None, "late", 1, 10), (feb, "on_time", 1, 5),
    }


def test_margin_uses_the_cost_valid_on_the_order_date(spark):
    # Made-up product versions and sales lines.
    day = lambda y, m, d: dt.datetime(y, m, d)
    versions = [
        (1, "BK-RD-P1", "Bike", 10, "R", day(2023, 1, 1), None),
        (2, "BK-RD-P1", "Bike", 20, "R", day(2024, 1, 15), None),
        (3, "BK-MT-P1", "Bike", 25, "R", day(2024, 1, 15), None),
    ]
    lines = [
        ("SO1", "p1 ", 1, 20240114, 0, 0, 100, 2, 50),
        ("SO2", "P1", 1, 20240115, 0, 0, 100, 2, 50),
        ("SO3", "P1", 1, 20221231, 0, 0, 30, 1, 30),
        ("SO4", "P1", 1, 0, 0, 0, 40, 1, 40),
        ("SO5", None, 1, 20240120, 0, 0, 7, 1, 7),
    ]
    bronze = {name: spark.createDataFrame([], schema) for name, schema in BRONZE.items()}
    bronze["crm_prd_info"] = spark.createDataFrame(versions, BRONZE["crm_prd_info"])
    bronze["crm_sales_details"] = spark.createDataFrame(lines, BRONZE["crm_sales_details"])
    got = {tuple(r) for r in report_plans.historical_sales_margin(Layers(bronze)).collect()}
    jan = dt.date(2024, 1, 1)
    assert got == {
        (jan, "BK_RD", 1, 100, 20, 80), (jan, "BK_MT", 1, 100, 50, 50), (jan, None, 1, 7, None, None),
        (dt.date(2022, 12, 1), None, 1, 30, None, None), (None, None, 1, 40, None, None),
    }


@pytest.fixture
def few_buyers(spark):
    # Made-up: ten customers and products, of which few are sold. The ERP holds customer 1 twice, two
    # categories share product number P1, and customer 99 and product P99 are unknown.
    day = dt.date(2024, 1, 1)
    lines = [("SO1", "P1", 1), ("SO1", "P2", 1), ("SO2", "p1 ", 2), ("SO3", "P1", 99), ("SO4", "P99", 1), ("SO5", None, None)] * 5
    rows = {
        "crm_sales_details": [(*line, 20240105, 20240110, 20240115, 10, 1, 10) for line in lines],
        "crm_cust_info": [(i, f"AW{i}", "A", "B", "S", "F", day) for i in range(1, 11)],
        "crm_prd_info": [(i, f"BK-RD-P{i}", "Bike", 10, "R", dt.datetime(2024, 1, 1), None) for i in range(1, 11)]
        + [(11, "BK-MT-P1", "Bike", 10, "M", dt.datetime(2024, 1, 1), None)],
        "erp_loc_a101": [("AW-1", "France"), ("AW-1", "Germany")],
        "erp_px_cat_g1v2": [("BK_RD", "Road", "Bikes", "Yes"), ("BK_MT", "Mountain", "Bikes", "Yes")],
    }
    return Layers({name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in BRONZE.items()})


FEW_BUYERS = {
    # Customer 1 and product P1 count twice, so a line of both stands in four rows.
    "monthly_sales_trend": {(dt.date(2024, 1, 1), 650, 65, 5, 2, 65)},
    "customer_sales_summary": {
        (1, "AW1", 2, 40, 400, 40, dt.date(2024, 1, 5), dt.date(2024, 1, 5), 0), (2, "AW2", 1, 10, 100, 10, dt.date(2024, 1, 5), dt.date(2024, 1, 5), 0),
    },
    "product_sales_summary": {
        ("P1", "Mountain", 3, 2, 400, 40, dt.date(2024, 1, 5), dt.date(2024, 1, 5), 10.0), ("P2", "Road", 1, 1, 100, 10, dt.date(2024, 1, 5), dt.date(2024, 1, 5), 10.0),
    },
    "product_performance_yoy": {("P1", 2024, 400, 400.0, 0.0, None, None), ("P2", 2024, 100, 100.0, 0.0, None, None)},
    "category_share": {("Mountain", 200, 200 / 650), ("Road", 300, 300 / 650), (None, 150, 150 / 650)},
    "top_products_per_category": {("Mountain", "P1", 200, 1), ("Road", "P1", 200, 1), ("Road", "P2", 100, 2)},
    "product_line_mix_by_year": {(2024, "Mountain", 200, 200 / 650), (2024, "Road", 300, 300 / 650), (2024, None, 150, 150 / 650)},
}


@pytest.mark.parametrize("name", FEW_BUYERS)
def test_report_never_joins_all_lines_to_a_whole_dimension(few_buyers, name, monkeypatch):
    smaller_sides, join = [], gold.star_join

    def counted(lines, dims, *args):
        size = lines.count()
        smaller_sides.extend(min(size, dim.count()) for dim, *_ in dims)
        return join(lines, dims, *args)

    monkeypatch.setattr(gold, "star_join", counted)
    got = {tuple(r) for r in getattr(report_plans, name)(few_buyers).collect()}
    assert got == FEW_BUYERS[name]
    assert max(smaller_sides) <= 4
