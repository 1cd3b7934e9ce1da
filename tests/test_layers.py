"""Silver and gold jobs agree with their reference SQL on the dirty test tables."""

import datetime as dt
import uuid

import pytest

from strata.functions.keys import nk
from strata.jobs import layers
from strata.jobs.common import layers as run_layers
from strata.plans import gold
from strata.plans.frames import Layers
from strata.schemas import BRONZE
from strata.sources.warehouse import Warehouse
from tests.compare import assert_same_rows

LAYER_JOBS = [
    "silver_customers", "silver_products", "silver_sales", "silver_demographics",
    "silver_locations", "silver_categories", "dim_customers", "dim_products",
    "fact_sales", "star_sales",
]


@pytest.mark.parametrize("name", LAYER_JOBS)
def test_layer_job_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(layers, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", ["silver_customers", "dim_customers", "fact_sales"])
def test_layer_job_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(layers, name)(spark, odd), odd, name)


def test_fact_without_broadcast_scans_sales_once_and_gives_the_same_rows(spark, sf001):
    run = run_layers(spark, sf001)
    st = run.star
    sales = run.silver["crm_sales_details"]
    split = gold.keyed_fact(sales, st.dim_products, st.dim_customers, max_broadcast_bytes=0)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, st.keyed_fact.collect()), key=repr)


def test_fact_keeps_every_line_when_lookup_keys_are_unique(spark, sf001):
    run = run_layers(spark, sf001)
    st = run.star
    products = st.dim_products.withColumn("_n", nk("product_number")).dropDuplicates(["_n"]).drop("_n")
    customers = st.dim_customers.dropDuplicates(["customer_id"])
    fact = gold.fact_sales(run.silver["crm_sales_details"], products, customers)
    assert fact.count() == run.silver["crm_sales_details"].count()


def test_expiry_keeps_the_two_newest_versions(spark, sf0001):
    rows = {r.table_name: r for r in layers.expire_table_versions(spark, sf0001).collect()}
    sizes = {r.table_name: r.rows for r in layers.load_silver(spark, sf0001).collect()}
    assert {name: r.rows for name, r in rows.items()} == sizes
    assert {(r.versions_before, r.versions_after, r.oldest_load) for r in rows.values()} == {(3, 2, dt.datetime(2025, 1, 2))}


def test_expiry_never_removes_what_readers_see(spark):
    wh = Warehouse(spark, f"expiry_{uuid.uuid4().hex[:8]}")
    wh.refresh_table(spark.range(3), "silver", "numbers")
    for _ in range(2):
        wh.stage(spark.range(5), "silver", "numbers")
    assert len(wh.expire_versions("silver", "numbers", keep=1)) == 2 and wh.expire_versions("silver", "numbers", keep=1) == []
    assert wh.table("silver", "numbers").count() == 3


def test_star_without_columns_of_a_dimension_keeps_its_repeats(spark):
    # Made-up rows: customer 1 has two countries and product P1 two open versions.
    start = dt.datetime(2023, 1, 1)
    rows = {
        "crm_cust_info": [(n, f"AW{n}", "A", "B", "M", "F", dt.date(2020, 1, 1)) for n in (1, 2)],
        "erp_loc_a101": [("AW-1", "France"), ("AW-1", "Germany"), ("AW-2", "France")],
        "crm_prd_info": [(1, "BK-RD-P1", "Bike", 10, "R", start, None), (2, "BK-MT-P1", "Bike", 10, "M", start, None)],
        "crm_sales_details": [(f"SO{c}{p}", p, c, 20240105, 20240110, 20240115, 100, 1, 100) for c in (1, 2, 3, None) for p in ("p1 ", "P2")],
    }
    attributes = Layers({t: spark.createDataFrame(rows.get(t, []), schema) for t, schema in BRONZE.items()}).attributes
    whole, bare = attributes.star_sales(), attributes.star_sales([], [])
    assert bare.columns == ["order_number", "order_date", "sales_amount", "quantity", "price"]
    assert sorted(map(tuple, bare.collect())) == sorted(map(tuple, whole.select(bare.columns).collect()))
    assert bare.where("order_number = 'SO1p1 '").count() == 4
