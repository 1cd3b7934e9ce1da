"""Customer merge, version history and stable keys."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata.jobs import history as history_jobs
from strata.plans import silver
from tests.compare import assert_same_rows


CUSTOMER = "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, " \
    "cst_marital_status string, cst_gndr string, cst_create_date date"


def _rows(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stable_keys_keep_old_members(spark, sf001):
    keys = history_jobs.stable_surrogate_keys(spark, sf001)
    for entity in ("customer", "product"):
        rows = keys.where(F.col("entity") == entity).collect()
        values = sorted(r.surrogate_key for r in rows)
        assert values == list(range(1, len(values) + 1))
        assert len({r.natural_key for r in rows}) == len(rows)
        first = [r.surrogate_key for r in rows if r.assigned_in == "initial"]
        later = [r.surrogate_key for r in rows if r.assigned_in == "deliveries"]
        if later:
            assert min(later) > max(first)
    initial_customers = silver.silver_customers(history_jobs.sources(spark, sf001).crm_cust_info).count()
    assert keys.where("entity = 'customer' AND assigned_in = 'initial'").count() == initial_customers


def test_customer_dimension_history_matches_reference(spark, sf001):
    assert_same_rows(history_jobs.customer_dimension_history(spark, sf001), sf001, "customer_dimension_history")


def test_customer_dimension_history_has_one_current_version_per_customer(spark, sf0001):
    dim = history_jobs.customer_dimension_history(spark, sf0001)
    keys = sorted(r[0] for r in dim.select("customer_version_key").collect())
    assert keys == list(range(1, len(keys) + 1))
    current = dim.where("is_current").select("customer_id", "version").distinct()
    assert current.count() == dim.select("customer_id").distinct().count()
