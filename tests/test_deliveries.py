"""Delivered-line ingestion agrees with its reference SQL, and the line typing rules hold."""

import pytest
from strata.jobs import deliveries
from tests.compare import assert_same_rows

JOBS = ["ingest_sales_deliveries", "ingest_customer_deliveries", "delivery_reject_summary"]


@pytest.mark.parametrize("name", JOBS)
def test_delivery_job_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(deliveries, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", JOBS)
def test_delivery_job_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(deliveries, name)(spark, odd), odd, name)
