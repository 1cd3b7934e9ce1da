"""Reconciliations agree with reference SQL; approximate reports stay within their error bounds."""

import math

import pytest

from strata.jobs import summaries
from strata.jobs.reference_sql import reference_sql
from strata.plans.approx import repeat_rows
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", ["layer_row_reconciliation", "sales_amount_reconciliation", "approx_heavy_products"])
def test_summary_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(summaries, name)(spark, sf001), sf001, name)


def test_reconciliation_laws(spark, sf001):
    for r in summaries.layer_row_reconciliation(spark, sf001).collect():
        assert r.silver_rows == r.bronze_rows - r.dropped_null_key - r.dropped_duplicate
        assert r.gold_rows >= r.silver_rows - r.dropped_history


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    got = {r.month: r.approx_customers for r in summaries.approx_distinct_customers_by_month(spark, sf001).collect()}
    cols, exact = duckdb_rows(sf001, f"""
        WITH s AS ({reference_sql('silver_sales')})
        SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(DISTINCT sls_cust_id) FROM s
        WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1""")
    exact = dict(exact)
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.category: r for r in summaries.approx_sales_quantiles_by_category(spark, sf001).collect()}
    cols, rows = duckdb_rows(sf001, f"""
        SELECT min(category) AS category, list(sales_amount ORDER BY sales_amount) AS amounts
        FROM ({reference_sql('star_sales')}) WHERE sales_amount IS NOT NULL GROUP BY upper(rtrim(category, ' '))""")
    assert set(got) == {c for c, _ in rows}
    for category, amounts in rows:
        n = len(amounts)
        r = got[category]
        assert r.lines == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = max(1, target - math.ceil(0.01 * n))
            hi = min(n, target + math.ceil(0.01 * n))
            assert amounts[lo - 1] <= value <= amounts[hi - 1]


def test_rows_are_repeated_in_blocks(spark):
    counted = spark.createDataFrame([("a", 1), ("b", 6), ("c", 7), (None, 3)], "name string, n bigint")
    got = [r.name for r in repeat_rows(counted, "n", most=3).collect()]
    assert sorted(got, key=str) == [None] * 3 + ["a"] + ["b"] * 6 + ["c"] * 7
