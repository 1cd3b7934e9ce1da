"""Physical plans: built-in operators only, no cartesian products, partial top-k before shuffles."""

import contextlib
import io

import pytest

from strata.jobs.common import layers
from strata.plans import approx, quality, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return layers(spark, sf0001)


def _no_python_no_cartesian(plan: str) -> None:
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in plan, bad


def test_silver_customers_take_a_partial_top_one_before_the_shuffle(run):
    plan = plan_of(run.silver["crm_cust_info"])
    _no_python_no_cartesian(plan)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_lookups_are_broadcast_and_the_scan_is_pruned(run):
    plan = plan_of(run.star.fact_sales)
    _no_python_no_cartesian(plan)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_filters_reach_the_scan(run):
    plan = plan_of(quality.check_missing_cost(run))
    assert "PushedFilters: [IsNull(prd_cost)]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


@pytest.mark.parametrize(
    "build",
    [
        reports.sales_by_country_category, reports.top_products_per_category, reports.customer_concentration,
        reports.cohort_retention, reports.monthly_sales_trend, quality.check_fact_foreign_keys,
        quality.check_whitespace, quality.audit_country_mapping,
    ],
)
def test_report_plans_use_builtins_only(run, build):
    _no_python_no_cartesian(plan_of(build(run)))


def test_top_k_is_limited_before_the_shuffle(run):
    plan = plan_of(reports.customer_concentration(run))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_spelling_groups_are_hash_aggregated(run):
    plan = plan_of(reports.sales_by_country_category(run))
    assert "SortAggregate" not in plan


def test_reports_join_each_dimension_once(run):
    star = run.star_sales(ranks=run.attributes.spelling_ranks("country", "category"))
    before_scan, *scans = star._jdf.queryExecution().optimizedPlan().toString().split("Relation [sls_")
    # The scan is the leftmost leaf, so the joins printed before it are those that its rows go through.
    assert len(scans) == 1 and before_scan.count("Join ") == 2


def test_sales_amounts_are_counted_before_products_are_joined(run):
    plan = approx.approx_sales_quantiles_by_category(run)._jdf.queryExecution().optimizedPlan().toString()
    before_scan = plan.split("Relation [sls_")[0]
    assert before_scan.count("Aggregate ") == 2
