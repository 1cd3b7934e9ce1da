"""Quality checks, profiles and audits agree with their reference SQL."""

import pytest

from strata.jobs import quality
from strata.plans.quality import LINE_CHECKS
from tests.compare import assert_same_rows

QUALITY_JOBS = [
    "check_customer_ids", "check_product_ids", "check_whitespace", "profile_code_domains",
    "check_missing_cost", "check_birthdate_range", "audit_gender_mapping", "audit_country_mapping",
    "audit_measures", "check_string_length", "match_customer_sources", "check_customer_join_fanout",
    "profile_gender_conflicts", "audit_gender_preference", "check_single_current_product",
    "check_fact_foreign_keys", "check_date_order", "check_sales_consistency",
    "check_overlapping_versions", "find_repeated_sales_lines", "audit_date_repair",
    "check_products_without_category", "unmatched_erp_customers", "quarantine_silver_customers",
    "dq_scorecard", "check_silver_repairs",
]


@pytest.mark.parametrize("name", QUALITY_JOBS)
def test_quality_job_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(quality, name)(spark, sf001), sf001, name)


@pytest.mark.parametrize("name", ["check_customer_ids", "check_whitespace", "check_overlapping_versions", "dq_scorecard", "check_silver_repairs"])
def test_quality_job_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(quality, name)(spark, odd), odd, name)


def test_sorted_profiles_come_back_in_order(spark, sf001):
    rows = [(r.crm_gender, r.erp_gender) for r in quality.profile_gender_conflicts(spark, sf001).collect()]
    key = [((a is not None, a), (b is not None, b)) for a, b in rows]
    assert key == sorted(key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scorecard_keeps_the_rows_of_each_line_check(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    quality.dq_scorecard(spark, source_dir)
    for check in LINE_CHECKS:
        assert_same_rows(spark.table(f"dwh_quality.{check}"), source_dir, check)
