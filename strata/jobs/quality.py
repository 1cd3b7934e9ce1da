"""Data-quality jobs: checks, profiles, audits and the quality scorecard."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from strata.jobs.common import layers, warehouse, write_and_read
from strata.plans import quality as checks
from strata.plans.concurrent import run_all
from strata.plans.frames import Layers
from strata.sources.warehouse import Warehouse


def check_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ids that are NULL or repeated."""
    return checks.check_customer_ids(layers(spark, source_dir))


def check_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product version ids that are NULL or repeated."""
    return checks.check_product_ids(layers(spark, source_dir))


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values with stray leading or trailing spaces."""
    return checks.check_whitespace(layers(spark, source_dir))


def profile_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw gender and maintenance spellings."""
    return checks.profile_code_domains(layers(spark, source_dir))


def check_missing_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions without a cost."""
    return checks.check_missing_cost(layers(spark, source_dir))


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw birthdates that are implausibly old or in the future."""
    return checks.check_birthdate_range(layers(spark, source_dir))


def audit_gender_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ERP gender spellings and their standardised values."""
    return checks.audit_gender_mapping(layers(spark, source_dir))


def audit_country_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ERP country spellings and their standardised values."""
    return checks.audit_country_mapping(layers(spark, source_dir))


def audit_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales measures beside their repaired values."""
    return checks.audit_measures(layers(spark, source_dir))


def check_string_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw text values over the 50-character limit."""
    return checks.check_string_length(layers(spark, source_dir))


def check_customer_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers multiplied by the CRM/ERP joins."""
    return checks.check_customer_join_fanout(layers(spark, source_dir))


def match_customer_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers present in all three sources."""
    return checks.match_customer_sources(layers(spark, source_dir))


def profile_gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct CRM/ERP gender pairs."""
    return checks.profile_gender_conflicts(layers(spark, source_dir))


def audit_gender_preference(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gender the dimension picks for each CRM/ERP pair."""
    return checks.audit_gender_preference(layers(spark, source_dir))


def check_single_current_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers with several current rows."""
    return checks.check_single_current_product(layers(spark, source_dir))


def check_fact_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows without a customer or product dimension row."""
    return checks.check_fact_foreign_keys(layers(spark, source_dir))


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines ordered after shipping or due date."""
    return checks.check_date_order(layers(spark, source_dir))


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines whose measures still disagree."""
    return checks.check_sales_consistency(layers(spark, source_dir))


def check_overlapping_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with inconsistent source validity."""
    return checks.check_overlapping_versions(layers(spark, source_dir))


def find_repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines delivered more than once."""
    return checks.find_repeated_sales_lines(layers(spark, source_dir))


def audit_date_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw integer dates that silver clears, per column and reason."""
    return checks.audit_date_repair(layers(spark, source_dir))


def check_products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products whose category is unknown."""
    return checks.check_products_without_category(layers(spark, source_dir))


def unmatched_erp_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP ids that match no CRM customer."""
    return checks.unmatched_erp_customers(layers(spark, source_dir))


def quarantine_silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customer rows left out of silver, written as a quarantine table beside silver."""
    rows = checks.quarantine_silver_customers(layers(spark, source_dir))
    return write_and_read(warehouse(spark), rows, "silver", "crm_cust_info_quarantine")


SCORECARD_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)


def _check_sales_lines(wh: Warehouse, run: Layers) -> dict[str, int]:
    """Store the findings of all checks on sales lines, publish each check as a view over them; violations per check."""
    version, rows = wh.stage(checks.sales_line_findings(run), "quality", "sales_line_findings")
    wh.validate(version, rows)
    found = {r["finding"]: r["count"] for r in wh.spark.table(version).groupBy("finding").count().collect()}
    for check, (columns, findings) in checks.LINE_CHECKS.items():
        shown = ", ".join(f"{value} AS {name}" for name, value in columns.items())
        listed = ", ".join(f"'{f}'" for f in findings)
        wh.publish_view("quality", check, f"SELECT {shown} FROM {version} WHERE finding IN ({listed})", list(columns))
    return {check: sum(found.get(f, 0) for f in findings) for check, (_, findings) in checks.LINE_CHECKS.items()}


def dq_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every check in one job, keep each check's violation rows, report their counts.

    Violation rows can be read as ``dwh_quality.<check>``. All checks on single
    sales lines share one pass over them. The result is a handful of rows.
    """
    wh = warehouse(spark)
    run = layers(spark, source_dir)
    one = lambda name: {name: wh.refresh_table(checks.SCORECARD_CHECKS[name](run), "quality", name)}
    steps = [lambda: _check_sales_lines(wh, run), *((lambda n=n: one(n)) for n in checks.SCORECARD_CHECKS)]
    run.silver  # shared by the checks that run side by side
    counts = reduce(or_, run_all(steps))
    return spark.createDataFrame([(n, c, c == 0) for n, c in counts.items()], SCORECARD_SCHEMA)


def check_silver_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each rule before and after the silver load; those left are kept as ``silver.unrepaired_rows``."""
    run = layers(spark, source_dir)
    warehouse(spark).refresh_table(checks.unrepaired_rows(run), "silver", "unrepaired_rows")
    return checks.check_silver_repairs(run)
