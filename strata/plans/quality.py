"""The warehouse's data-quality checks, profiles and audits.

Each function takes the run's :class:`~strata.plans.frames.Layers` and
returns the violation rows (an empty result means the check passed).
Checks on raw data read bronze; checks of the cleaning read silver; checks
of the star read gold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import codes
from strata.functions.dates import int_date_problem
from strata.functions.keys import nk
from strata.functions.measures import derived_unit_price, repaired_amount
from strata.operators import quality
from strata.operators.cleanse import prefer_source
from strata.operators.dimensional import match_sources, star_join
from strata.operators.history import next_value
from strata.plans import gold, silver
from strata.plans.frames import Layers

# Birthdates before this day are reported (never cleaned) as implausibly old.
OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1991, 1, 1)


def check_customer_ids(layers: Layers) -> DataFrame:
    """Raw customer ids that are NULL or repeated, with row counts."""
    return quality.check_primary_key(layers.bronze["crm_cust_info"], "cst_id")


def check_product_ids(layers: Layers) -> DataFrame:
    """Raw product version ids that are NULL or repeated, with row counts."""
    return quality.check_primary_key(layers.bronze["crm_prd_info"], "prd_id")


def check_whitespace(layers: Layers) -> DataFrame:
    """Raw text values with leading or trailing spaces in names, keys and categories."""
    b = layers.bronze
    return quality.check_whitespace(
        {
            "crm_cust_info": (b["crm_cust_info"], ["cst_lastname", "cst_key"]),
            "crm_prd_info": (b["crm_prd_info"], ["prd_nm"]),
            "erp_px_cat_g1v2": (b["erp_px_cat_g1v2"], ["cat", "subcat", "maintenance"]),
        }
    )


def profile_code_domains(layers: Layers) -> DataFrame:
    """Distinct raw gender and maintenance spellings, merged on the normalised key."""
    b = layers.bronze
    return quality.profile_domain(
        {
            "crm_cust_info": (b["crm_cust_info"], ["cst_gndr"]),
            "erp_px_cat_g1v2": (b["erp_px_cat_g1v2"], ["maintenance"]),
        }
    )


def check_missing_cost(layers: Layers) -> DataFrame:
    """Raw product versions without a cost, beside the cost silver substitutes."""
    return quality.check_missing(layers.bronze["crm_prd_info"], "prd_cost", 0, ["prd_id", "prd_key"], "cost_filled")


def check_birthdate_range(layers: Layers) -> DataFrame:
    """Raw birthdates before 1991-01-01 ('too_old') or after the run date ('future')."""
    return quality.check_date_range(
        layers.bronze["erp_cust_az12"], "bdate", OLDEST_PLAUSIBLE_BIRTHDATE, layers.as_of, ["cid"]
    )


def audit_gender_mapping(layers: Layers) -> DataFrame:
    """Each raw ERP gender spelling with its standardised value."""
    return quality.audit_mapping(
        layers.bronze["erp_cust_az12"], "gen", lambda c: codes.decode(c, codes.ERP_GENDER, codes.GENDER_UNKNOWN)
    )


def audit_country_mapping(layers: Layers) -> DataFrame:
    """Each raw ERP country spelling with its standardised value and row count."""
    return quality.audit_mapping(
        layers.bronze["erp_loc_a101"], "cntry", lambda c: codes.normalize_synonyms(c, codes.COUNTRY), with_count=True
    )


def audit_measures(layers: Layers) -> DataFrame:
    """Raw amount and price beside their repaired values, for lines with quantity above one."""
    new_sales = repaired_amount("sls_sales", "sls_quantity", "sls_price")
    new_price = derived_unit_price("sls_sales", "sls_quantity", "sls_price")
    df = layers.bronze["crm_sales_details"].where(F.col("sls_quantity") > 1).select(
        "sls_ord_num",
        "sls_quantity",
        F.col("sls_sales").alias("old_sales"),
        F.col("sls_price").alias("old_price"),
        new_sales.alias("new_sales"),
        new_price.alias("new_price"),
    )
    changed = ~(F.col("new_sales").eqNullSafe(F.col("old_sales")) & F.col("new_price").eqNullSafe(F.col("old_price")))
    return df.withColumn("changed", changed)


def check_string_length(layers: Layers) -> DataFrame:
    """Raw text values over the sources' 50-character limit, per table and column."""
    return quality.check_string_length(layers.bronze, schemas.MAX_TEXT_LENGTH)


def match_customer_sources(layers: Layers) -> DataFrame:
    """Customers present in the CRM and both ERP sources, attributes side by side."""
    s = layers.silver
    demographics = s["erp_cust_az12"].select("cid", F.col("gen").alias("erp_gender"), "bdate")
    locations = s["erp_loc_a101"].select(F.col("cid").alias("loc_cid"), "cntry")
    joined = match_sources(
        s["crm_cust_info"],
        [
            (demographics, nk("cst_key"), nk("cid"), ["erp_gender", "bdate"]),
            (locations, nk("cst_key"), nk("loc_cid"), ["cntry"]),
        ],
    )
    return joined.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), "erp_gender", "bdate", "cntry")


def check_customer_join_fanout(layers: Layers) -> DataFrame:
    """Customers that occur more than once after joining the CRM with both ERP sources."""
    return quality.check_join_fanout(match_customer_sources(layers), "cst_id")


def _gender_pairs(layers: Layers) -> DataFrame:
    s = layers.silver
    demographics = s["erp_cust_az12"].select("cid", F.col("gen").alias("erp_gender"))
    joined = match_sources(s["crm_cust_info"], [(demographics, nk("cst_key"), nk("cid"), ["erp_gender"])])
    return joined.select(F.col("cst_gndr").alias("crm_gender"), "erp_gender")


def profile_gender_conflicts(layers: Layers) -> DataFrame:
    """Distinct (CRM, ERP) gender pairs of customers in both sources, with counts, sorted."""
    return quality.profile_source_conflicts(_gender_pairs(layers), "crm_gender", "erp_gender")


def audit_gender_preference(layers: Layers) -> DataFrame:
    """For each (CRM, ERP) gender pair, the gender the customer dimension picks."""
    chosen = prefer_source("crm_gender", "erp_gender", codes.NO_GENDER, codes.NO_GENDER)
    return quality.audit_source_preference(_gender_pairs(layers), "crm_gender", "erp_gender", chosen)


def check_single_current_product(layers: Layers) -> DataFrame:
    """Product numbers with more than one current row after the category join."""
    joined = gold.current_products(layers.silver["crm_prd_info"], layers.silver["erp_px_cat_g1v2"])
    return quality.check_single_current(joined, "prd_key", "prd_end_dt", "product_number", "current_rows")


def check_fact_foreign_keys(layers: Layers) -> DataFrame:
    """Fact rows whose customer or product names no dimension row, a row for each of the two.

    The fact's keys are looked up in the dimensions it is built with, so a
    missing dimension row shows as a NULL key: one pass over the fact finds both.
    """
    missing = lambda name, key, natural: F.when(
        F.col(key).isNull(), F.struct(F.lit(name).alias("dimension"), F.col(natural).cast("string").alias("natural_key"))
    )
    found = F.array_compact(F.array(missing("customer", "customer_key", "sls_cust_id"), missing("product", "product_key", "sls_prd_key")))
    rows = layers.star.keyed_fact.select("order_number", "order_date", F.explode(found).alias("_m"))
    return rows.select("_m.dimension", "order_number", "_m.natural_key", "order_date")


def _date_problem() -> F.Column:
    """'after_ship', 'after_due' or 'after_both' for a silver line ordered too late, else NULL."""
    o, s, d = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    after_ship = F.coalesce(o > s, F.lit(False))
    after_due = F.coalesce(o > d, F.lit(False))
    return F.when(after_ship & after_due, "after_both").when(after_ship, "after_ship").when(after_due, "after_due")


def _inconsistent() -> F.Column:
    """Whether a silver line's amount differs from quantity x price, or one of the three is missing or not positive."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return (
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
    )


def check_date_order(layers: Layers) -> DataFrame:
    """Silver sales lines ordered after they shipped or after they were due."""
    return (
        layers.silver["crm_sales_details"]
        .select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt", _date_problem().alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def check_sales_consistency(layers: Layers) -> DataFrame:
    """Silver sales lines whose repaired amount still differs from quantity x price, or lacks one."""
    return layers.silver["crm_sales_details"].where(_inconsistent()).select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price"
    )


#: Per check on single sales lines: its output columns as SQL over :func:`sales_line_findings`, and the findings that it lists.
LINE_CHECKS = {
    "check_fact_foreign_keys": (
        {
            "dimension": "finding", "order_number": "sls_ord_num",
            "natural_key": "if(finding = 'customer', CAST(sls_cust_id AS string), sls_prd_key)", "order_date": "sls_order_dt",
        },
        ("customer", "product"),
    ),
    "check_date_order": (
        {c: c for c in ("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "problem")}, ("date_order",),
    ),
    "check_sales_consistency": ({c: c for c in ("sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price")}, ("consistency",)),
}


def sales_line_findings(layers: Layers) -> DataFrame:
    """What the :data:`LINE_CHECKS` find, in one pass over the sales lines: a row for each line and ``finding``.

    A line is a fact row for each dimension row that its customer id or product
    number names, so a missing customer counts once for each of the products.
    """
    dims = layers.attributes
    held = lambda df, key, name: df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).cast("int").alias(name))
    lines = star_join(layers.silver["crm_sales_details"], [
        (held(dims.products, nk("product_number"), "_products"), nk("sls_prd_key"), "_key", ["_products"], dims.products_rows),
        (held(dims.customers, F.col("customer_id"), "_customers"), "sls_cust_id", "_key", ["_customers"], dims.customers_rows),
    ], gold.SALES_LINE)
    times = lambda finding, n: F.array_repeat(F.lit(finding), n)
    found = F.concat(
        times("customer", F.when(F.col("_customers").isNull(), F.coalesce("_products", F.lit(1))).otherwise(0)),
        times("product", F.when(F.col("_products").isNull(), F.coalesce("_customers", F.lit(1))).otherwise(0)),
        times("date_order", F.col("problem").isNotNull().cast("int")),
        times("consistency", F.coalesce(_inconsistent(), F.lit(False)).cast("int")),
    )
    return lines.withColumn("problem", _date_problem()).select("*", F.explode(found).alias("finding")).drop("_products", "_customers", "dwh_create_date")


def check_overlapping_versions(layers: Layers) -> DataFrame:
    """Raw product versions whose own end is missing, before the start, or past the next start."""
    key, order = [nk("prd_key")], silver.product_version_order()
    df = layers.bronze["crm_prd_info"].select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        next_value("prd_start_dt", key, order).alias("next_start_dt"),
        next_value(F.lit(1), key, order).isNotNull().alias("_has_next"),
    )
    end, start, nxt, has_next = F.col("prd_end_dt"), F.col("prd_start_dt"), F.col("next_start_dt"), F.col("_has_next")
    problem = (
        F.when(end < start, "end_before_start")
        .when(has_next & end.isNull(), "open_but_superseded")
        .when(has_next & (end >= nxt), "overlaps_next")
    )
    return df.withColumn("problem", problem).where(F.col("problem").isNotNull()).drop("_has_next")


def find_repeated_sales_lines(layers: Layers) -> DataFrame:
    """Raw sales lines delivered more than once with identical values in every column."""
    return quality.find_exact_repeats(layers.bronze["crm_sales_details"], "copies")


def audit_date_repair(layers: Layers) -> DataFrame:
    """Raw integer sales dates that silver turns into NULL, per column and reason."""
    cols = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), int_date_problem(c).alias("reason")) for c in cols]
    )
    long = layers.bronze["crm_sales_details"].select(F.explode(cells).alias("_c")).select("_c.*")
    return (
        long.where(F.col("reason").isNotNull())
        .groupBy("column_name", "reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("raw").alias("example"))
    )


def check_products_without_category(layers: Layers) -> DataFrame:
    """Current products whose category id matches no ERP category."""
    products = layers.silver["crm_prd_info"].where(F.col("prd_end_dt").isNull()).withColumn("_cat", nk("cat_id"))
    categories = layers.silver["erp_px_cat_g1v2"].select(nk("id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    return products.join(categories, products["_cat"] == categories["_id"], "left_anti").select("prd_id", "cat_id", "prd_key")


def unmatched_erp_customers(layers: Layers) -> DataFrame:
    """ERP demographic and location ids that match no CRM customer after key repair."""
    keys = layers.silver["crm_cust_info"].select(nk("cst_key").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parts = []
    for source in ("erp_cust_az12", "erp_loc_a101"):
        erp = layers.silver[source].select("cid").withColumn("_cid", nk("cid"))
        unmatched = erp.join(keys, erp["_cid"] == keys["_key"], "left_anti")
        parts.append(
            unmatched.groupBy("cid").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(source).alias("source"), "cid", "row_count"
            )
        )
    return parts[0].unionByName(parts[1])


def quarantined_customers(bronze_customers: DataFrame) -> DataFrame:
    """Bronze customer rows that silver leaves out: NULL ids and all but the earliest row per id."""
    w = Window.partitionBy("cst_id").orderBy(*silver.customer_preference())
    known = bronze_customers.where(F.col("cst_id").isNotNull())
    later = known.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") > 1).drop("_rank")
    unknown = bronze_customers.where(F.col("cst_id").isNull())
    return later.withColumn("reason", F.lit("duplicate_id")).unionByName(unknown.withColumn("reason", F.lit("null_id")))


def quarantine_silver_customers(layers: Layers) -> DataFrame:
    """Bronze customer rows left out of silver, each with its reason."""
    return quarantined_customers(layers.bronze["crm_cust_info"])


# The checks a quality scorecard counts beside those on single sales lines.
SCORECARD_CHECKS = {
    "check_customer_ids": check_customer_ids,
    "check_product_ids": check_product_ids,
    "check_whitespace": check_whitespace,
    "check_missing_cost": check_missing_cost,
    "check_birthdate_range": check_birthdate_range,
    "check_string_length": check_string_length,
    "check_customer_join_fanout": check_customer_join_fanout,
    "check_single_current_product": check_single_current_product,
    "check_overlapping_versions": check_overlapping_versions,
    "find_repeated_sales_lines": find_repeated_sales_lines,
}


def _leading_space(*columns: str) -> F.Column:
    """Whether a value starts with a space but is not all spaces."""
    found = [F.coalesce(F.startswith(F.col(c), F.lit(" ")) & (F.trim(c) != ""), F.lit(False)) for c in columns]
    return reduce(or_, found)


def _repair_rules(as_of: dt.date) -> dict[str, dict[str, F.Column]]:
    """Per table, the rows that the silver load should have repaired."""
    no_gender = lambda c: F.col(c).isNull() | ~F.col(c).isin("Female", "Male", "N/A")
    measures = ["sls_sales", "sls_quantity", "sls_price"]
    inexact = F.col("sls_sales") != F.col("sls_quantity").cast("bigint") * F.col("sls_price")
    return {
        "crm_cust_info": {"leading_space": _leading_space("cst_key", "cst_lastname"), "gender": no_gender("cst_gndr")},
        "crm_prd_info": {"leading_space": _leading_space("prd_nm"), "validity": F.col("prd_end_dt") < F.col("prd_start_dt")},
        "crm_sales_details": {"measures": reduce(or_, (F.col(c).isNull() | (F.col(c) <= 0) for c in measures)) | inexact},
        "erp_cust_az12": {"gender": no_gender("gen"), "birthdate": F.col("bdate") > F.lit(as_of)},
        "erp_px_cat_g1v2": {"leading_space": _leading_space("cat", "subcat", "maintenance")},
    }


UNIQUE_IDS = {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id"}


def _breach_counts(tables: dict[str, DataFrame], rules: dict[str, dict[str, F.Column]], name: str) -> DataFrame:
    """Rows breaking each rule as ``name``; one pass a table, and one for each unique id."""
    parts = []
    for table, checks in rules.items():
        counted = tables[table].agg(*(F.count_if(rule).alias(check) for check, rule in checks.items()))
        each = F.explode(F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias(name)) for c in checks)))
        parts.append(counted.select(each.alias("x")).select("x.check_name", F.lit(table).alias("table_name"), f"x.{name}"))
    for table, key in UNIQUE_IDS.items():
        bad = F.when(F.col(key).isNull() | (F.col("count") > 1), F.col("count")).otherwise(0)
        counted = tables[table].groupBy(key).count().agg(F.coalesce(F.sum(bad), F.lit(0)).alias(name))
        parts.append(counted.select(F.lit("key").alias("check_name"), F.lit(table).alias("table_name"), name))
    return reduce(DataFrame.unionByName, parts)


def check_silver_repairs(layers: Layers) -> DataFrame:
    """Rows breaking each rule in bronze and in silver: what the silver load repaired."""
    rules = _repair_rules(layers.as_of)
    before, after = _breach_counts(layers.bronze, rules, "bronze_rows"), _breach_counts(layers.silver, rules, "silver_rows")
    return before.join(after, ["check_name", "table_name"])


def unrepaired_rows(layers: Layers) -> DataFrame:
    """Silver rows that still break a rule, as JSON, with the rule and the table."""
    found = [(check, table, layers.silver[table].where(rule)) for table, checks in _repair_rules(layers.as_of).items() for check, rule in checks.items()]
    for table, key in UNIQUE_IDS.items():
        rows = layers.silver[table]
        repeated = rows.groupBy(key).count().where("count > 1").select(key)
        found += [("key", table, rows.where(F.col(key).isNull())), ("key", table, rows.join(repeated, key, "left_semi"))]
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.to_json(F.struct("*")).alias("row")) for check, table, df in found),
    )
