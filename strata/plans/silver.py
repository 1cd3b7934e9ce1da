"""Silver layer: the six cleaned tables, built from bronze DataFrames.

Every builder is a pure DataFrame -> DataFrame function; storage is the
caller's concern. Only customers (deduplication) and products (validity
ranges) shuffle, each once on its business key; the other four are
map-only projections.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import codes
from strata.functions.keys import nk
from strata.operators import cleanse
from strata.operators.history import ascending_nulls_first, close_validity_ranges, dedupe_by_key

# Default clock of the bundled jobs: the run date and the load timestamp.
RUN_DATE = dt.date(2025, 1, 1)
LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)

CUSTOMER_TIE_BREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def _conform(df: DataFrame, table: str, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SILVER[table].fields], *extra)


def customer_preference() -> list:
    """Which of one customer's rows wins: earliest create date (NULL first), then the other columns."""
    return ascending_nulls_first(["cst_create_date", *CUSTOMER_TIE_BREAK])


def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender (no row is dropped)."""
    df = cleanse.trim_columns(df, ["cst_firstname", "cst_lastname"])
    df = cleanse.decode_codes(df, "cst_marital_status", codes.MARITAL_STATUS, codes.MARITAL_STATUS_UNKNOWN)
    return cleanse.decode_codes(df, "cst_gndr", codes.CRM_GENDER, codes.GENDER_UNKNOWN)


def earliest_customer_rows(raw: DataFrame) -> DataFrame:
    """The one raw row per non-NULL ``cst_id`` that silver keeps."""
    return dedupe_by_key(cleanse.drop_null_keys(raw, ["cst_id"]), ["cst_id"], customer_preference())


def silver_customers(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """CRM customers: one row per id (earliest), trimmed names, decoded codes."""
    kept = clean_customer_columns(earliest_customer_rows(raw))
    return _conform(cleanse.stamp_load_time(kept, load_ts), "crm_cust_info")


def product_version_order() -> list:
    """Versions of one product: by start timestamp, ties on ``prd_id`` (NULL first)."""
    return ascending_nulls_first(["prd_start_dt", "prd_id"])


def silver_products(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """CRM product versions: split key, default cost, decoded line, rebuilt validity.

    Validity is rebuilt over the *whole raw* key (before the split), compared
    ignoring case and trailing spaces, so one product number under two
    category prefixes keeps two open versions.
    """
    df = close_validity_ranges(
        raw, [nk("prd_key")], product_version_order(), "prd_start_dt", "prd_end_dt"
    )
    df = cleanse.split_composite_key(df, "prd_key", "cat_id")
    df = cleanse.fill_defaults(df, {"prd_cost": 0})
    df = cleanse.decode_codes(df, "prd_line", codes.PRODUCT_LINE, codes.PRODUCT_LINE_UNKNOWN)
    df = cleanse.truncate_to_date(df, ["prd_start_dt"])
    return _conform(cleanse.stamp_load_time(df, load_ts), "crm_prd_info")


def repair_sales_columns(df: DataFrame) -> DataFrame:
    """Integer dates to dates; amount and price repaired from the original values."""
    df = cleanse.parse_int_dates(df, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])
    return cleanse.repair_measures(df, "sls_sales", "sls_quantity", "sls_price")


def silver_sales(raw: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """CRM sales lines: real dates and repaired measures; no line is dropped."""
    return _conform(cleanse.stamp_load_time(repair_sales_columns(raw), load_ts), "crm_sales_details")


def silver_demographics(
    raw: DataFrame, as_of: dt.date = RUN_DATE, load_ts: dt.datetime = LOAD_TS, extra: Sequence[str] = ()
) -> DataFrame:
    """ERP demographics: joinable id, no future birthdate, decoded gender; ``extra`` columns are kept as they are."""
    df = cleanse.strip_prefix(raw, "cid", "NAS")
    df = cleanse.null_future_dates(df, "bdate", as_of)
    df = cleanse.decode_codes(df, "gen", codes.ERP_GENDER, codes.GENDER_UNKNOWN)
    return _conform(cleanse.stamp_load_time(df, load_ts), "erp_cust_az12", extra)


def silver_locations(raw: DataFrame, load_ts: dt.datetime = LOAD_TS, extra: Sequence[str] = ()) -> DataFrame:
    """ERP locations: hyphen-free id and known country spellings mapped; ``extra`` columns are kept as they are."""
    df = cleanse.remove_separators(raw, "cid", "-")
    df = cleanse.normalize_synonyms(df, "cntry", codes.COUNTRY)
    return _conform(cleanse.stamp_load_time(df, load_ts), "erp_loc_a101", extra)


def silver_categories(raw: DataFrame, load_ts: dt.datetime = LOAD_TS, extra: Sequence[str] = ()) -> DataFrame:
    """ERP categories, copied unchanged, ``extra`` columns included."""
    return _conform(cleanse.stamp_load_time(raw, load_ts), "erp_px_cat_g1v2", extra)


def build_silver(
    bronze: dict[str, DataFrame], as_of: dt.date = RUN_DATE, load_ts: dt.datetime = LOAD_TS
) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, sharing one load timestamp."""
    return {
        "crm_cust_info": silver_customers(bronze["crm_cust_info"], load_ts),
        "crm_prd_info": silver_products(bronze["crm_prd_info"], load_ts),
        "crm_sales_details": silver_sales(bronze["crm_sales_details"], load_ts),
        "erp_cust_az12": silver_demographics(bronze["erp_cust_az12"], as_of, load_ts),
        "erp_loc_a101": silver_locations(bronze["erp_loc_a101"], load_ts),
        "erp_px_cat_g1v2": silver_categories(bronze["erp_px_cat_g1v2"], load_ts),
    }
