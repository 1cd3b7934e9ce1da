"""Declared schemas for every warehouse table.

Schemas are fixed up front and never inferred. Bronze tables follow the
source systems' column order (CSV fields bind by position); silver tables add
the load timestamp; gold objects use business names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Longest text the source systems accept, in Unicode code points.
MAX_TEXT_LENGTH = 50


_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """Build a schema from ``"name type, name type"`` (types as Spark names them)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


BRONZE = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema("id string, cat string, subcat string, maintenance string"),
}

# The six extracts, in load order.
BRONZE_TABLES = tuple(BRONZE)

SILVER = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "erp_loc_a101": _schema("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

SILVER_TABLES = tuple(SILVER)

GOLD = {
    "dim_customers": _schema(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": _schema(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": _schema(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

# Gold objects in publishing order: both dimensions before the fact.
GOLD_TABLES = tuple(GOLD)

EXTRACT_LINES = _schema(
    "file_name string, delivered_at timestamp_ntz, line_no bigint, line string"
)


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


def delivered_lines(feed: StructType) -> StructType:
    """Parsed lines of the delivered files of a feed."""
    return StructType(
        [
            *_schema("file_name string, line_no bigint, delivered_at timestamp_ntz").fields,
            *feed.fields,
            *_schema("line string, reject_reason string").fields,
        ]
    )


#: The gold sales fact that also holds delivered lines.
FACT_SALES_DELIVERIES = _schema(
    "file_name string, line_no bigint, order_number string, product_number string, product_key bigint, customer_id bigint, "
    "customer_key bigint, order_date date, shipping_date date, due_date date, sales_amount int, quantity int, price int"
)
