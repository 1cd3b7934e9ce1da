"""Compare a Spark result with the reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from strata.jobs.reference_sql import reference_sql

TABLES = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines", "erp_extract_lines",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, source_dir: str, name: str, ignore: tuple[str, ...] = ()) -> None:
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duckdb_rows(source_dir, reference_sql(name))
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    left = Counter(tuple(_norm(r[i]) for i in keep) for r in s_rows)
    right = Counter(tuple(_norm(r[i]) for i in keep) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_sql = list((right - left).elements())[:5]
    assert left == right, f"{name}: {len(s_rows)} vs {len(d_rows)} rows; spark-only {only_spark}; sql-only {only_sql}"
