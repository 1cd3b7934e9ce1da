"""The delivery stream: results match the batch rules; restarts neither lose nor repeat lines."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from strata.jobs import deliveries, streams
from strata.plans.silver import repair_sales_columns
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["stream_daily_sales_totals", "stream_late_lines"])
def test_stream_report_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(streams, name)(spark, sf001), sf001, name)


def _batch_silver(spark, source_dir):
    accepted = deliveries.ingest_sales_deliveries(spark, source_dir)
    return sorted(
        tuple(r) for r in repair_sales_columns(accepted).drop("delivered_at").collect()
    )


def test_stream_rows_equal_batch_ingest_with_repairs(spark, sf001):
    rows = streams.stream_sales_deliveries(spark, sf001).drop("dwh_create_date")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == _batch_silver(spark, sf001)


def _landing_copy(spark, source_dir, parts):
    """Split the delivered lines by delivery into ``parts`` groups of files, written one group at a time."""
    lines = spark.read.parquet(os.path.join(source_dir, "extract_lines.parquet"))
    keys = sorted(tuple(r) for r in lines.select("file_name", "delivered_at").distinct().collect())
    groups = [keys[i::parts] for i in range(parts)]
    return lines, groups


HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"


def _land(spark, landing, part, file_name, numbers):
    """Write made-up sales lines as a part of a delivery."""
    at = dt.datetime(2025, 1, 2)
    lines = [(file_name, at, n, HEADER if n == 1 else f"SO{n},P{n},{n},20250101,20250102,20250103,10,1,10") for n in numbers]
    df = spark.createDataFrame(lines, "file_name string, delivered_at timestamp_ntz, line_no bigint, line string")
    df.coalesce(1).write.parquet(os.path.join(landing, part))
