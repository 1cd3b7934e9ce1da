"""Pipeline jobs: reports agree with reference SQL; refreshes are safe and repeatable."""

import datetime as dt
import os
import tempfile

import pytest
from strata.jobs import layers
from strata.sources.warehouse import ValidationError, Warehouse
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["load_silver", "publish_gold"])
def test_pipeline_report_matches_reference(spark, sf001, name):
    assert_same_rows(getattr(layers, name)(spark, sf001), sf001, name)


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_refresh_rejects_a_bad_staged_copy(spark):
    wh = Warehouse(spark, "dwh_validate")
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    wh.refresh_table(df, "silver", "ids")

    def no_twos(staged, rows):
        if staged.where("id = 2").count():
            raise ValidationError("2 is not allowed")

    with pytest.raises(ValidationError):
        Warehouse(spark, "dwh_validate").refresh_table(df.union(df), "silver", "ids", check=no_twos)
    assert wh.table("silver", "ids").count() == 2


def test_silver_timestamp_is_the_load_timestamp(spark, sf0001):
    report = layers.load_silver(spark, sf0001).collect()
    assert len(report) == 6
    stamps = layers.warehouse(spark).table("silver", "crm_sales_details").select("dwh_create_date").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2025, 1, 1)]


def test_scan_table_prunes_and_filters(spark, sf0001):
    layers.load_silver(spark, sf0001)
    wh = layers.warehouse(spark)
    df = wh.scan_table("silver", "crm_sales_details", ["sls_ord_num", "sls_sales"], where="sls_sales > 1000")
    assert df.columns == ["sls_ord_num", "sls_sales"]
    assert df.where("sls_sales <= 1000").count() == 0
