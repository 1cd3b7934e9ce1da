"""Runnable jobs. Each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables as Parquet files named after the table
(``crm_cust_info.parquet`` and so on). Jobs that publish tables write them to
the warehouse databases (``dwh_bronze``, ``dwh_silver``, ``dwh_gold``) of the
session catalog and return what was written.
"""
