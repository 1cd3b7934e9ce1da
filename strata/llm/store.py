"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    This cuts the lineage (a lost executor costs a reread, not a rerun) and
    gives Spark the table's true size, so later joins broadcast it only if
    it really is small. Like checkpoints, the files stay until the folder
    of the application is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def chosen_rows(df: DataFrame, key: Column, total: int, rows: int) -> DataFrame:
    """At most ``rows`` of about ``total`` rows, those with the lowest 64-bit hash ``key``.

    Tasks send only rows that have a chance to be among them, about twice as
    many as asked for together, however many tasks there are.
    """
    share = min(1.0, 2 * rows / max(total, 1))
    keyed = df.withColumn("_key", key)
    if share < 1:
        keyed = keyed.where(F.col("_key") < int(-(2**63) + share * (2**64 - 2**11)))
    return keyed.orderBy("_key").limit(rows).drop("_key")
