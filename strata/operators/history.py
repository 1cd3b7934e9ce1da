"""Deduplication and version history (window operators).

All windows partition by a business key, so each key's rows meet in one task
and the work spreads over as many tasks as there are key hash partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import ColumnLike, col


def ascending_nulls_first(cols: Sequence[ColumnLike]) -> list[Column]:
    return [col(c).asc_nulls_first() for c in cols]


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[Column],
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order.

    ``row_number() == 1`` lets Spark plan a partial top-1 (WindowGroupLimit)
    on the map side of the shuffle, so a key repeated millions of times
    sends one row per map task, not all of its copies, to one reducer.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def next_value(
    value: ColumnLike, partition_by: Sequence[ColumnLike], order_by: Sequence[Column]
) -> Column:
    """The value of the following row of the same key (NULL for the last)."""
    w = Window.partitionBy(*[col(k) for k in partition_by]).orderBy(*order_by)
    return F.lead(col(value)).over(w)


def close_validity_ranges(
    df: DataFrame,
    partition_by: Sequence[ColumnLike],
    order_by: Sequence[Column],
    start: ColumnLike,
    end_name: str,
) -> DataFrame:
    """Set each version's end to the day before the next version's start date.

    The last version of a key stays open (NULL end). The source's own end
    date, if any, is replaced. Equal starts give the earlier row an end before
    its start, which is kept: the next check reports it.
    """
    nxt = next_value(start, partition_by, order_by)
    return df.withColumn(end_name, F.date_sub(nxt.cast("date"), 1))

