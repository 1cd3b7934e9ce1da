"""Dimensional modelling: dense surrogate keys, enrichment and star joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import ColumnLike, col
from strata.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, lookup_join, lookup_joins
from strata.session import checkpoint_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def assign_surrogate_key(df: DataFrame, name: str, order_by: Sequence[Column]) -> DataFrame:
    """Number rows 1..N, dense and without gaps, in ``order_by`` order.

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted by ``order_by`` across the cluster,
    each row takes its position inside its partition, and the result is
    checkpointed to reliable storage so that positions never change between
    the two passes. Then the per-partition row counts (one row per
    partition, collected to the driver as ``zipWithIndex`` does) give each
    partition its offset, which is broadcast back.

    Give ``order_by`` enough tie-breakers for a total order if the numbering
    must repeat exactly across runs. Rows still tied (identical in every
    ordering column) are interchangeable; a per-row id is added as the last
    sort key only so that the range partitioner can split a long run of
    them instead of sending it to one task.
    """
    checkpoint_dir(df.sparkSession)
    positioned = (
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order_by, F.col("_tie"))
        .drop("_tie")
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _PARTITION_SHIFT)
    # One row per partition, collected once (as zipWithIndex does): every
    # later read of the numbered rows joins this small literal table instead
    # of recounting the checkpoint.
    sizes = sorted((r["_part"], r["count"]) for r in positioned.groupBy(part.alias("_part")).count().collect())
    starts, running = [], 0
    for p, n in sizes:
        starts.append((p, running))
        running += n
    offsets = df.sparkSession.createDataFrame(starts, "_part bigint, _offset bigint")
    within = F.col("_pos") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    return (
        positioned.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_offset") + within + 1).cast("bigint"))
        .drop("_pos", "_part", "_offset")
    )


def enrich_left(
    df: DataFrame,
    lookup: DataFrame,
    key: ColumnLike,
    lookup_key: ColumnLike,
    columns: Sequence[str],
) -> DataFrame:
    """Left-join ``lookup``'s ``columns`` onto ``df`` where ``key == lookup_key``.

    Unmatched rows stay; duplicate lookup keys multiply rows, as in SQL.
    The lookup is broadcast when its measured size allows (see
    :func:`strata.operators.joins.lookup_join`).
    """
    return lookup_join(df, lookup, key, lookup_key, list(columns))


def match_sources(
    df: DataFrame,
    others: Sequence[tuple[DataFrame, ColumnLike, ColumnLike, Sequence[str]]],
) -> DataFrame:
    """Inner-join ``df`` to each ``(other, key, other_key, columns)``: rows present everywhere."""
    out = df
    for i, (other, key, other_key, cols) in enumerate(others):
        right = other.select(col(other_key).alias(f"_ok{i}"), *cols)
        out = out.withColumn(f"_dk{i}", col(key))
        out = out.join(right, out[f"_dk{i}"] == right[f"_ok{i}"], "inner").drop(f"_dk{i}", f"_ok{i}")
    return out


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Rows whose validity is still open (NULL end)."""
    return df.where(F.col(end_col).isNull())


def lookup_surrogate_keys(
    fact: DataFrame,
    lookups: Sequence[tuple[DataFrame, ColumnLike, ColumnLike, str, int | None]],
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Swap natural keys for dimension keys: for each ``(dim, fact_key, dim_key, surrogate, dim_rows)``.

    A left lookup per dimension: no match gives a NULL key (there is no
    "unknown" member), and a natural key held by several dimension rows
    multiplies the fact row. ``dim_rows`` (if known) sizes the join; for
    ``apart`` see :func:`strata.operators.joins.lookup_joins`.
    """
    return lookup_joins(
        fact, [(dim, fact_key, dim_key, [surrogate], rows) for dim, fact_key, dim_key, surrogate, rows in lookups],
        apart=apart, max_broadcast_bytes=max_broadcast_bytes,
    )


def star_join(
    lines: DataFrame,
    dims: Sequence[tuple[DataFrame, ColumnLike, ColumnLike, Sequence[str], int | None]],
    apart: Sequence[str] = (),
) -> DataFrame:
    """Widen lines with dimension attributes: ``(dim, line_key, dim_key, columns, dim_rows)`` each.

    One left lookup per dimension. Give the natural keys that the lines carry:
    the attributes then come with the first join, and no surrogate key is
    needed in between. For ``apart`` see :func:`strata.operators.joins.lookup_joins`.
    """
    return lookup_joins(lines, dims, apart=apart)
