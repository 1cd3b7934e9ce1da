"""Lookup joins that broadcast a lookup side only if its measured size allows.

A sales fact can hold one customer (a reseller) on a large share of its
lines. A small lookup side is broadcast, so the big side is not shuffled at
all. A large one takes a shuffled hash join: the big side is read once and
streams past the hashed lookup rows, so it is never sorted, held in memory or
spilled, however many lines a key has. Lines of a key that holds a large share
of them are spread over many tasks, each with its copy of that key's lookup
rows, so no task gets more than its share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from strata.functions.keys import ColumnLike, col

DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# The largest share of all lines that may reach one task because they have the same key.
MAX_PART = 0.002

# Per-value widths used to size a broadcast (strings at Spark's default estimate).
_WIDTH = {"string": 20, "bigint": 8, "int": 4, "date": 4, "timestamp_ntz": 8, "timestamp": 8, "double": 8, "boolean": 1}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times an estimated per-row width of ``df``'s columns."""
    width = sum(_WIDTH.get(f.dataType.simpleString(), 32) for f in df.schema.fields) + 8
    return rows * width


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    big_key: ColumnLike,
    lookup_key: ColumnLike,
    lookup_cols: Sequence[str],
    *,
    lookup_rows: int | None = None,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``big`` to ``lookup`` on ``big_key == lookup_key``, adding ``lookup_cols``.

    NULL keys never match. Unmatched rows stay with NULL lookup columns, and
    a key present in several lookup rows multiplies the row, as in SQL.
    ``lookup`` should be materialised (a table or checkpoint) so that its
    row count is cheap; pass ``lookup_rows`` when it is already known.
    """
    return lookup_joins(big, [(lookup, big_key, lookup_key, lookup_cols, lookup_rows)], max_broadcast_bytes=max_broadcast_bytes)


def busy_keys(rows: DataFrame, key: ColumnLike) -> DataFrame | None:
    """The keys that hold over ``MAX_PART`` of ``rows``, as ``_busy``, and into how many ``_parts`` to split each.

    One pass over the key column, in bounded memory, finds them; None if there are none.
    """
    keys = rows.select(col(key).alias("_busy"))
    found = keys.agg(F.expr("approx_top_k(_busy, 1000, 20000)").alias("top"), F.count(F.lit(1)).alias("n")).first()
    parts = [(r["item"], math.ceil(r["count"] / (MAX_PART * found["n"]))) for r in found["top"] or []]
    parts = [(key, n) for key, n in parts if n > 1]
    return rows.sparkSession.createDataFrame(parts, StructType([keys.schema["_busy"], StructField("_parts", IntegerType())])) if parts else None


def lookup_joins(
    lines: DataFrame,
    lookups: Sequence[tuple[DataFrame, ColumnLike, ColumnLike, Sequence[str], int | None]],
    *,
    apart: Sequence[str] = (),
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """:func:`lookup_join` for each ``(lookup, line_key, lookup_key, columns, rows)``; the keys are columns of ``lines``.

    Name in ``apart`` the columns that tell the lines of one key apart, if a key
    may hold a large share of them. A large lookup then gets the lines of such a
    key, and those without a key, in many small parts.
    """
    out, sides = lines, []
    for i, (lookup, line_key, lookup_key, columns, rows) in enumerate(lookups):
        right = lookup.select(col(lookup_key).alias("_jk"), *columns).where(F.col("_jk").isNotNull())
        small = estimated_bytes(right, right.count() if rows is None else rows) <= max_broadcast_bytes
        part = None if small or not apart else f"_part{i}"
        if part:
            mixed, parts = F.xxhash64(*apart), F.lit(1)
            busy = busy_keys(lines, line_key)
            if busy is not None:
                out = out.withColumn("_bk", col(line_key)).join(F.broadcast(busy), F.col("_bk") == F.col("_busy"), "left")
                right = right.join(F.broadcast(busy), F.col("_jk") == F.col("_busy"), "left")
                parts = F.coalesce("_parts", F.lit(1))
            out = out.withColumn(part, F.pmod(mixed, F.when(col(line_key).isNull(), math.ceil(1 / MAX_PART)).otherwise(parts)).cast("int")).drop("_bk", "_busy", "_parts")
            right = right.select("_jk", *columns, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_jp"))
        sides.append((F.broadcast(right) if small else right.hint("shuffle_hash"), line_key, part))
    for right, line_key, part in sides:
        left = out.withColumn("_bk", col(line_key))
        same = left["_bk"] == right["_jk"]
        out = left.join(right, same & (left[part] == right["_jp"]) if part else same, "left").drop("_bk", "_jk", "_jp", *[part] * bool(part))
    return out
