"""Generic data-quality checks. Each returns a DataFrame of violations.

Checks work on any layer. Multi-column checks turn the checked columns into
(column, value) rows inside one scan (an ``explode`` of a literal-sized
array), so a table is read once however many columns are checked, and every
count is a partial (map-side) aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import has_edge_spaces
from strata.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, estimated_bytes
from strata.operators.ranking import merge_spellings
from strata.functions.text import code_points
from strata.session import checkpoint_dir


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counted.where((F.col(count_name) > 1) | F.col(key).isNull())


def long_values(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One (table_name, column_name, value) row per checked cell, from a single scan."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.lit(table).alias("table_name"), F.explode(cells).alias("_cell")).select(
        "table_name", "_cell.column_name", "_cell.value"
    )


def check_whitespace(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Values with a leading or trailing U+0020 space, per (table, column, value), with counts."""
    parts = [
        long_values(df, table, cols).where(has_edge_spaces("value"))
        for table, (df, cols) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def profile_domain(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct values per column, spellings merged on the normalised key, with counts."""
    parts = [long_values(df, table, cols) for table, (df, cols) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    per_spelling = out.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return merge_spellings(per_spelling, "value", ["table_name", "column_name"], ["row_count"])


def audit_mapping(df: DataFrame, column: str, rule: Callable[[Column], Column], with_count: bool = False) -> DataFrame:
    """Each raw spelling group (normalised key) with the value a cleaning rule gives it."""
    per_spelling = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    grouped = merge_spellings(per_spelling, "raw_value", [], ["row_count"])
    out = grouped.select("raw_value", rule(F.col("raw_value")).alias("cleaned"), "row_count")
    return out if with_count else out.drop("row_count")


def check_string_length(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Per (table, column): values longer than ``limit`` code points and the longest length.

    Every string column of each table is measured in one aggregation pass.
    """
    parts = []
    for table, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not cols:
            continue
        aggs = []
        for c in cols:
            n = code_points(c)
            aggs.append(F.count_if(n > limit).alias(f"{c}__too_long"))
            aggs.append(F.max(n).alias(f"{c}__max"))
        wide = df.agg(*aggs)
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__too_long").cast("bigint").alias("too_long"),
                    F.col(f"{c}__max").cast("int").alias("max_length"),
                )
                for c in cols
            ]
        )
        parts.append(wide.select(F.lit(table).alias("table_name"), F.explode(cells).alias("_c")).select(
            "table_name", "_c.column_name", "_c.too_long", "_c.max_length"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("too_long") > 0)


def find_exact_repeats(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) occurring more than once.

    Rows are first counted by a hash of all columns, so no task holds whole
    rows. Only those whose hash repeats, which are few, are then compared.
    """
    checkpoint_dir(df.sparkSession)
    row_hash = F.xxhash64(*df.columns)
    again = df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash").checkpoint()
    again = F.broadcast(again) if estimated_bytes(again, again.count()) <= DEFAULT_MAX_BROADCAST_BYTES else again.hint("shuffle_hash")
    alike = df.join(again, row_hash == again["_hash"], "left_semi")
    return alike.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_join_fanout(joined: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Keys that occur more than once after a join that should keep them unique."""
    return joined.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def orphans(df: DataFrame, key: str, dim: DataFrame, dim_key: str, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Rows whose ``key`` is NULL or names no ``dim`` row.

    NULL keys are orphans by definition and skip the join (so they never
    pile up in one reducer); the rest is a left anti join against the
    dimension's keys, broadcast when their measured size allows.
    """
    keys = dim.select(F.col(dim_key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    if estimated_bytes(keys, keys.count()) <= max_broadcast_bytes:
        keys = F.broadcast(keys)
    keyed = df.where(F.col(key).isNotNull())
    missing = keyed.join(keys, keyed[key] == keys["_dim_key"], "left_anti")
    return missing.unionByName(df.where(F.col(key).isNull()))



def check_missing(df: DataFrame, column: str, default, keep: Sequence[str], filled_name: str) -> DataFrame:
    """Rows where ``column`` is NULL, with ``keep`` columns and the value a cleaning step substitutes."""
    filled = F.lit(default).cast(df.schema[column].dataType).alias(filled_name)
    return df.where(F.col(column).isNull()).select(*keep, column, filled)


def check_date_range(df: DataFrame, column: str, low, high, keep: Sequence[str], side_name: str = "side") -> DataFrame:
    """Rows whose date lies before ``low`` ('too_old') or after ``high`` ('future'); NULL is not listed."""
    c = F.col(column)
    side = F.when(c < F.lit(low), "too_old").when(c > F.lit(high), "future")
    return df.select(*keep, column, side.alias(side_name)).where(F.col(side_name).isNotNull())


def check_single_current(df: DataFrame, key: str, end_col: str, key_name: str, count_name: str) -> DataFrame:
    """Keys (merged on ``nk``) with more than one open row (NULL ``end_col``)."""
    current = df.where(F.col(end_col).isNull())
    per_spelling = current.groupBy(F.col(key).alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    return merge_spellings(per_spelling, key_name, [], [count_name]).where(F.col(count_name) > 1)


def profile_source_conflicts(joined: DataFrame, a: str, b: str, count_name: str = "pair_count") -> DataFrame:
    """Distinct (``a``, ``b``) pairs of two sources' values with their counts, sorted NULL first."""
    return (
        joined.groupBy(a, b)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(a).asc_nulls_first(), F.col(b).asc_nulls_first())
    )


def audit_source_preference(joined: DataFrame, a: str, b: str, chosen: Column, chosen_name: str = "chosen") -> DataFrame:
    """Distinct (``a``, ``b``) pairs with the value a preference rule picks, sorted NULL first."""
    return (
        joined.select(a, b).distinct()
        .withColumn(chosen_name, chosen)
        .orderBy(F.col(a).asc_nulls_first(), F.col(b).asc_nulls_first())
    )


def check_foreign_keys(fact: DataFrame, dims: Mapping[str, tuple[str, DataFrame, str]], select: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Fact rows without a row in each dimension, tagged with the dimension's name.

    ``dims`` maps a dimension name to (fact key, dimension, dimension key);
    ``select`` shapes each dimension's orphans before they are combined.
    """
    parts = [
        select(orphans(fact, fact_key, dim, dim_key), name).withColumn("dimension", F.lit(name))
        for name, (fact_key, dim, dim_key) in dims.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
