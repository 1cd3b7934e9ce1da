"""Grouping by normalised spelling, top-k with ties, and shares.

``top_with_ties`` filters ``rank() <= k``. Spark recognises that shape and
plans a partial WindowGroupLimit on the map side, so each task ships only
its own top k (plus ties) per group to the shuffle, even for a group that
holds a large share of all rows, and even without any partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import nk
from strata.operators.dimensional import assign_surrogate_key
from strata.operators.joins import lookup_join


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        raise ValueError("a grouping needs at least one key")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "inner")
    return joined.select(*[left[k] for k in keys], *[left[c] for c in left.columns if c not in keys],
                         *[right[c] for c in right.columns if c not in keys])


# Up to this many distinct spellings are ranked in one task, without a checkpoint.
MAX_LOCAL_SPELLINGS = 200_000


@dataclass(frozen=True)
class Spellings:
    """Distinct spellings of ``column``, ranked 1.. in code-point order.

    ``frame`` holds the spelling, its ``_rank``, and as ``_group`` the smallest
    rank among the spellings that differ from it only in case or trailing spaces.
    """

    column: str
    frame: DataFrame
    rows: int

    @property
    def rank(self) -> str:
        return f"_r_{self.column}"

    @property
    def group(self) -> str:
        return f"_g_{self.column}"

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the rank and the group of each row's spelling (NULL for a NULL)."""
        numbers = self.frame.select(F.col(self.column).alias("_spelling"), F.col("_rank").alias(self.rank), F.col("_group").alias(self.group))
        return lookup_join(df, numbers, self.column, "_spelling", [self.rank, self.group], lookup_rows=self.rows)

    def spell(self, df: DataFrame) -> DataFrame:
        """Turn the rank back into the spelling."""
        names = self.frame.select(F.col("_rank").alias("_number"), self.column)
        return lookup_join(df, names, self.rank, "_number", [self.column], lookup_rows=self.rows).drop(self.rank)


def spelling_ranks(values: DataFrame, column: str) -> Spellings:
    """Rank every distinct non-NULL spelling of ``column`` in code-point order.

    The spellings are distinct, so the order has no ties and the ranks are
    the same whenever they are recomputed. A few are ranked by one window
    in a single task; many are numbered with the distributed, checkpointed
    numbering of the dimensions.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    rows = distinct.count()
    if rows <= MAX_LOCAL_SPELLINGS:
        ranked = distinct.withColumn("_rank", F.row_number().over(Window.orderBy(F.col(column).asc())).cast("bigint"))
    else:
        ranked = assign_surrogate_key(distinct, "_rank", [F.col(column).asc()])
    return Spellings(column, ranked.withColumn("_group", F.min("_rank").over(Window.partitionBy(nk(column)))), rows)


def group_by_spelling(
    df: DataFrame,
    spelled: Sequence[str],
    exact: Sequence[str],
    aggs: Sequence[Column],
    smallest: Sequence[str] = (),
    ranks: Mapping[str, Spellings] | None = None,
) -> DataFrame:
    """Aggregate by ``spelled`` columns compared on ``nk`` (plus ``exact`` columns as they are).

    Each spelled column, and each column in ``smallest``, is shown as the
    group's smallest raw value; NULL forms its own group.

    Spark aggregates a string minimum by sorting, not hashing. So rows may
    carry the rank and group of a spelling instead of the text: give the
    column's :class:`Spellings` in ``ranks``. They are attached to ``df`` unless
    the dimension that it took its attributes from had them. A single hash
    aggregation then groups by numbers and takes the smallest rank, and only
    the one row per group turns it back into text. Columns without ranks take
    their smallest spelling from the distinct (group, spelling) combinations, a
    second, column-pruned pass.
    """
    ranks = dict(ranks or {})
    shown = [*spelled, *smallest]
    ranked = [ranks[c] for c in shown if c in ranks]
    unranked = [c for c in shown if c not in ranks]
    for r in ranked:
        df = df if r.rank in df.columns else r.attach(df)
    keyed = df.withColumns({f"_g_{c}": nk(c) for c in spelled if c not in ranks})
    keys = [*(f"_g_{c}" for c in spelled), *exact]
    if not keys:
        raise ValueError("a grouping needs at least one key")
    measures = keyed.groupBy(*keys).agg(*aggs, *[F.min(r.rank).alias(r.rank) for r in ranked])
    for r in ranked:
        measures = r.spell(measures)
    if unranked:
        names = (
            keyed.groupBy(*keys, *unranked).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*keys)
            .agg(*[F.min(c).alias(c) for c in unranked])
        )
        measures = _null_safe_join(measures, names, keys)
    rest = [c for c in measures.columns if c not in keys and c not in shown]
    return measures.select(*exact, *spelled, *smallest, *rest)


def merge_spellings(counted: DataFrame, value: str, by: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Merge rows already aggregated per raw spelling into groups on ``nk(value)``.

    ``counted`` holds one row per (``by``, raw ``value``) with summable
    ``sums``; the result has one row per (``by``, normalised value) with the
    smallest raw spelling. Aggregating per raw spelling first keeps the
    string minimum on a handful of rows.
    """
    return (
        counted.groupBy(*by, nk(value).alias("_g"))
        .agg(F.min(value).alias(value), *[F.sum(c).alias(c) for c in sums])
        .drop("_g")
    )


def top_with_ties(
    df: DataFrame, partition_by: Sequence[Column | str], order_by: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead in ``order_by``) is at most ``k``."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def share_of_total(value: str, partition_by: Sequence[str] = ()) -> Column:
    """``value`` divided by its total over ``partition_by`` (NULL when the total is 0).

    Apply to already-aggregated rows: the window then holds one row per group.
    """
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return F.try_divide(F.col(value).cast("double"), F.sum(value).over(w).cast("double"))


def sum_or_zero(c: str) -> Column:
    """Sum ignoring NULL, 0 when nothing is summed, as bigint."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
