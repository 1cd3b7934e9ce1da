"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (``a > b`` in every edge)."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(a, b)`` links in, ``(a, b)`` out: each node that is not its component's smallest, with that smallest node.

    Each round contracts the stars around all nodes at once, with partial
    minima and equi-joins only, and is saved; links of one star need one or
    two rounds. Links of a node to itself or to NULL are ignored.

    After ``max_rounds`` the links join the same nodes as before, but a node
    may still have several, or one to a node that is not its smallest.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b AND a IS NOT NULL AND b IS NOT NULL").distinct()
    now, before, rounds = saved(now, "links"), None, 0
    while rounds != max_rounds:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == before or mark[0] == 0:
            return now
        before = mark
        now, rounds = saved(_small_star(_large_star(now)), "links"), rounds + 1
    return now
