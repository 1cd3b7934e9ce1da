"""Operators: skew-aware lookup join, dense surrogate keys, top-k with ties, validity ranges."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.keys import nk
from strata.operators.dimensional import assign_surrogate_key
from strata.operators.history import close_validity_ranges, dedupe_by_key
from strata.operators.joins import lookup_join, lookup_joins
from strata.operators.quality import find_exact_repeats
from strata.operators.ranking import group_by_spelling, spelling_ranks, top_with_ties


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _facts(spark):
    # Key 7 holds most rows (a hot key); some keys are NULL or have no lookup row.
    rows = [(i, 7 if i % 3 else (None if i % 5 == 0 else i % 11)) for i in range(3000)]
    return spark.createDataFrame(rows, "line bigint, k bigint").repartition(6)


def _lookup(spark):
    rows = [(k, f"v{k}") for k in range(10)] + [(7, "v7b"), (3, "v3b"), (None, "vnull")]
    return spark.createDataFrame(rows, "k bigint, v string")


def test_lookup_join_paths_agree_with_a_plain_left_join(spark):
    facts, lookup = _facts(spark), _lookup(spark)
    plain = facts.join(lookup.where("k IS NOT NULL"), "k", "left").select("line", "k", "v")
    broadcast = lookup_join(facts, lookup, "k", "k", ["v"]).select("line", "k", "v")
    split = lookup_join(facts, lookup, "k", "k", ["v"], max_broadcast_bytes=0).select("line", "k", "v")
    assert _sorted(broadcast) == _sorted(plain)
    assert _sorted(split) == _sorted(plain)


def test_large_lookup_spreads_the_lines_of_a_busy_key(spark):
    facts, lookup = _facts(spark), _lookup(spark)
    plain = facts.join(lookup.where("k IS NOT NULL"), "k", "left").select("line", "k", "v")
    split = lookup_joins(facts, [(lookup, "k", "k", ["v"], None)], apart=["line"], max_broadcast_bytes=0)
    assert split.columns == ["line", "k", "v"]
    assert _sorted(split) == _sorted(plain)
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        split = lookup_joins(facts, [(lookup, "k", "k", ["v"], None)], apart=["line"], max_broadcast_bytes=0)
        sizes = [r["count"] for r in split.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert max(sizes) < sum(sizes) / 4  # key 7 alone has two thirds of the lines


def test_surrogate_keys_are_dense_and_follow_the_order(spark):
    rows = [(i % 97, f"n{(i * 7919) % 1000:04d}") for i in range(5000)]
    df = spark.createDataFrame(rows, "grp int, name string").repartition(13)
    keyed = assign_surrogate_key(df, "key", [F.col("grp").asc(), F.col("name").asc()])
    got = [(r.key, r.grp, r.name) for r in keyed.collect()]
    keys = sorted(k for k, _, _ in got)
    assert keys == list(range(1, 5001))
    ordered = [(g, n) for _, g, n in sorted(got)]
    assert ordered == sorted(ordered)


def test_surrogate_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "a int")
    assert assign_surrogate_key(empty, "key", [F.col("a").asc()]).count() == 0


def test_top_with_ties_keeps_ties(spark):
    rows = [("a", "p1", 10), ("a", "p2", 10), ("a", "p3", 5), ("a", "p4", 1), ("b", "q1", 3)]
    df = spark.createDataFrame(rows, "c string, p string, v int")
    got = _sorted(top_with_ties(df, ["c"], [F.col("v").desc()], 2).select("c", "p", "rank"))
    assert got == [("a", "p1", 1), ("a", "p2", 1), ("b", "q1", 1)]


def test_group_by_spelling_merges_case_and_trailing_spaces(spark):
    rows = [("Bikes", 1), ("bikes ", 2), (" Bikes", 4), (None, 8), (None, 16)]
    df = spark.createDataFrame(rows, "cat string, n int")
    got = _sorted(group_by_spelling(df, ["cat"], [], [F.sum("n").alias("total")]))
    assert got == sorted([("Bikes", 3), (" Bikes", 4), (None, 24)], key=repr)


def test_dedupe_keeps_earliest_with_null_first(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 1), "b"), (1, None, "z"), (2, d(2021, 1, 1), "b"), (2, d(2021, 1, 1), "a")]
    df = spark.createDataFrame(rows, "id int, created date, tag string")
    order = [F.col("created").asc_nulls_first(), F.col("tag").asc_nulls_first()]
    assert _sorted(dedupe_by_key(df, ["id"], order)) == [(1, None, "z"), (2, d(2021, 1, 1), "a")]


def test_validity_ranges_end_the_day_before_the_next_start(spark):
    ts = dt.datetime
    rows = [("K", ts(2011, 7, 1, 10, 30)), ("k ", ts(2012, 7, 1)), ("K", ts(2012, 7, 1)), ("X", ts(2013, 1, 1))]
    df = spark.createDataFrame(rows, "key string, start timestamp_ntz")
    out = close_validity_ranges(df, [nk("key")], [F.col("start").asc_nulls_first(), F.col("key").asc()], "start", "end")
    ends = {(r.key, r.start): r.end for r in out.collect()}
    assert ends[("K", ts(2011, 7, 1, 10, 30))] == dt.date(2012, 6, 30)
    assert ends[("K", ts(2012, 7, 1))] == dt.date(2012, 6, 30)
    assert ends[("k ", ts(2012, 7, 1))] is None
    assert ends[("X", ts(2013, 1, 1))] is None


def test_group_by_spelling_with_ranks_matches_the_two_pass_form(spark):
    rows = [("Bikes", "x", 1), ("bikes ", "y", 2), (" Bikes", "x", 4), (None, "z", 8), ("BIKES", None, 16)]
    df = spark.createDataFrame(rows, "cat string, tag string, n int")
    aggs = [F.sum("n").alias("total"), F.countDistinct("tag").alias("tags")]
    plain = group_by_spelling(df, ["cat"], [], aggs, smallest=["tag"])
    ranked = group_by_spelling(df, ["cat"], [], aggs, smallest=["tag"], ranks={"cat": spelling_ranks(df, "cat")})
    both = group_by_spelling(
        df, ["cat"], [], aggs, smallest=["tag"], ranks={"cat": spelling_ranks(df, "cat"), "tag": spelling_ranks(df, "tag")}
    )
    assert _sorted(plain) == _sorted(ranked) == _sorted(both)
    assert _sorted(plain) == sorted([("BIKES", "x", 19, 2), (" Bikes", "x", 4, 1), (None, "z", 8, 1)], key=repr)


def test_surrogate_keys_split_a_run_of_identical_rows(spark):
    df = spark.createDataFrame([(1, "same")] * 4000 + [(2, "other")] * 10, "a int, b string").repartition(8)
    keyed = assign_surrogate_key(df, "key", [F.col("a").asc(), F.col("b").asc()])
    rows = keyed.collect()
    assert sorted(r.key for r in rows) == list(range(1, 4011))
    assert all(r.a == 2 for r in rows if r.key > 4000)


def test_large_lookup_streams_the_big_side(spark):
    big = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    lookup = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "key int, name string")
    out = lookup_join(big, lookup, "k", "key", ["name"], max_broadcast_bytes=0)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(map(str, (tuple(r)[1:] for r in out.collect()))) == [
        "('a', 'x')", "('a', 'y')", "('b', 'x')", "('b', 'y')", "('c', None)", "('d', None)",
    ]


def test_exact_repeats_are_found_without_shuffling_whole_rows(spark):
    # (None, 1) and (1, None) have the same hash, but are different rows.
    rows = [(1, None, "a"), (None, 1, "a"), (2, 2, "b"), (2, 2, "b"), (None, None, None), (None, None, None), (3, 3, "B"), (3, 3, "b")]
    out = find_exact_repeats(spark.createDataFrame(rows, "x int, y int, z string"))
    assert _sorted(out) == [(2, 2, "b", 2), (None, None, None, 2)]
    assert "LeftSemi" in out._jdf.queryExecution().executedPlan().toString()
