"""Hard negatives against a brute-force search. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives
from strata.llm.hard_negatives import NormIndex, Vectors, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, anchor_id string, score string, rank string"


def frame(spark, rows, parts=3):
    """Vectors with other columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, label, "x", "y", "z", "r") for i, v, label in rows], SCHEMA).repartition(parts)


def expected(rows, every=100):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in whole:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in whole if j != i)
        for score, j, _ in [x for x in scored if x[2] == label][:5]:
            near = [x for x in scored if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            out += [(i, j, rank, k, -score, -negative) for rank, (negative, k, _) in enumerate(near, 1)]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    centers = random.normal(size=(6, 20))
    rows = [(i, (centers[i % 6] + random.normal(size=20) * 0.8).tolist(), int(random.integers(0, 3))) for i in range(900)]
    rows += [(i, rows[7][1], i % 2) for i in range(1000, 1060)]  # ties: copies of one vector
    return rows


def test_search_equals_brute_force(spark, vectors):
    got = result(mine_hard_negatives(frame(spark, vectors)))
    assert got == expected(vectors) and len(got) > 100


def test_blocks_of_anchors_and_small_steps_change_nothing(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 4)
    assert result(mine_hard_negatives(frame(spark, vectors, 7))) == expected(vectors)


def test_odd_rows_take_no_part(spark, vectors):
    odd = [(100, None, 1), (2000, [1.0, None], 1), (2100, [float("nan")] * 20, 0), (2200, [float("inf")] + [0.0] * 19, 0), (None, [1.0] * 20, 0), (2300, [1.0] * 20, None)]
    rows = [r for r in vectors[:300] if r[0] != 100] + odd + [(2400, [], 1), (2500, [3.0, 1.0], 1), (2600, [0.5] * 30, 2)]
    assert result(mine_hard_negatives(frame(spark, rows))) == expected(rows)


def test_repeated_rows_are_found_once_each(spark, vectors):
    rows = vectors[:50]
    twice = result(mine_hard_negatives(frame(spark, rows + rows)))
    assert {r[0] for r in twice} == {0}
    assert [r[1] for r in twice if r[2] == 1].count(twice[0][1]) <= 2


def test_empty_tables_give_no_rows(spark):
    empty = frame(spark, []).where(F.lit(False))
    assert result(mine_hard_negatives(empty)) == []
    assert result(mine_hard_negatives(frame(spark, [(0, [1.0], 1)]))) == []


def test_bounds_are_never_below_the_scores():
    random = np.random.default_rng(5)
    components = random.integers(-300, 300, (500, 37)) * (random.random(37) ** 3 * 3).astype(int)
    index = NormIndex(Vectors(np.arange(500), np.zeros(500, int), components), 37)
    anchors = random.integers(-300, 300, (40, 37))
    scores = anchors @ index.rows.components.T
    assert (index.bounds(anchors) >= scores).all()
    assert index.steps.min() < 5  # some dimensions are left out
