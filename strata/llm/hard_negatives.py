"""Mine hard negatives: rows of another label that are almost as close to an anchor as its positives.

Scores are inner products. The search is a threshold join in the manner of
L2AP. Rows are indexed by dimension, heaviest first, without the last
dimensions, of which only the norm is kept. Partial scores are accumulated
over the index for many anchors at once; together with the norms of what is
missing they bound the true scores. Rows whose bound is under the threshold
are pruned, the others are scored exactly, and the threshold is lowered until
the window has its rows or no more can come.

Anchors are shared with all tasks in blocks of bounded size, and every block
meets all rows. Each task returns its best rows for each window only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.store import saved

#: Anchors shared with the tasks at once (about), and those scored together.
ANCHORS_PER_BLOCK = 20_000
ANCHORS_AT_ONCE = 256
#: Trailing dimensions with less than this share of the longest vector's norm are not indexed.
UNINDEXED_NORM = 0.35
#: Dimensions are indexed in groups of this size.
DIMENSIONS_AT_ONCE = 8
#: Thresholds to begin with, as shares of the highest score that a window can hold.
THRESHOLDS = (0.9, 0.5, 0.25)
#: Scaled components are held within this, so that scores fit 64 bits.
LARGEST = 1 << 26
#: A score beyond all others.
ANY = 1 << 62


@dataclass
class Vectors:
    """Rows that take part: ids, labels and whole-numbered components."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray

    def __getitem__(self, rows) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.components[rows])


def read_vectors(batch: pa.RecordBatch | pa.Table, scale: int) -> Vectors:
    """Ids, labels and ``floor(scale * x)`` of each component; rows with a missing or non-finite one are left out."""
    ids, labels = (np.asarray(batch.column(i), np.int64) for i in (0, 1))
    lists = batch.column(2)
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.asarray(lists.value_lengths(), np.int64)
    values = np.asarray(lists.flatten().cast(pa.float64()), np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    finite = np.isfinite(values)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[row[finite], place[finite]] = np.clip(np.floor(scale * values[finite]), -LARGEST, LARGEST)
    whole = np.bincount(row[~finite], minlength=len(sizes)) == 0
    return Vectors(ids, labels, out)[whole]


def _rest_norms(v: np.ndarray) -> np.ndarray:
    """Norms of the components from each step's first dimension on, and 0 behind the last."""
    squares = np.add.reduceat(v * v, range(0, v.shape[1], DIMENSIONS_AT_ONCE), axis=1) if v.shape[1] else np.zeros((len(v), 0))
    return np.sqrt(np.concatenate([np.cumsum(squares[:, ::-1], 1)[:, ::-1], np.zeros((len(v), 1))], 1))


class NormIndex:
    """Rows' components by dimension, as far as they are indexed, and the norms of the rest."""

    def __init__(self, rows: Vectors, dimensions: int):
        v = np.zeros((len(rows.ids), dimensions))
        v[:, : rows.components.shape[1]] = rows.components
        self.order = np.argsort(-(v * v).sum(0), kind="stable")
        v = v[:, self.order]
        rest = _rest_norms(v)
        self.longest = rest[:, 0].max(initial=0)
        steps = (rest > UNINDEXED_NORM * self.longest).sum(1)
        by_steps = np.argsort(-steps, kind="stable")  # each dimension's list is the first rows then
        self.rows, self.steps = rows[by_steps], steps[by_steps]
        self.rest = rest[by_steps, self.steps]
        self.lists = v[by_steps].T.copy()

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """Upper bounds of all rows' scores with each anchor."""
        q = np.zeros((len(anchors), len(self.order)))
        q[:, : anchors.shape[1]] = anchors
        q = q[:, self.order]
        norms, out = _rest_norms(q), np.zeros((len(q), len(self.steps)))
        for steps in np.unique(self.steps):
            own, d = slice(*np.searchsorted(-self.steps, [-steps, 1 - steps])), steps * DIMENSIONS_AT_ONCE
            np.matmul(q[:, :d], self.lists[:d, own], out=out[:, own])
            out[:, own] += norms[:, steps, None] * self.rest[own]
        out += 0.5 + 1e-9 * np.abs(out).max(initial=0)  # scores are whole numbers, partial ones are rounded
        return out


class Windows:
    """The best rows found so far in each window of scores; every anchor has the same number of windows."""

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, depth: int):
        self.anchors, self.low, self.high, self.same_label, self.depth = anchors, low, high, same_label, depth
        self.key, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.norms = np.sqrt((anchors.components.astype(float) ** 2).sum(1))

    def least(self) -> tuple[np.ndarray, np.ndarray]:
        """The score that a further row must reach in each window, and which windows are full."""
        full = np.bincount(self.key, minlength=self.low.size) == self.depth
        least = self.low.ravel().copy()
        last = np.append(self.key[1:] != self.key[:-1], True)[: len(self.key)]
        ends = last & full[self.key]
        least[self.key[ends]] = self.score[ends]
        return least.reshape(self.low.shape), full.reshape(self.low.shape)

    def offer(self, anchor: np.ndarray, row_ids: np.ndarray, score: np.ndarray) -> None:
        """Let scored pairs into all windows where they belong, and keep the best."""
        inside = (self.low[anchor] <= score[:, None]) & (score[:, None] <= self.high[anchor])
        pair, slot = np.nonzero(inside)
        key = np.concatenate([self.key, anchor[pair] * self.low.shape[1] + slot])
        score, ids = np.concatenate([self.score, score[pair]]), np.concatenate([self.id, row_ids[pair]])
        order = np.lexsort((ids, -score, key))
        key = key[order]
        kept = np.arange(len(key)) - np.searchsorted(key, key) < self.depth
        self.key, self.score, self.id = key[kept], score[order][kept], ids[order][kept]

    def search(self, index: NormIndex) -> None:
        """Offer all rows of the index that can be among the best."""
        bounds = index.bounds(self.anchors.components)
        top = np.minimum(self.high, (self.norms * index.longest)[:, None])
        for share in (*THRESHOLDS, None):
            least, full = self.least()
            begin = least if share is None else np.where(full, least, np.maximum(least, np.ceil(top * share).astype(np.int64)))
            threshold = np.where(self.low <= self.high, begin, ANY).min(1, initial=ANY)
            anchor, row = np.nonzero(bounds >= threshold[:, None])
            if len(row):
                bounds[anchor, row] = -np.inf  # looked at once
                fits = (index.rows.labels[row] == self.anchors.labels[anchor]) == self.same_label
                fits &= index.rows.ids[row] != self.anchors.ids[anchor]
                anchor, row = anchor[fits], row[fits]
                for i in range(0, len(row), 1 << 17):
                    a, r = anchor[i : i + (1 << 17)], row[i : i + (1 << 17)]
                    d = min(self.anchors.components.shape[1], index.rows.components.shape[1])
                    score = np.einsum("ij,ij->i", self.anchors.components[a, :d], index.rows.components[r, :d])
                    self.offer(a, index.rows.ids[r], score)


def _best(rows: DataFrame, anchors: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, depth: int, scale: int) -> DataFrame:
    """The ``depth`` best rows in each anchor's windows ``slot`` (the columns of ``low`` and ``high``), over all tasks."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        parts = [slice(i, i + ANCHORS_AT_ONCE) for i in range(0, len(anchors.ids), ANCHORS_AT_ONCE)]
        windows = [Windows(anchors[p], low[p], high[p], same_label, depth) for p in parts]
        for batch in batches:
            vectors = read_vectors(batch, scale)
            index = NormIndex(vectors, max(vectors.components.shape[1], anchors.components.shape[1]))
            for w in windows:
                w.search(index)
        for w in windows:
            anchor, slot = np.divmod(w.key, low.shape[1])
            columns = [w.anchors.ids[anchor], slot.astype(np.int32), w.id, w.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor_id", "slot", "id", "score"])

    found = rows.mapInArrow(run, "anchor_id bigint, slot int, id bigint, score bigint")
    by_score = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= depth)


def _anchors(rows: DataFrame, scale: int) -> Vectors:
    """The given rows on the driver, by id; of rows that share an id, the one with the least label and components."""
    found = read_vectors(rows.toArrow(), scale)
    found = found[np.lexsort((*found.components.T[::-1], found.labels, found.ids))]
    return found[np.unique(found.ids, return_index=True)[1]]


def mine_hard_negatives(
    rows: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    anchor_every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that are no closer than the positive.

    Anchors are the rows whose id is divisible by ``anchor_every``. Components
    become ``floor(scale * x)``, and scores are inner products of those. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest scores. Of the rows of other labels that have at least
    ``least_percent`` of the positive's score and at most all of it, the
    ``negatives`` highest are returned. Equal scores are ordered by id. Returns
    anchor_id, positive_id, rank (from 1), negative_id and both scores.

    Rows with a NULL id, label or vector, or with a component that is NULL or not
    finite, take no part. Of vectors of different lengths the shorter one is
    filled up with zeros. Repeated rows are found once each; of anchors that
    share an id one counts, and rows with an anchor's id are not its partners.
    Ids and labels are integers, and components count as at most 2**26 once
    scaled. Other columns are not read, and an empty table gives no rows.
    """
    named = rows.select(rows[id_col].cast("bigint").alias("id"), rows[label_col].cast("bigint").alias("label"), rows[vector_col].cast("array<double>").alias("vector")).dropna()
    anchors = named.where(F.col("id") % anchor_every == 0)
    blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    parts = []
    for block in range(blocks):
        own = _anchors(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), scale)
        everything = np.full((len(own.ids), 1), ANY)
        closest = saved(_best(named, own, -everything, everything, True, positives, scale).select("anchor_id", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        there = closest.toArrow()
        # A window whose lowest score is above its highest holds nothing.
        low, high = np.full((len(own.ids), positives), ANY), np.full((len(own.ids), positives), -ANY)
        place = np.searchsorted(own.ids, np.asarray(there["anchor_id"])), np.asarray(there["rank"]) - 1
        high[place] = np.asarray(there["positive_score"])
        low[place] = -(-least_percent * high[place] // 100)
        found = _best(named, own, low, high, False, negatives, scale).withColumnRenamed("rank", "negative_rank")
        pairs = found.join(closest.withColumn("slot", F.col("rank") - 1), ["anchor_id", "slot"])
        parts.append(saved(pairs.select("anchor_id", "positive_id", F.col("negative_rank").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard_negatives"))
    return reduce(DataFrame.unionByName, parts)
