"""A linear softmax over averaged subword vectors, trained with numpy.

A word is the bag of its byte n-grams and the word itself; each hashes to a
vector. A word's vector is the mean of its bag's, a segment's the mean of its
words', and two output weights give the odds. Vectors and weights learn
together by stochastic gradient descent on segments of labelled documents.
As everything before the softmax is linear, a trained model keeps a single
number per hash: its vector times the difference of the output weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.store import chosen_rows

HASH_BITS = 20
DIMENSIONS = 8
NGRAMS = (3, 4, 5)
BLOCK_BYTES = 1 << 20
#: Labelled documents that a model learns from at most; a random choice by hash of the id.
MAX_TRAINING_DOCS = 4000
SEED = 1


def word_bags(block: words.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words' subwords, word by word, and the offsets of the words in them."""
    sizes = block.ends - block.starts
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(word)) + np.repeat(block.starts - (np.cumsum(sizes) - sizes), sizes)
    sums, inverse = words.running_codes(block.data)
    owners, found = [np.arange(len(sizes))], [words.span_hashes(block.data, block.starts, block.ends)]
    for n in NGRAMS:
        inside = place + n <= block.ends[word]
        at, of = place[inside], word[inside]
        edges = (at == block.starts[of]) * np.uint64(0x632BE59BD9B4E019) + (at + n == block.ends[of]) * np.uint64(0x8CB92BA72F3D8DD7)
        owners.append(of)
        found.append(words.mix((sums[at + n] - sums[at]) * inverse[at] + edges + np.uint64(n)))
    owner = np.concatenate(owners)
    # The pair of a word and itself is one word n-gram, whichever the word: it marks stuck text.
    again = np.flatnonzero(found[0][1:] == found[0][:-1]) + 1
    again = np.setdiff1d(again, block.row_words)
    owner = np.concatenate([owner, again])
    found.append(np.zeros(len(again), np.uint64))
    order = np.argsort(owner, kind="stable")
    ids = (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int32)[order]
    return ids, np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(sizes)))))


@dataclass
class SubwordModel:
    """Odds of label 1. ``worst`` takes a text's highest segment, else the mean of all its words counts."""

    segment_words: int
    worst: bool
    odds: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def segments(self, block: words.Block) -> tuple[np.ndarray, np.ndarray]:
        """First words of all segments (none crosses a text), and the texts' first segments."""
        per_row = -(-np.diff(block.row_words) // self.segment_words)
        first = np.concatenate(([0], np.cumsum(per_row)))
        inner = np.arange(first[-1]) - np.repeat(first[:-1], per_row)
        return np.repeat(block.row_words[:-1], per_row) + inner * self.segment_words, first

    def word_odds(self, ids: np.ndarray, bags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.odds[ids], dtype=np.float64)))
        return (sums[bags[1:]] - sums[bags[:-1]]) / np.diff(bags)

    def segment_odds(self, block: words.Block, ids: np.ndarray, bags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, first = self.segments(block)
        stops = np.minimum(starts + self.segment_words, np.repeat(block.row_words[1:], np.diff(first)))
        sums = np.concatenate(([0.0], np.cumsum(self.word_odds(ids, bags))))
        return (sums[stops] - sums[starts]) / np.maximum(stops - starts, 1), np.stack([starts, stops], 1), first

    def raw(self, block: words.Block, ids: np.ndarray, bags: np.ndarray) -> np.ndarray:
        """Log odds of each text before they are calibrated; a text without words has the bias."""
        odds, spans, first = self.segment_odds(block, ids, bags)
        out, there = np.zeros(len(block)), np.diff(first) > 0
        if there.any():
            if self.worst:
                out[there] = np.maximum.reduceat(odds, first[:-1][there])
            else:
                size = spans[:, 1] - spans[:, 0]
                out[there] = np.add.reduceat(odds * size, first[:-1][there]) / np.add.reduceat(size, first[:-1][there])
        return out + self.bias

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        parts = [self.raw(b, *word_bags(b)) for b in words.blocks(column, size=BLOCK_BYTES)]
        return _sigmoid(self.slope * np.concatenate([*parts, np.zeros(0)]) + self.shift)


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def without_evidence(model: SubwordModel, labels: np.ndarray) -> SubwordModel:
    """The model for labels of one kind or none: every text gets the smoothed share of 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.odds, model.shift = np.zeros_like(model.odds), float(np.log(share / (1 - share)))
    return model


def train(texts: pa.Array, labels: np.ndarray, *, segment_words: int, epochs: int = 6, rate: float = 0.5) -> SubwordModel:
    """Learn from whole labelled texts.

    Each epoch takes some random segments of every text, each with the text's
    label. At the end the texts' scores are calibrated to the labels.
    """
    random = np.random.default_rng(SEED)
    vectors = random.uniform(-0.5 / DIMENSIONS, 0.5 / DIMENSIONS, (1 << HASH_BITS, DIMENSIONS)).astype(np.float32)
    output = random.uniform(-1, 1, DIMENSIONS).astype(np.float32)
    model = SubwordModel(segment_words, False, vectors @ output)
    if len(labels) == 0 or labels.min() == labels.max():
        return without_evidence(model, labels)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for block in words.blocks(texts, size=BLOCK_BYTES):
            ids, bags = word_bags(block)
            _, spans, first = model.segment_odds(block, ids, bags)
            for r in random.permutation(len(block)):
                a, b = first[r], first[r + 1]
                if a == b:
                    continue
                for s in {int(x) for x in random.integers(a, b, 2)}:
                    start, stop = spans[s]
                    own = ids[bags[start] : bags[stop]]
                    size = np.diff(bags[start : stop + 1])
                    weight = np.repeat(1 / (size * (stop - start)), size).astype(np.float32)
                    mean = weight @ vectors[own]
                    error = float(_sigmoid(mean @ output + model.bias)) - labels[block.first_row + r]
                    # Steps on averaged vectors are scaled up by the words that share them.
                    np.subtract.at(vectors, own, (step * error * (stop - start)) * weight[:, None] * output)
                    output -= step * 0.1 * error * mean
                    model.bias -= step * 0.02 * error
        model.odds = vectors @ output
    raw = np.concatenate([model.raw(b, *word_bags(b)) for b in words.blocks(texts, size=BLOCK_BYTES)])
    model.slope, model.shift = calibrated(raw, labels)
    return model


def calibrated(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from raw odds to labels, by damped Newton steps."""
    center, spread = raw.mean(), raw.std() + 1e-9
    x = np.stack([(raw - center) / spread, np.ones(len(raw))], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ w)
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), x.T @ (p - labels) + 1e-2 * w)
    return float(w[0] / spread), float(w[1] - w[0] * center / spread)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, *, id_col: str, text_col: str, max_docs: int, balanced: bool = False
) -> tuple[pa.Array, np.ndarray, float]:
    """Texts and labels of at most ``max_docs`` labelled documents, and the share of 1 among all labels.

    The documents are chosen by hash of the id. With ``balanced`` up to half of
    them have label 1, however rare it is.
    """
    there = labels.where(labels[label_col].isNotNull() & labels[id_col].isNotNull())
    marks = there.groupBy(labels[id_col].alias("id")).agg(F.max(label_col).alias("label"))
    total, ones = there.agg(F.count("*"), F.count_if(F.col(label_col) > 0)).first()
    if balanced:
        most = min(ones, max_docs // 2)
        chosen = chosen_rows(marks.where("label > 0"), F.xxhash64("id"), ones, most).union(chosen_rows(marks.where("label <= 0"), F.xxhash64("id"), total - ones, max_docs - most))
    else:
        chosen = chosen_rows(marks, F.xxhash64("id"), total, max_docs)
    sample = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(chosen), "id")
    table = sample.select("text", F.col("label").cast("double"), F.xxhash64("id", "text").alias("order")).toArrow().sort_by("order")
    return table.column("text").combine_chunks(), table.column("label").to_numpy(), ones / max(total, 1)


def scored(docs: DataFrame, model: SubwordModel, id_col: str, text_col: str) -> DataFrame:
    """Every row's id and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))], names=["id", "score"])

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return texts.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def held_out(id_column: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the ids that no model may learn from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % parts == part, F.lit(False))
