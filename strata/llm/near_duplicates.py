"""Near-duplicate documents by BagMinHash signatures.

A text is the multiset of its runs of five words, and two texts are alike if
the shared part of their multisets is at least 0.8 of the joint one (weighted
Jaccard similarity). A signature position holds the first point of a Poisson
process over all runs and all units of their counts, so two signatures agree
in a position with exactly that similarity as probability.

The signatures are cut into bands; documents equal in a band share a bucket.
In each bucket the smallest document stands for all: every other one is
compared with it exactly, by multiset overlap. A document that turns out
different from it is then compared with the bucket's documents of other
classes, inside the tasks and in blocks of bounded size, which give back links
only. So no link that a band shows is lost, and a bucket of copies costs
one comparison a copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.components import components
from strata.llm.store import saved

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 32
ROWS_PER_BAND = 6
#: Documents whose signatures are made together.
DOCS_AT_ONCE = 100
#: Shingles of a bucket's documents compared in one group, in bytes.
PART_BYTES = 8 << 20

_U = np.uint64


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from the upper bits."""
    return ((x >> _U(11)).astype(np.float64) + 1) / 2.0**53


def bag_signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """BagMinHash of non-empty multisets, given as elements and counts: a row of ``size`` 64-bit values each.

    Each element has a Poisson process of rate 1 over time for every unit of
    its count. Units are grouped into dyadic blocks, [0,1), [1,2), [2,4) and so
    on, with one process each; a point of a block falls on a random level and
    counts if the element's count reaches it. Points also fall on a random
    position of the signature, which keeps its earliest. Only points up to a
    time limit are made, by which all positions are likely filled; where one is
    not, the limit doubles.
    """
    owner = np.repeat(np.arange(len(sets)), [len(e) for e, _ in sets])
    elements, counts = (np.concatenate([s[k] for s in sets]) for k in (0, 1))
    limit = size * (math.log(size) + 2) / np.bincount(owner, counts)
    signatures, open_ones = np.zeros((len(sets), size), np.uint64), np.ones(len(sets), bool)
    while open_ones.any():
        own = open_ones[owner]
        e, c, o = elements[own], counts[own], owner[own]
        times, points, places = [], [], []
        start, width, level = 0.0, 1.0, 1
        while len(e):
            # A process is made in slices of eight expected points each, so that no chain of points grows long.
            slices = np.ceil(limit[o] * width / 8).astype(np.int64)
            each = np.repeat(np.arange(len(e)), slices)
            part = np.arange(len(each)) - np.repeat(np.cumsum(slices) - slices, slices)
            state = words.mix(words.mix(e[each] + _U(level * 0xA24BAED4963EE407 % 2**64)) + part.astype(np.uint64))
            time, end, count, row = part * 8 / width, np.minimum((part + 1) * 8 / width, limit[o[each]]), c[each], o[each]
            while len(state):
                state = words.mix(state + _U(0x9FB21C651E98DF25))
                time = time - np.log(_uniform(state)) / width
                on = time <= end
                state, time, end, count, row = state[on], time[on], end[on], count[on], row[on]
                if width > 1 or start:
                    counted = start + width * (1 - _uniform(words.mix(state ^ _U(0x5851F42D4C957F2D)))) < count
                else:
                    counted = slice(None)
                point = state[counted]
                times.append(time[counted])
                points.append(point)
                places.append(row[counted] * size + (words.mix(point ^ _U(0x14057B7EF767814F)) % _U(size)).astype(np.int64))
            start, width, level = start + width, max(start + width, 1.0), level + 1
            more = c > start
            e, c, o = e[more], c[more], o[more]
        time, point, place = (np.concatenate(x) for x in (times, points, places))
        order = np.argsort(-time, kind="stable")
        signatures.reshape(-1)[place[order]] = point[order]
        filled = np.zeros(signatures.shape, bool)
        filled.reshape(-1)[place] = True
        open_ones &= ~filled.all(axis=1)
        limit *= 2
    return signatures


def _multisets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, word hashes and sorted shingle hashes of each text with a word."""
    for block in words.blocks(column):
        hashes = words.word_hashes(block)
        for r in range(len(block)):
            own = hashes[block.row_words[r] : block.row_words[r + 1]]
            if len(own):
                yield block.first_row + r, own, np.sort(words.shingles(own, n))


def _sketch(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per row its id, a fingerprint of its words in two parts, and the hashes of its bands."""
    factors = words.mix(np.arange(1, rows + 1, dtype=np.uint64)) | _U(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            prints, found = np.zeros((size, 2), np.uint64), np.zeros((size, bands), np.uint64)
            there = np.zeros(size, bool)
            texts = _multisets(batch.column(1), n)
            while group := list(islice(texts, DOCS_AT_ONCE)):
                rows_of = [r for r, _, _ in group]
                there[rows_of] = True
                sets = []
                for r, own, runs in group:
                    place = np.arange(len(own), dtype=np.uint64)
                    prints[r] = [words.mix(own + place * _U(k)).sum() for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
                    first = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))
                    sets.append((runs[first], np.diff(np.append(first, len(runs))).astype(np.float64)))
                signatures = bag_signatures(sets, bands * rows)
                found[rows_of] = words.mix((signatures.reshape(-1, bands, rows) * factors).sum(axis=2) + np.arange(bands, dtype=np.uint64))
            gone = pa.array(~there)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(size + 1, dtype=np.int32) * bands), pa.array(found.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(prints[:, k].copy().view(np.int64), mask=~there) for k in (0, 1)), pa.compute.if_else(gone, None, lists)],
                names=["id", "print1", "print2", "bands"],
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, print1 bigint, print2 bigint, bands array<bigint>")


def _grams(docs: DataFrame, n: int) -> DataFrame:
    """Per row its id and sorted 32-bit shingle hashes; the k-th of equal shingles has a hash of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[bytes | None] = [None] * batch.num_rows
            for r, _, runs in _multisets(batch.column(1), n):
                first = np.concatenate(([True], runs[1:] != runs[:-1]))
                place = np.arange(len(runs))
                again = (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64)
                out[r] = np.sort((words.mix(runs + again) >> _U(32)).astype(np.uint32)).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["id", "grams"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, grams binary")


def _similarities(pairs: DataFrame) -> DataFrame:
    """Exact weighted Jaccard similarity of the two multisets in each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                found.append(shared / (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.mapInArrow(run, f"a {kind}, b {kind}, similarity double")


def _saved_grams(texts: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """Shingles of the texts with the given ids; texts are read again, and only these are kept."""
    # Merged at every size, so that the plan of a small trial shows what a large run moves.
    return saved(_grams(texts.join(ids.distinct().hint("merge"), "id", "left_semi"), n).dropDuplicates(["id"]), "shingles")


def _links(texts: DataFrame, pairs: DataFrame, n: int, min_similarity: float) -> DataFrame:
    """The ``(a, b)`` pairs that are alike."""
    grams = _saved_grams(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), n)
    both = pairs.join(grams.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
    both = both.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
    alike = _similarities(both.select("a", "b", "grams_a", "grams_b")).where(F.col("similarity") >= min_similarity)
    return saved(alike.select("a", "b"), "alike")


def _compare_lone(table: pa.Table, min_similarity: float) -> pa.Table:
    """Links of the lone documents in a table to documents of other classes, one for each class.

    Linked classes are one from then on, so there are fewer links than classes.
    """
    grams = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["grams"]]
    sizes = np.array([len(x) for x in grams])
    starts = np.cumsum(sizes) - sizes
    kinds, codes = np.unique(np.concatenate(grams), return_inverse=True)
    classes = table["class"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    own, left, right = np.zeros(len(kinds), np.int32), [], []
    for k in np.flatnonzero(table["lone"].to_numpy()):
        mine = codes[starts[k] : starts[k] + sizes[k]]
        own[mine] = 1
        shared = np.add.reduceat(own[codes], starts)
        own[mine] = 0
        alike = np.flatnonzero((shared >= min_similarity * (sizes + sizes[k] - shared)) & (classes != classes[k]))
        alike = alike[np.unique(classes[alike], return_index=True)[1]]
        left.extend([k] * len(alike))
        right.extend(alike)
        classes[np.isin(classes, classes[alike])] = classes[k]
    ids = table["id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(left, pa.int64())), "b": ids.take(pa.array(right, pa.int64()))})


def _links_in_buckets(texts: DataFrame, members: DataFrame, n: int, min_similarity: float) -> DataFrame:
    """Links between each bucket's ``lone`` members and its members of other classes.

    A bucket with many shingles is dealt into parts, and every two parts meet
    in a group of their own, so that no group outgrows a task.
    """
    grams = _saved_grams(texts, members.select("id"), n)
    sizes = members.join(grams.select("id", F.octet_length("grams").alias("size")), "id")
    parts = sizes.groupBy("bucket").agg(F.ceil(F.sum("size") / PART_BYTES).cast("int").alias("parts"))
    dealt = members.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 OR part <> other")
    met = dealt.select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "class", "lone").join(grams, "id")
    kind = members.schema["id"].dataType.simpleString()
    found = met.groupBy("bucket", "low", "high").applyInArrow(lambda table: _compare_lone(table, min_similarity), f"a {kind}, b {kind}")
    return saved(found.distinct(), "more_links")


def near_duplicate_classes(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to.

    Returns one row per input row: its id and ``class_id``, the smallest id of
    its class. Classes are the connected components of the links between
    documents at least ``min_similarity`` alike; a document without a link is
    its own class. With the default 32 bands of 6 rows, two documents at the
    threshold share a bucket with a probability of 0.9999.

    Texts of fewer words than a shingle count as one shingle. Texts without a
    word, or NULL, are alike to none. Repeated rows get the same class, a row
    whose id is NULL gets a NULL class, other columns are not read, and an
    empty table gives no rows. One id with different texts links them all.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = saved(_sketch(texts, shingle_words, bands, rows_per_band), "signatures")
    known = sketches.where("id IS NOT NULL AND print1 IS NOT NULL")

    # One document stands for all with the same words.
    firsts = known.groupBy("print1", "print2").agg(F.min("id").alias("first"))
    copies = known.select("id", "print1", "print2").join(firsts, ["print1", "print2"]).where("id > first")
    copies = saved(copies.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(), "copies")
    entries = known.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi").select("id", F.explode("bands").alias("bucket"))

    buckets = entries.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").select("bucket", "leader")
    shared = saved(entries.join(buckets, "bucket"), "buckets")
    led = shared.where("id > leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()
    links = components(_links(texts, led, shingle_words, min_similarity).union(copies), max_rounds=1)

    # Equal labels mean one class; what is not yet contracted only costs more comparisons below.
    labels = saved(links.groupBy("a").agg(F.min("b").alias("b")), "labels")

    # Documents unlike a bucket's leader, and in no class with it, meet the rest of the bucket.
    def with_class(df: DataFrame, column: str, name: str) -> DataFrame:
        known_classes = labels.select(F.col("a").alias(column), F.col("b").alias("_class"))
        return df.join(known_classes, column, "left").withColumn(name, F.coalesce("_class", column)).drop("_class")

    members = with_class(with_class(shared.where("id > leader"), "id", "class"), "leader", "leader_class")
    members = saved(members.select("id", "bucket", "class", (F.col("class") != F.col("leader_class")).alias("lone")), "members")
    mixed = saved(members.groupBy("bucket").agg(F.max("lone").alias("lone"), F.min("class").alias("least"), F.max("class").alias("most")).where("lone AND least < most").select("bucket"), "mixed")
    if not mixed.isEmpty():
        more = _links_in_buckets(texts, members.join(mixed, "bucket", "left_semi"), shingle_words, min_similarity)
        links = links.union(more)

    classes = components(links)
    out = texts.select("id").join(classes.withColumnRenamed("a", "id"), "id", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("b", "id").alias("class_id"))
