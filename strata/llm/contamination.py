"""Find benchmark passages in documents by greedy string tiling.

Both sides become lower-case words without punctuation. Runs of
``min_match`` words that a document shares with an item are the seeds; seeds
that continue each other on the same diagonal form a match. The longest match
becomes a tile, its words are marked on both sides, and what is left of the
other matches competes again. Tiles may lie in any order, so an item whose
sentences were shuffled is still covered.

The items are the query set: they are cut into blocks of bounded size, and
each block is sent to all tasks, which then read the documents in place.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm import words

MIN_MATCH = 5
MIN_COVERAGE = 0.5
#: Words of benchmark items sent to the tasks at once (16 bytes each).
BLOCK_WORDS = 2_000_000

#: Everything but letters, digits and non-ASCII characters parts words.
_PUNCTUATION = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
_SEED_BITS = 22


class Seeds:
    """All runs of ``n`` words of some items, to be looked up by hash."""

    def __init__(self, items: list[np.ndarray], n: int):
        self.n, self.sizes = n, [len(x) for x in items]
        runs = [words.shingles(x, n) if len(x) >= n else x[:0] for x in items]
        hashes = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(items)), [len(r) for r in runs])[order]
        self.at = np.concatenate([*(np.arange(len(r)) for r in runs), np.zeros(0, np.int64)])[order]
        self.maybe = np.zeros(1 << _SEED_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _SEED_BITS)] = True

    def find(self, runs: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Items that share seeds with a document, each with its (item, document) positions."""
        there = np.flatnonzero(self.maybe[runs >> np.uint64(64 - _SEED_BITS)])
        low, high = np.searchsorted(self.hashes, runs[there]), np.searchsorted(self.hashes, runs[there], "right")
        shared: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for place, a, b in zip(there[high > low], low[high > low], high[high > low], strict=True):
            for k in range(a, b):
                shared[int(self.item[k])].append((int(self.at[k]), int(place)))
        yield from shared.items()


def tiles(seeds: list[tuple[int, int]], n: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (item position, document position, words), longest first, none overlapping."""
    by_diagonal = defaultdict(list)
    for i, d in seeds:
        by_diagonal[d - i].append(i)
    matches = []
    for shift, places in by_diagonal.items():
        places = np.unique(places)
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            matches.append((-(len(run) + n - 1), int(run[0]), int(run[0]) + shift))
    heapq.heapify(matches)
    in_item: set[int] = set()
    in_doc: set[int] = set()
    out = []
    while matches:
        length, i, d = heapq.heappop(matches)
        free = np.array([i + k not in in_item and d + k not in in_doc for k in range(-length)])
        if free.all():
            in_item.update(range(i, i - length))
            in_doc.update(range(d, d - length))
            out.append((i, d, -length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([0], free.view(np.int8), [0]))))
        for a, b in zip(edges[::2], edges[1::2], strict=True):
            if b - a >= n:
                heapq.heappush(matches, (int(a - b), i + int(a), d + int(a)))
    return out


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Pairs of a document and a benchmark item of which the document holds at least ``min_coverage``.

    Returns the two ids, ``coverage`` (the item's words in tiles, as a share)
    and ``tiles`` (word positions in item and document, and length; the longest
    first). Documents without a match give no row.

    NULL or empty texts, and items shorter than ``min_match`` words, match
    nothing. Repeated rows give a pair each, NULL ids stay NULL, other columns
    are not read, and an empty table on either side gives no rows.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {id_type}, item {item_type}, coverage double, tiles array<struct<item_word: bigint, doc_word: bigint, length: bigint>>"

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search(names: list, seeds: Seeds) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                ids = batch.column(0)
                for block in words.blocks(batch.column(1), words.ASCII_LOWER, _PUNCTUATION):
                    hashes = words.word_hashes(block)
                    for r in range(len(block)):
                        own = hashes[block.row_words[r] : block.row_words[r + 1]]
                        if len(own) < min_match:
                            continue
                        for item, shared in seeds.find(words.shingles(own, min_match)):
                            placed = tiles(shared, min_match)
                            coverage = sum(n for _, _, n in placed) / seeds.sizes[item]
                            if coverage >= min_coverage:
                                found.append((ids[block.first_row + r].as_py(), names[item], coverage, [dict(item_word=i, doc_word=d, length=n) for i, d, n in placed]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*found, strict=True), arrow_schema, strict=True)], schema=arrow_schema)

        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)

    found, names, items, held = [], [], [], 0
    for row in benchmark.select(item_col, item_text_col).toLocalIterator():
        for block in words.blocks(pa.array([row[1]], pa.string()), words.ASCII_LOWER, _PUNCTUATION):
            items.append(words.word_hashes(block))
        names.append(row[0])
        held += len(items[-1])
        if held >= block_words:
            found.append(search(names, Seeds(items, min_match)))
            names, items, held = [], [], 0
    if items or not found:
        found.append(search(names, Seeds(items, min_match)))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})
