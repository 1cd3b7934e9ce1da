"""Pack tokenised documents into training windows by non-negative least squares.

Each task packs its own partition, block by block. Whole windows are first
cut out of long documents. Of the remaining pieces a block has a histogram of
lengths; every combination of at most three length classes that fills a
window is a column of a matrix, and non-negative least squares finds how
often to use each so that the histogram is used up. The rounded counts are
carried out with real pieces. What is left over is packed greedily: it is cut
to fill the small gaps, then packed on its own, and the last part of a window
waits for the next block. Nothing is shuffled, and memory holds one block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm import words
from strata.llm.encoders import BLOCK_BYTES, WordEncoder, encoder_for

WINDOW = 4096
#: Length classes of a window.
CLASSES = 64

_PARTITION_SHIFT = 32


@dataclass
class Piece:
    """A run of one document's tokens."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:n], self.doc_tokens), Piece(self.doc, self.start + n, self.ids[n:], self.doc_tokens)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int | None = None) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds or 3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= 1e-8 * max(1.0, np.abs(b).max(initial=0)):
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                x = trial
                break
            x = x + (x[low] / (x[low] - trial[low] + 1e-300)).min() * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def fillings(classes: int, most: int = 3) -> np.ndarray:
    """One column for each way to fill a window with up to ``most`` length classes: pieces of each class."""
    found = [c for k in range(1, most + 1) for c in combinations_with_replacement(range(1, classes + 1), k) if sum(c) == classes]
    out = np.zeros((classes, len(found)))
    for j, combination in enumerate(found):
        for c in combination:
            out[c - 1, j] += 1
    return out


class Packer:
    """Turns pieces into full windows; :meth:`add` returns what is ready and keeps the rest."""

    def __init__(self, window: int):
        self.window, self.rest = window, []
        self.classes = min(CLASSES, window)
        self.ways = fillings(self.classes)

    def add(self, pieces: list[Piece]) -> list[list[Piece]]:
        full, by_class = [], defaultdict(list)
        for p in pieces:
            while len(p.ids) >= self.window:
                head, p = p.cut(self.window)
                full.append([head])
            if len(p.ids):
                by_class[-(-len(p.ids) * self.classes // self.window)].append(p)
        there = np.array([len(by_class[c + 1]) for c in range(self.classes)], float)
        times = nonnegative_least_squares(self.ways, there)
        begun = []
        for j in np.argsort(-times, kind="stable"):
            if times[j] < 0.5:
                break
            need = np.flatnonzero(self.ways[:, j])
            n = int(min(round(times[j]), (there[need] // self.ways[need, j]).min()))
            there[need] -= n * self.ways[need, j]
            begun += [[by_class[c + 1].pop() for c in need for _ in range(int(self.ways[c, j]))] for _ in range(n)]
        loose = self.rest + [p for c in sorted(by_class) for p in by_class[c]]
        while begun:
            sequence = begun.pop()
            gap = self.window - sum(len(p.ids) for p in sequence)
            if gap > sum(len(p.ids) for p in loose[-gap:]):
                loose += sequence  # too little is left to fill it: its pieces fill others
                continue
            full.append(sequence + self.take(loose, gap))
        while sum(len(p.ids) for p in loose[-self.window :]) >= self.window:
            full.append(self.take(loose, self.window))
        self.rest = loose
        return full

    @staticmethod
    def take(loose: list[Piece], n: int) -> list[Piece]:
        """Pieces of ``n`` tokens together, off the end of ``loose``; the last one is cut."""
        out = []
        while n:
            p = loose.pop()
            if len(p.ids) > n:
                p, left = p.cut(n)
                loose.append(left)
            out.append(p)
            n -= len(p.ids)
        return out

    def finish(self) -> list[list[Piece]]:
        """The last tokens, fewer than a window, as sequences whose lengths are powers of two: none needs padding."""
        left = sum(len(p.ids) for p in self.rest)
        return [self.take(self.rest, 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = 2
) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut and pack all of it into sequences of ``window`` tokens.

    Returns one row per piece: the document's id, ``start`` and ``length`` of
    the piece in the document's tokens, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens`` (with the end token), ``sequence_id`` and
    ``offset`` in the sequence. Every sequence is exactly full; those with the
    last tokens of a partition are shorter, their lengths powers of two.

    A NULL or empty text is its end token alone. Repeated rows are packed each,
    a NULL id stays NULL, other columns are not read, and an empty table gives
    no rows. The tokenizer must drop white space and never merge across it;
    strings of special tokens within a text are read as the tokenizer's file says.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(WordEncoder, tokenizer_json), Packer(window)
        sequence, schema = TaskContext.get().partitionId() << _PARTITION_SHIFT, None

        def rows(ready: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in ready:
                offset = 0
                for p in pieces:
                    out.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*out) if out else [[]] * 7, schema, strict=True)], schema=schema)

        for batch in batches:
            numbers = [(n, pa.int64()) for n in ("doc_tokens", "sequence_id", "offset")]
            schema = pa.schema([("id", batch.column(0).type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), *numbers])
            names = batch.column(0).to_pylist()
            for block in words.blocks(batch.column(1), size=BLOCK_BYTES):
                ids, offsets = encoder.encode(block)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield rows(packer.add([Piece(names[block.first_row + i], 0, ids[a:b], int(b - a)) for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True))]))
        if schema:
            yield rows(packer.finish())

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        pack, f"id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    ).withColumnRenamed("id", id_col)
