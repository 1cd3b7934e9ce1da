"""Pack whole documents into training windows by best-fit decreasing.

The longest documents come first, and each goes into the open sequence with
the least room that still holds it. A segment tree over the possible rooms
finds that sequence in a logarithmic number of steps. Only documents longer
than a window are cut.

Each task packs its own partition, block by block, so nothing is shuffled.
Sequences that a block leaves with room to spare are opened again and packed
with the next block; their tokens are bounded, so memory is too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm import words
from strata.llm.encoders import BLOCK_BYTES, ByteEncoder, encoder_for

WINDOW = 2048
#: Tokens packed at once, and tokens of ill-filled sequences that wait for the next block at most.
BLOCK_TOKENS = 4 << 20
WAITING_TOKENS = 1 << 20
#: A sequence with no more room than this share of a window is done.
SPARE_SHARE = 1 / 256

_PARTITION_SHIFT = 32


@dataclass(frozen=True)
class Piece:
    """A document's tokens, or a window's length of them."""

    doc: object
    number: int
    start: int
    ids: np.ndarray


def cut_document(doc: object, ids: np.ndarray, window: int) -> list[Piece]:
    """The document in one piece if it fits; else pieces of a window's length behind a first one that may be shorter."""
    first = len(ids) % window or min(len(ids), window)
    starts = [0, *range(first, len(ids), window)]
    return [Piece(doc, i, a, ids[a:b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]


class RoomTree:
    """How many open sequences have each amount of room, as a segment tree of counts."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, n: int = 1) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += n
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that is ``length`` or more."""
        counts, node = self.counts, length + self.leaves
        while not counts[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1  # the sibling to the right
        while node < self.leaves:
            node *= 2
            if not counts[node]:
                node += 1
        return node - self.leaves


def best_fit_decreasing(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Sequences of at most ``window`` tokens that hold all pieces whole."""
    tree, by_room, out = RoomTree(window), defaultdict(list), []
    for p in sorted(pieces, key=lambda p: -len(p.ids)):
        room = tree.tightest(len(p.ids))
        if room is None:
            room, sequence = window, []
            out.append(sequence)
        else:
            sequence = by_room[room].pop()
            tree.add(room, -1)
        sequence.append(p)
        by_room[room - len(p.ids)].append(sequence)
        tree.add(room - len(p.ids))
    return out


class BestFitPacker:
    """Packs pieces as they come; :meth:`add` returns the sequences that are done."""

    def __init__(self, window: int):
        self.window, self.waiting, self.tokens = window, [], 0

    def add(self, pieces: list[Piece]) -> list[list[Piece]]:
        self.waiting += pieces
        self.tokens += sum(len(p.ids) for p in pieces)
        return self.pack(WAITING_TOKENS) if self.tokens >= BLOCK_TOKENS + WAITING_TOKENS else []

    def pack(self, keep: int = 0) -> list[list[Piece]]:
        """Pack all that waits; the emptiest sequences, ``keep`` tokens at most, wait again."""
        used = lambda sequence: sum(len(p.ids) for p in sequence)
        sequences = sorted(best_fit_decreasing(self.waiting, self.window), key=used)
        self.waiting, self.tokens, n = [], 0, 0
        for sequence in sequences:
            size = used(sequence)
            if self.tokens + size > keep or size >= self.window * (1 - SPARE_SHARE):
                break
            self.waiting += [replace(p, ids=p.ids.copy()) for p in sequence]  # what it was cut from can go
            self.tokens += size
            n += 1
        return sequences[n:]


def pack_whole_documents(
    docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = 0
) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and pack all of them into few sequences of at most ``window`` tokens.

    Returns one row per piece: the document's id, the ``piece`` number (from 0)
    and its ``start`` in the document's tokens, ``ids`` (little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset`` in the sequence. A document
    of up to ``window`` tokens is one piece. A longer one is cut into pieces of
    ``window`` tokens, except for the first, which has what is left over.

    A NULL or empty text is its end token alone. Repeated rows are packed each,
    equal lengths in any order, a NULL id stays NULL, other columns are not
    read, and an empty table gives no rows. A very long text is held whole by
    its task. The tokenizer must be a byte-level one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(ByteEncoder, tokenizer_json), BestFitPacker(window)
        sequence, schema = TaskContext.get().partitionId() << _PARTITION_SHIFT, None

        def rows(done: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for some in (done[i : i + 500] for i in range(0, len(done), 500)):
                out = []
                for pieces in some:
                    offset = 0
                    for p in pieces:
                        out.append((p.doc, p.number, p.start, p.ids.tobytes(), sequence, offset))
                        offset += len(p.ids)
                    sequence += 1
                yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*out), schema, strict=True)], schema=schema)

        for batch in batches:
            columns = [("id", batch.column(0).type), ("piece", pa.int32()), ("start", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
            schema, names = pa.schema(columns), batch.column(0).to_pylist()
            for block in words.blocks(batch.column(1), size=BLOCK_BYTES):
                ids, offsets = encoder.encode(block)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                found = [p for i in range(len(block)) for p in cut_document(names[block.first_row + i], ids[offsets[i] : offsets[i + 1]], window)]
                yield from rows(packer.add(found))
        yield from rows(packer.pack())

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        pack, f"id {id_type}, piece int, start bigint, ids binary, sequence_id bigint, offset bigint"
    ).withColumnRenamed("id", id_col)
