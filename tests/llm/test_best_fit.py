"""Packing of whole documents. All texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import best_fit, encoders, words
from strata.llm.best_fit import BestFitPacker, Piece, RoomTree, best_fit_decreasing, cut_document, pack_whole_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def piece(i, n):
    return Piece(i, 0, 0, np.zeros(n, np.uint32))


def plain_best_fit(lengths, window):
    """Best-fit decreasing by looking at all open sequences."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(window - n)
    return sorted(rooms)


def test_tree_finds_the_tightest_room():
    tree, rooms = RoomTree(64), []
    random.seed(1)
    for _ in range(2000):
        if rooms and random.random() < 0.4:
            tree.add(rooms.pop(random.randrange(len(rooms))), -1)
        else:
            rooms.append(random.randint(0, 64))
            tree.add(rooms[-1])
        n = random.randint(0, 64)
        assert tree.tightest(n) == min((r for r in rooms if r >= n), default=None)


@pytest.mark.parametrize("window", [1, 10, 100, 2048])
def test_packing_equals_plain_best_fit(window):
    lengths = np.random.default_rng(window).integers(1, window + 1, 600).tolist()
    packed = best_fit_decreasing([piece(i, n) for i, n in enumerate(lengths)], window)
    assert sorted(window - sum(len(p.ids) for p in s) for s in packed) == plain_best_fit(lengths, window)


def test_blocks_lose_almost_nothing(monkeypatch):
    monkeypatch.setattr(best_fit, "BLOCK_TOKENS", 20_000)
    monkeypatch.setattr(best_fit, "WAITING_TOKENS", 5_000)
    lengths = np.random.default_rng(8).integers(1, 700, 3000).tolist()
    packer, done = BestFitPacker(1000), []
    for i, n in enumerate(lengths):
        done += packer.add([piece(i, n)])
    done += packer.pack()
    assert sorted(p.doc for s in done for p in s) == list(range(3000))
    assert len(done) <= 1.01 * sum(lengths) / 1000 + 1


def test_long_documents_are_cut_with_the_rest_first():
    for n, want in ((1, [1]), (10, [10]), (11, [1, 10]), (25, [5, 10, 10]), (30, [10, 10, 10])):
        pieces = cut_document("d", np.arange(n), 10)
        assert [len(p.ids) for p in pieces] == want and [p.number for p in pieces] == list(range(len(want)))
        assert np.concatenate([p.ids for p in pieces]).tolist() == list(range(n))
        assert [p.start for p in pieces] == np.cumsum([0, *want[:-1]]).tolist()


def test_encoder_equals_the_tokenizer(tokenizer):
    random.seed(2)
    signs = ["a", "B", "é", "’", "'s", "'", "t", " ", "  ", "\n", "\t", " ", "　", " ", "漢", "1", ".", "!", "\u0085", "\x1c", "́", "🙂", "\r\n", "re", "'ll"]
    encoder = encoders.ByteEncoder(open(TOKENIZER, encoding="utf-8").read())
    for own in (signs, [*signs, "<|endoftext|>"]):
        texts = ["".join(random.choice(own) for _ in range(random.randint(0, 25))) for _ in range(3000)]
        for block in words.blocks(pa.array(texts), size=5000):
            ids, offsets = encoder.encode(block)
            for i in range(len(block)):
                assert ids[offsets[i] : offsets[i + 1]].tolist() == tokenizer.encode(texts[block.first_row + i], add_special_tokens=False).ids


def test_every_document_comes_back(spark, tokenizer):
    texts = [None, "", " ", "one two", "one two", "Ärger, 漢字!\n\n  next", "long text here. " * 3000] + [f"number {i} of many" * (i % 9) for i in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in [*enumerate(texts), (None, "no id"), (3, "again")]], "doc_id bigint, text string, id string, piece int").repartition(3)
    rows = pack_whole_documents(docs, TOKENIZER, window=512).collect()
    of, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        of[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for i, t in enumerate(texts):
        want = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        own = [r for r in of[i] if i != 3]
        ids = [x for r in sorted(own, key=lambda r: r.piece) for x in np.frombuffer(r.ids, np.uint32)]
        assert i == 3 or ids == want
        assert all(len(r.ids) == 4 * 512 for r in own if r.piece > 0)
    assert len(of[None]) == 1 and len(of[3]) == 2
    for own in sequences.values():
        place = 0
        for offset, length in sorted(own):
            assert offset == place
            place += length
        assert place <= 512
    assert pack_whole_documents(docs.limit(0), TOKENIZER).count() == 0
