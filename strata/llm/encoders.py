"""Token ids of whole text columns, with a cache of what text parts encode to.

Tokenizers never merge across certain places, such as the start of a run of
white space. Texts are cut there, each distinct part is encoded once and its
ids are kept in tables of fixed size, so a task's memory doesn't grow with
the texts it has seen.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from strata.llm import words

#: Slots of the cache, and ids it may hold before it starts afresh.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 8 << 20
#: Bytes of text encoded at once; a longer text is encoded alone.
BLOCK_BYTES = 1 << 20
#: Parts given to the tokenizer at once; what it returns takes about a hundred bytes a token.
PARTS_AT_ONCE = 20_000
#: Words given to the tokenizer as one text.
WORDS_PER_TEXT = 500
SEPARATOR = b"\x01"

_LOWER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_LETTER = _LOWER | np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: First bytes of the characters among which Unicode has further white space.
_RARE_BLANKS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class CachedEncoder:
    """Token ids of blocks of texts; subclasses say where texts may be cut and how parts are encoded."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.clear()

    def parts(self, block: words.Block) -> words.Block:
        raise NotImplementedError

    def encode_parts(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all given parts one after another, and how many each has."""
        raise NotImplementedError

    def clear(self) -> None:
        self.keys = np.zeros(CACHE_SLOTS, np.uint64)
        self.begins = np.zeros(CACHE_SLOTS, np.int32)
        self.counts = np.zeros(CACHE_SLOTS, np.int32)
        self.pool = np.zeros(CACHE_IDS, np.uint32)
        self.used = 0

    def encode(self, block: words.Block) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a block's texts one after another, and the offsets of its rows in them."""
        if self.used > CACHE_IDS * 3 // 4:
            self.clear()
        block = self.parts(block)
        hashes = words.word_hashes(block)
        slots = (hashes % np.uint64(CACHE_SLOTS)).astype(np.int64)
        begins, counts = self.begins[slots].astype(np.int64), self.counts[slots].astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            done = [self.encode_parts([block.word(j) for j in first[i : i + PARTS_AT_ONCE]]) for i in range(0, len(first), PARTS_AT_ONCE)]
            ids, lengths = (np.concatenate(x) for x in zip(*done, strict=True))
            starts = self.used + np.cumsum(lengths) - lengths
            if self.used + len(ids) > len(self.pool):  # until the next clear()
                self.pool = np.concatenate([self.pool[: self.used], np.zeros(len(ids), np.uint32)])
            self.pool[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            begins[missing], counts[missing] = starts[which], lengths[which]
            slot = slots[first]
            self.keys[slot], self.begins[slot], self.counts[slot] = new, starts, lengths
            # Of two new parts for one slot the last one stays, in all three arrays alike.
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.repeat(begins - (ends - counts), counts) + np.arange(total)]
        return ids, np.concatenate(([0], ends))[block.row_words]


class WordEncoder(CachedEncoder):
    """For tokenizers that lower-case, drop white space and never merge across it, nor across the end of a run of letters."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.specials = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.separator,) = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids

    def encode_parts(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        plain = [w for w in found if SEPARATOR not in w]
        joined = [SEPARATOR.join(b" " + w + b" " for w in plain[i : i + WORDS_PER_TEXT]) + SEPARATOR for i in range(0, len(plain), WORDS_PER_TEXT)]
        texts = [x.decode("utf-8", "replace") for x in joined]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.concatenate([*ids, np.zeros(0, np.uint32)])
        ends = np.flatnonzero(flat == self.separator)
        counts = np.diff(ends, prepend=-1) - 1
        flat = np.delete(flat, ends)
        if len(plain) < len(found):
            cut = iter(np.split(flat, np.cumsum(counts)[:-1]) if len(plain) else [])
            each = [next(cut) if SEPARATOR not in w else np.array(self.tokenizer.encode(w.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32) for w in found]
            return np.concatenate(each), np.array([len(x) for x in each])
        return flat, counts

    def parts(self, block: words.Block) -> words.Block:
        """The block in lower case, its words also cut after each run of ASCII letters.

        A block that holds the string of a special token stays as it is.
        """
        data = words.ASCII_LOWER[block.data]
        text = data.tobytes()
        if any(s in text for s in self.specials):
            return block
        letter = _LOWER[data]
        cuts = np.flatnonzero(letter[:-1] & ~letter[1:] & (data[1:] < 128) & ~words.SPACE[data[1:]]) + 1
        # Rows may touch: there the end of one word is the start of the next already.
        cuts = np.setdiff1d(cuts, block.rows, assume_unique=False)
        starts, ends = np.sort(np.concatenate([block.starts, cuts])), np.sort(np.concatenate([block.ends, cuts]))
        return words.Block(block.first_row, data, block.rows, starts, ends, np.searchsorted(starts, block.rows))


class ByteEncoder(CachedEncoder):
    """For byte-level tokenizers that split texts into runs of letters, digits, other signs and white space, each with at most one space before it."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder()
        self.specials = [t.content.encode() for t in added.values()]
        self.separator, self.separator_id = next(((t.content, i) for i, t in added.items()), ("", -1))

    def encode_parts(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A special token between parts keeps them apart; parts that hold one, or all parts if there is none, are texts of their own."""
        texts = [w.decode("utf-8", "replace") for w in found]
        alone = not self.separator or any(self.separator in t for t in texts)
        joined = texts if alone else [self.separator.join([*texts[i : i + WORDS_PER_TEXT], ""]) for i in range(0, len(texts), WORDS_PER_TEXT)]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
        flat = np.concatenate([*ids, np.zeros(0, np.uint32)])
        if alone:
            return flat, np.array([len(x) for x in ids], np.int64)
        ends = np.flatnonzero(flat == self.separator_id)
        return np.delete(flat, ends), np.diff(ends, prepend=-1) - 1

    def parts(self, block: words.Block) -> words.Block:
        """The whole block, cut where a run of white space begins and where a run of ASCII letters ends.

        Letters keep what follows them if the block holds the string of a special token.
        """
        data, blank = block.data, words.SPACE[block.data]
        rare = np.zeros(len(data) + 3, bool)
        for size in (1, 2):  # the character before may be white space that takes two or three bytes
            rare[1 + size : 1 + size + len(data)] |= _RARE_BLANKS[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = blank[1:] & ~blank[:-1] & ~(rare[1 : len(data)] & (data[:-1] >= 128))
        text = data.tobytes()
        if not any(s in text for s in self.specials):
            letter = _LETTER[data]
            cut[1:] |= letter[:-1] & ~letter[1:] & (data[1:] < 128)
        cut[block.rows[:-1][block.rows[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        return words.Block(block.first_row, data, block.rows, starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, block.rows))


@lru_cache(1)
def encoder_for(kind: type[CachedEncoder], tokenizer_json: str) -> CachedEncoder:
    """One encoder for all tasks of a Python worker, so that its cache lasts."""
    return kind(tokenizer_json)
