"""Score documents with a gated recurrent language model over corpus-wide word counts.

Words of all training documents are counted. The most frequent ones are
symbols of their own for the recurrent model, grouped into classes of similar
frequency. The other words of the vocabulary form bands by frequency: the model
predicts the band from the text so far, and the counts give the word within it.
So every word of the corpus has a probability of its own, and one slot is left
for all that never occurred.

The recurrent weights learn from every training text. Texts are joined and cut
into pieces of equal length, so a long one is only more pieces. In each of a few
rounds, tasks go on from the same weights with their own pieces, and the mean of
what they learnt, weighted by tokens, begins the next round.

Frequent words' counts go to every task; the size of that table is bounded. The
rest, and unknown words, are looked up by a join.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.recurrent import GatedModel
from strata.llm.store import saved

#: Words whose counts are sent to every task at most (16 bytes each).
SENT_WORDS = 1_000_000
#: Frequent words that are symbols of their own, and how many share a class.
OWN_SYMBOLS, CLASS_WORDS = 992, 32
#: Bands of the other words sent; one more holds all words that are not.
BANDS = 8
#: Tokens of a training piece, pieces that a task reads side by side, and rounds of training.
PIECE_TOKENS, SIDE_BY_SIDE, ROUNDS = 1024, 256, 4
#: How often every training piece is read, at every size of the corpus.
EPOCHS = 1
#: Parts in which trained weights are averaged.
SLICES = 8
SMOOTHING = 0.1
#: Text that a task scores at once.
PART_BYTES = 12 << 20

#: The end of a text, counted as a word.
END = np.uint64(0)


def _count_words(docs: DataFrame) -> DataFrame:
    """``word`` (64-bit hash of the lower-cased word, 0 for the end of a text) and ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [words.word_hashes(b) for b in words.blocks(batch.column(0), words.ASCII_LOWER)]
            found, counts = np.unique(np.concatenate([*hashes, np.full(batch.num_rows, END)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "count"])

    return docs.select("text").mapInArrow(run, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """Words sent to the tasks, sorted by hash: their counts and the model's symbols.

    ``in_symbol`` is the log10 probability of a word given its symbol: 0 for a
    word that is a symbol of its own. The last symbol stands for all other words.
    """

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    in_symbol: np.ndarray
    class_of: np.ndarray
    member_of: np.ndarray
    symbol_counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, rest_count: int) -> Vocabulary:
        # The end of a text comes first, so that it is always symbol 0.
        order = np.lexsort((keys, -counts, keys != END))
        keys, counts = keys[order], counts[order]
        own = min(OWN_SYMBOLS, len(keys))
        bands = np.minimum(np.arange(len(keys) - own) * BANDS // max(len(keys) - own, 1), BANDS - 1)
        symbols = np.concatenate([np.arange(own), own + bands]).astype(np.int64)
        rest = own + BANDS
        totals = np.bincount(symbols, counts + SMOOTHING, rest + 1)
        in_symbol = np.where(np.arange(len(keys)) < own, 0, np.log10((counts + SMOOTHING) / totals[symbols]))
        classes = -(-own // CLASS_WORDS)
        class_of = np.concatenate([np.arange(own) // CLASS_WORDS, classes + np.arange(BANDS + 1)])
        member_of = np.concatenate([np.arange(own) % CLASS_WORDS, np.zeros(BANDS + 1, np.int64)])
        symbol_counts = np.bincount(symbols, counts, rest + 1)
        symbol_counts[rest] = rest_count
        by_key = np.argsort(keys)
        return cls(keys[by_key], counts[by_key], symbols[by_key], in_symbol[by_key], class_of, member_of, symbol_counts)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of words in the table, and whether they are there."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts, each text closed by its end, and the texts' offsets."""
        hashes, offsets = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        before = 0
        for block in words.blocks(column, words.ASCII_LOWER):
            own = np.insert(words.word_hashes(block), block.row_words[1:], END)
            hashes.append(own)
            offsets.append(before + block.row_words[1:] + np.arange(1, len(block) + 1))
            before += len(own)
        return np.concatenate(hashes), np.concatenate(offsets)

    def symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        at, there = self.find(hashes)
        return np.where(there, self.symbols[at], len(self.symbol_counts) - 1)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[offsets])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about PART_BYTES together: enough to run many texts side by side, and little memory."""
    rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, 1))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _training_pieces(texts: DataFrame, sent: Broadcast) -> DataFrame:
    """All texts as ``symbols``, in numbered pieces; each begins with the symbol before it, which is not counted in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, number = sent.value, TaskContext.get().partitionId()
        left = np.zeros(1, np.uint16)
        for batch in (part for whole in batches for part in _parts(whole)):
            left = np.concatenate([left, vocabulary.symbols_of(vocabulary.read(batch.column(0))[0]).astype(np.uint16)])
            whole = (len(left) - 1) // PIECE_TOKENS
            pieces = [left[k * PIECE_TOKENS : (k + 1) * PIECE_TOKENS + 1].tobytes() for k in range(whole)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + whole)), pa.array(pieces, pa.binary())], names=["number", "symbols"])
            left, number = left[whole * PIECE_TOKENS :], number + whole
        if len(left) > 1:
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([left.tobytes()])], names=["number", "symbols"])

    return texts.select("text").mapInArrow(run, "number bigint, symbols binary")


def _train(model: GatedModel, pieces: DataFrame, epochs: int) -> None:
    """Train ``model`` on all pieces, in tasks; each is read ``epochs`` times, in one round or several."""
    repeats = max(1, epochs // ROUNDS)

    def mean(parts: pa.Table) -> pa.Table:
        learnt = parts["learnt"].to_numpy()
        total = sum(np.frombuffer(x.as_py(), np.float32) * float(n) for x, n in zip(parts["weights"], learnt))
        return pa.table({"slice": parts["slice"][:1], "weights": [(total / learnt.sum()).astype(np.float32).tobytes()]})

    for turn in range(ROUNDS):
        rate = 0.01 * (1 - turn / ROUNDS)
        sent = pieces.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent, rate: float = rate) -> Iterator[pa.RecordBatch]:
            def groups() -> Iterator[list[np.ndarray]]:
                for batch in batches:
                    for at in range(0, batch.num_rows, SIDE_BY_SIDE):
                        group = [np.frombuffer(x.as_py(), np.uint16) for x in batch.column(0)[at : at + SIDE_BY_SIDE]]
                        for _ in range(repeats):
                            yield group

            own = copy.deepcopy(sent.value)
            if learnt := own.train(groups(), 0, rate):
                weights = [x.tobytes() for x in np.array_split(own.vector(), SLICES)]
                yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array([learnt] * SLICES), pa.array(weights)], names=["slice", "learnt", "weights"])

        due = pieces.where((F.col("number") + turn) % ROUNDS < epochs).select("symbols")
        trained = due.mapInArrow(run, "slice bigint, learnt bigint, weights binary")
        means = trained.groupBy("slice").applyInArrow(mean, "slice bigint, weights binary").collect()
        if means:
            model.take(np.concatenate([np.frombuffer(x["weights"], np.float32) for x in sorted(means)]))


def _read_texts(docs: DataFrame, sent: Broadcast, model: GatedModel) -> DataFrame:
    """Per row what the tasks know: sums over the words in the table, the model's score, and the other words."""
    trained = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = sent.value, trained.value
        for batch in (part for whole in batches for part in _parts(whole)):
            hashes, offsets = vocabulary.read(batch.column(1))
            at, there = vocabulary.find(hashes)
            symbols = np.where(there, vocabulary.symbols[at], len(vocabulary.symbol_counts) - 1)
            context = model.score(symbols, offsets, 0) / np.log(10)
            inner = np.where(there, vocabulary.in_symbol[at], 0)
            logs = np.where(there, np.log10(vocabulary.counts[at] + SMOOTHING), 0)
            other = np.concatenate(([0], np.cumsum(~there)))[offsets].astype(np.int32)
            columns = [np.diff(offsets), _sums(there, offsets).astype(np.int64), _sums(logs, offsets), context + _sums(inner, offsets)]
            others = pa.ListArray.from_arrays(pa.array(other), pa.array(hashes[~there].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), others], names=["id", "tokens", "known", "logs", "context", "others"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, tokens bigint, known bigint, logs double, context double, others array<bigint>")


def score_texts(docs: DataFrame, training: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", epochs: int = EPOCHS) -> DataFrame:
    """Log10 probabilities of every whole text, by the words' frequencies alone and by the recurrent model.

    Counts are taken from all of ``training``, and the recurrent weights are
    trained on all of its texts, each read ``epochs`` times (up to 4, or a multiple of 4). Returns per input row: the id, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed frequencies, one slot
    for all unseen words) and ``score``.

    A NULL or empty text is its end alone. Repeated rows are scored and counted
    each, a NULL id stays NULL, other columns are not read, and an empty table
    gives no rows. Without training texts all tokens are unknown.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    learnt = training.select(training[text_col].alias("text"))
    counts = saved(_count_words(learnt), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    # The lowest count with at most SENT_WORDS words from there on.
    least, room = 1 << 62, SENT_WORDS
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count"))
    for row in sizes.toLocalIterator():
        room -= row["words"]
        if room < 0:
            break
        least = row["count"]
    frequent = (F.col("count") >= least) | (F.col("word") == int(END))
    table = counts.where(frequent).toArrow()
    rest = saved(counts.where(~frequent), "rare_words")
    rest_count, rest_words = rest.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    keys = table["word"].to_numpy().astype(np.int64).view(np.uint64)
    vocabulary = Vocabulary.build(*((keys, table["count"].to_numpy()) if len(keys) else (np.array([END]), np.array([0]))), rest_count)

    model = GatedModel(vocabulary.class_of, vocabulary.member_of)
    model.start(vocabulary.symbol_counts)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    _train(model, saved(_training_pieces(learnt, sent), "pieces"), epochs)

    read = saved(_read_texts(texts, sent, model).withColumn("row", F.monotonically_increasing_id()), "texts")
    others = read.select("row", F.explode("others").alias("word")).join(rest, "word", "left")
    seen = others.groupBy("row").agg(F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("more_logs"))
    everything = float(np.log10(total + SMOOTHING * (distinct + 1)))
    rare = float(np.log10(rest_count + SMOOTHING * (rest_words + 1)))
    more = lambda name: F.coalesce(name, F.lit(0))
    return read.join(seen, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + more("more_known")).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more("more_logs") - F.col("tokens") * everything).alias("base_score"),
        (F.col("context") + more("more_logs") - F.size("others") * rare).alias("score"),
    )
