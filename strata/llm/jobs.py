"""Runnable text jobs: each takes the session and the folder of the raw tables.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality, toxic), ``pages.parquet`` (page_id, url)
and ``benchmark.parquet`` (item_id, text). Jobs that learn from documents leave
a fixed part of the ids out of training, so that they can be measured on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.best_fit import pack_whole_documents
from strata.llm.contamination import find_benchmark_passages
from strata.llm.language_model import score_texts
from strata.llm.near_duplicates import near_duplicate_classes
from strata.llm.packing import pack_documents
from strata.llm.quality_classifier import score_quality
from strata.llm.quality_rules import apply_quality_rules
from strata.llm.repeated_lines import drop_repeated_lines
from strata.llm.secret_scan import find_secrets, listed
from strata.llm.subwords import held_out
from strata.llm.toxicity import score_toxicity
from strata.llm.url_templates import judge_urls

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Scores from which on a document counts as good, and as toxic.
GOOD_SCORE, TOXIC_SCORE = 0.7, 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labels that classifiers learn from; a quarter of the ids is held out."""
    labels = table(spark, source_dir, "labels")
    return labels.where(~held_out(labels["doc_id"], 4, 2))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every document by fixed rules and by cutoffs with a bounded share of false rejections."""
    judged = apply_quality_rules(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "stratum", "failed_rules")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return near_duplicate_classes(table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one, or its own text, already had."""
    return drop_repeated_lines(table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(table(spark, source_dir, "pages"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered pieces."""
    return find_benchmark_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on the labels."""
    return _predicted(score_quality(table(spark, source_dir, "documents"), training_labels(spark, source_dir)), GOOD_SCORE)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's toxicity with a classifier trained on the labels."""
    return _predicted(score_toxicity(table(spark, source_dir, "documents"), training_labels(spark, source_dir)), TOXIC_SCORE)


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and place the credentials in every document; ``live_spans`` are those that do not look like copied examples."""
    found = find_secrets(table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.sha2(listed(F.filter("found", lambda x: x["base"])), 256)
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), base.alias("base_sha256"), listed(F.col("found")).alias("spans"), listed(F.filter("found", lambda x: x["live"])).alias("live_spans"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenise all documents and pack them into training windows; one row per piece, with its ids' checksum."""
    pieces = pack_documents(table(spark, source_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_documents_packed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenise all documents and pack them whole into few training windows; one row per piece, with its ids' checksum."""
    pieces = pack_whole_documents(table(spark, source_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))
    length = (F.octet_length("ids") / 4).cast("bigint")
    return pieces.select("doc_id", "piece", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under word counts and under a recurrent language model."""
    docs = table(spark, source_dir, "documents")
    out = held_out(F.col("doc_id"), 10, 0)
    scores = score_texts(docs, docs.where(~out))
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
