"""From raw documents to packed training windows, stage by stage.

Each stage reads what its predecessor kept and wrote as Parquet. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jobs
from strata.llm.contamination import find_benchmark_passages
from strata.llm.near_duplicates import near_duplicate_classes
from strata.llm.packing import pack_documents
from strata.llm.quality_classifier import score_quality
from strata.llm.repeated_lines import drop_repeated_lines
from strata.llm.store import saved

#: Documents with a lower quality score go.
MIN_QUALITY = 0.5


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; rows without an id stay."""
    scores = score_quality(docs, jobs.training_labels(spark, sf_dir))
    rejected = saved(scores.where(F.col("score") < MIN_QUALITY).select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_later_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete repeated line runs; a document of which no word is left goes."""
    cleaned = drop_repeated_lines(docs)
    left = (F.size("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    later = saved(near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id"), "later_copies")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = saved(find_benchmark_passages(docs, jobs.table(spark, sf_dir, "benchmark")).select("doc_id"), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left into training windows."""
    return pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_later_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
