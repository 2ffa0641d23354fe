"""Corpus pipeline: quality filtering, deduplication, decontamination, secret redaction and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns exactly, regardless of their names. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatecast.llm.decontamination import drop_contaminated
from gatecast.llm.jaccard import drop_near_duplicates
from gatecast.llm.piece_encoding import encode_texts
from gatecast.llm.piece_model import PieceModel
from gatecast.llm.queries import fit_quality_classifier
from gatecast.llm.secret_scan import ScanResultCache, redact_secrets
from gatecast.session import repartition_if_small
from gatecast.sources.staging import Staging
from gatecast.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicates get the same result."""
    return fit_quality_classifier(spark, sf_dir).keep_good(repartition_if_small(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one lowest-id row per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs, ScanResultCache.scratch(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``ids`` and ``n_tokens`` to every row. Null text is encoded as an empty string."""
    return encode_texts(repartition_if_small(docs), PieceModel.load())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared staging directory and read back. Intermediate
    outputs are deleted as soon as the next one is written; the final output is retained.
    """
    staging = Staging(spark)
    docs = source_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = staging.write(stage(spark, docs, sf_dir))
        if previous_docs is not source_docs:
            staging.discard(previous_docs)
    return docs
