"""Per-document reports that run the corpus operators on a directory of Parquet tables.

Long outputs are reported as SHA-256 digests, so two runs are cheap to compare. The DuckDB queries are
brute-force reference implementations that the tests compare the reports against.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.llm.decontamination import find_benchmark_passages
from gatecast.llm.jaccard import near_duplicate_groups
from gatecast.llm.piece_encoding import encode_texts
from gatecast.llm.piece_model import PieceModel
from gatecast.llm.quality import QualityClassifier
from gatecast.llm.rows import text_or_empty
from gatecast.llm.secret_scan import BASE_RULES, FORMAT_RULES, ScanResultCache
from gatecast.llm.substrings import remove_repeated_passages, normalize_whitespace
from gatecast.llm.token_counts import WordPieceAutomaton, count_tokens
from gatecast.session import repartition_if_small
from gatecast.sources.tables import read_table

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
lengths AS (SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts, lengths WHERE NOT is_item OR n = least(len(words), 10)),
hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS place
    FROM windows d JOIN windows b USING (passage) WHERE b.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS one FROM texts UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n AS n_shingles, min(one) AS component_id,
    (SELECT count(*) FROM links WHERE links.one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def held_out() -> Column:
    """Return true for the third of the documents that are held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return QualityClassifier.fit(_read_documents(spark, data_dir), labels)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are in ten-word benchmark passages, and which items match."""
    annotated = find_benchmark_passages(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing 13-word passages found in an earlier one."""
    normalized_text = normalize_whitespace(text_or_empty("kept_text"))
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the base rules' whole-match spans."""
    rules = [*[replace(rule, whole_match=True) for rule in BASE_RULES], *FORMAT_RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return (
        ScanResultCache.scratch(spark)
        .scan(_read_documents(spark, data_dir), rules)
        .select(
            "doc_id",
            *[
                F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ],
            F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
            format_spans(F.col("secrets")).alias("spans"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbour classifier."""
    scored = fit_quality_classifier(spark, data_dir).score(
        repartition_if_small(_read_documents(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    grouped = near_duplicate_groups(_read_documents(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens, using the default vocabulary."""
    automaton = WordPieceAutomaton.from_piece_model(PieceModel.load())
    return count_tokens(
        repartition_if_small(_read_documents(spark, data_dir)), automaton
    ).drop("text")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's SentencePiece ids and of the decoded text."""
    docs = repartition_if_small(_read_documents(spark, data_dir))
    return encode_texts(docs, PieceModel.load(), packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
