"""Contract tests for all document operators: empty input and passthrough columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gatecast.llm.decontamination import find_benchmark_passages
from gatecast.llm.jaccard import near_duplicate_groups
from gatecast.llm.piece_encoding import encode_texts
from gatecast.llm.piece_model import PieceModel
from gatecast.llm.quality import QualityClassifier
from gatecast.llm.secret_scan import BASE_RULES, ScanResultCache
from gatecast.llm.substrings import remove_repeated_passages
from gatecast.llm.token_counts import WordPieceAutomaton, count_tokens
from tests.llm.corpus import make_documents

# Maps an output column to its operator and its expected value for the text "a b".
OPERATORS = {
    "n_hit": (
        lambda docs: find_benchmark_passages(
            docs, docs.selectExpr("doc_id AS item_id", "text")
        ),
        2,
    ),
    "n_words": (remove_repeated_passages, 2),
    "secrets": (
        lambda docs: ScanResultCache.scratch(docs.sparkSession).scan(docs, BASE_RULES),
        [],
    ),
    "score": (
        lambda docs: QualityClassifier.fit(
            docs, docs.withColumn("quality", F.lit(1))
        ).score(docs),
        1.0,
    ),
    "n_shingles": (near_duplicate_groups, 1),
    "n_unknown": (lambda docs: count_tokens(docs, WordPieceAutomaton(["a"], [])), 1),
    "n_tokens": (lambda docs: encode_texts(docs, PieceModel.load()), 4),
}
PASSTHROUGH_COLUMNS = [
    "_key",
    "_FOUND",
    "_salt",
    "_0",
    "row",
    "number",
    "digest",
    "blob",
    "a.b c",
]


@pytest.mark.parametrize("result", OPERATORS)
def test_output_overwrites_same_named_column_and_preserves_others(
    spark, as_on_a_cluster, result
):
    operator, expected = OPERATORS[result]
    extra_columns = {
        name: F.lit(name) for name in [*PASSTHROUGH_COLUMNS, result.upper()]
    }
    row = (
        operator(make_documents(spark, [(1, "a b")]).withColumns(extra_columns))
        .first()
        .asDict()
    )
    assert result.upper() not in row and row[result] == expected
    assert [row[name] for name in ["doc_id", "text", *PASSTHROUGH_COLUMNS]] == [
        1,
        "a b",
        *PASSTHROUGH_COLUMNS,
    ]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, result):
    assert (
        OPERATORS[result][0](make_documents(spark, [])).select(result).collect() == []
    )
