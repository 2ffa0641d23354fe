from __future__ import annotations

import pytest

from gatecast.llm import queries
from gatecast.llm.decontamination import find_benchmark_passages
from gatecast.session import create_small_df
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import make_documents, random_words, join_passages, word_ngrams

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(words, items, min_words):
    matched_positions, matched_ids = set(), set()
    for item_id, item in items:
        length = min(len(item), min_words)
        item_ngrams = set(word_ngrams(item, length))
        for start, ngram in enumerate(word_ngrams(words, length)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("min_words", [4, 10])
def test_winnowing_finds_exactly_the_shared_ngrams(spark, min_words):
    # A two-word vocabulary produces frequent ties for the minimum hash and chance n-gram matches.
    items = [
        (i, random_words(i, length, 2))
        for i, length in enumerate([7, 8, 9, 10, 11, 30, 60])
    ]
    docs = [(i, random_words(100 + i, i * 3, 2)) for i in range(40)]
    benchmark_df = create_small_df(
        spark, [(i, join_passages(item)) for i, item in items], ITEMS_SCHEMA
    )
    docs_df = make_documents(spark, [(i, join_passages(words)) for i, words in docs])
    result_df = find_benchmark_passages(docs_df, benchmark_df, min_words).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert_rows_equal(
        result_df,
        [(i, *brute_force_contamination(words, items, min_words)) for i, words in docs],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark, as_on_a_cluster):
    passage = random_words(1, 12)
    items = [
        (1, join_passages(passage)),
        (1, join_passages(passage)),
        (2, "Éa, B2"),
        (None, "lone"),
        (3, None),
        (4, "?!"),
    ]
    docs = [
        (1, join_passages(random_words(2, 50_000), passage[1:11]).upper()),
        (2, "x Éa_b2"),
        (2, "x éa b2"),
        (None, "a LONE word"),
        (None, "a LONE word"),
        (3, join_passages(passage[:9])),
        (4, None),
        (5, ""),
    ]
    result_df = find_benchmark_passages(
        make_documents(spark, docs), create_small_df(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "contaminated", "hit_spans", "item_ids"),
        [
            (1, 50_010, True, [(50_000, 50_010)], [1]),
            (2, 3, True, [(1, 3)], [2]),
            (2, 3, False, [], []),
            *[(None, 3, True, [(1, 2)], [])] * 2,
            (3, 9, False, [], []),
            (4, 0, False, [], []),
            (5, 0, False, [], []),
        ],
    )


def test_detects_full_copy_of_long_benchmark_item(spark):
    long_text = join_passages(random_words(1, 60_000))
    benchmark_df = create_small_df(
        spark, [(1, long_text), (2, "short one")], ITEMS_SCHEMA
    )
    result_df = find_benchmark_passages(
        make_documents(spark, [(1, f"preface {long_text}")]), benchmark_df
    )
    assert_rows_equal(result_df.select("hit_spans"), [([(1, 60_001)],)])


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_benchmark_passages(
        make_documents(spark, [(1, "a b")]), create_small_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df.select("n_hit", "contaminated"), [(0, False)])


def test_benchmark_overlap_matches_reference_sql(spark, small_tables):
    assert_matches_sql(
        queries.benchmark_overlap(spark, small_tables),
        queries.BENCHMARK_OVERLAP_SQL,
        small_tables,
    )
