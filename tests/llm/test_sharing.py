from __future__ import annotations

import numpy as np
import pytest

from gatecast.llm import sharing
from gatecast.llm.jaccard import near_duplicate_groups
from gatecast.llm.substrings import remove_repeated_passages
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents, random_words, join_passages


@pytest.fixture
def few_routes(monkeypatch):
    monkeypatch.setattr(sharing, "BUCKET_OCCURRENCES", 100)
    monkeypatch.setattr(sharing, "MOST_ROUTES", 3)


@pytest.fixture
def twins(spark):
    """Create ten near-duplicate document pairs that share their first 100 words and differ in the last."""
    return make_documents(
        spark,
        [(i, join_passages(random_words(i // 2, 100), [f"end{i}"])) for i in range(20)],
    )


def test_block_count_is_bounded_when_buckets_outnumber_ngrams():
    keys = np.random.default_rng(1).integers(0, 2**63, 300_000).astype(np.uint64)
    occurrences = sharing.Occurrences.of(keys, *np.divmod(np.arange(len(keys)), 500))
    comparison = sharing.WindowComparison(
        1000 * sharing.MOST_ROUTES, 8, 5, 3, route_buckets=1000
    )
    blocks = comparison.blocks(occurrences)
    assert len(blocks) <= sharing.MOST_ROUTES and sum(blocks["n"].to_pylist()) == len(
        keys
    )


def test_multi_stage_shuffle_finds_repeated_passages(twins, few_routes):
    deduplicated_df = remove_repeated_passages(twins, max_words=13)
    assert_rows_equal(
        deduplicated_df.select("doc_id", "n_removed"),
        [(i, i % 2 * 100) for i in range(20)],
    )


def test_multi_stage_shuffle_finds_near_duplicates(twins, few_routes):
    groups_df = near_duplicate_groups(twins).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    assert_rows_equal(groups_df, [(i, 97, i - i % 2, 1) for i in range(20)])
