from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gatecast.llm import queries, sharing
from gatecast.llm.substrings import remove_repeated_passages, normalize_whitespace
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    sha256,
    read_table_rows,
    join_passages,
    word_ngrams,
    split_words,
)


def find_duplicate_ngram_starts(docs, length):
    """Map each document ID to the start positions of n-grams that also occur in a document with a lower ID."""
    seen, starts = set(), {}
    for doc_id, text in sorted(docs):
        doc_ngrams = word_ngrams(split_words(text), length)
        starts[doc_id] = [i for i, ngram in enumerate(doc_ngrams) if ngram in seen]
        seen.update(doc_ngrams)
    return starts


def brute_force_deduplicate(docs, length):
    starts = find_duplicate_ngram_starts(docs, length)
    for doc_id, text in docs:
        removed_positions = {
            start + offset for start in starts[doc_id] for offset in range(length)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def test_prefix_doubling_matches_brute_force_at_every_level(spark, monkeypatch):
    monkeypatch.setattr(sharing, "BUCKET_OCCURRENCES", 300)
    shared_words = random_words(1, 110)
    texts = [join_passages(random_words(seed, 150, 2)) for seed in range(12)]
    texts += [
        join_passages(
            random_words(length, 9), shared_words[:length], random_words(-7 * length, 9)
        )
        for length in (110, 12, 13, 26, 105)
    ]
    texts += [join_passages(["again"] * length) for length in (40, 14, 60)] + [
        texts[12],
        *EDGE_CASE_TEXTS,
        "one",
    ]
    docs = [(-7 + 3 * i, text) for i, text in enumerate(texts)]

    rows = remove_repeated_passages(make_documents(spark, docs[::-1])).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in rows
    ]
    assert sorted(actual) == list(brute_force_deduplicate(docs, 13))
    starts_by_length = {
        length: find_duplicate_ngram_starts(docs, length)
        for length in (13, 26, 52, 104, 208)
    }
    for row in rows:
        assert row.longest_repeat == max(
            [
                0,
                *(
                    length
                    for length in starts_by_length
                    if starts_by_length[length][row.doc_id]
                ),
            ]
        )


def test_handles_null_ids_duplicate_ids_and_long_text(spark, as_on_a_cluster):
    long_passage = random_words(1, 100_000, 10**9)
    docs = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ty  a b c\nz\n"),
        (2, "p q r p q r"),
        (None, "a b c"),
        (None, "o p q r"),
        (3, join_passages(long_passage, ["a", "b", "c"])),
        (4, None),
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents(spark, docs), min_words=3, max_words=3
    )
    expected_texts = [
        "a b c",
        "a b c",
        "x\ty  z\n",
        "p q r p q r",
        "",
        "o ",
        join_passages(long_passage) + " ",
        None,
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept_text"),
        [(doc[0], text) for doc, text in zip(docs, expected_texts)],
    )


def test_hot_ngram_is_distributed_across_all_buckets():
    doc_indices = np.arange(8000)
    hot_occurrences = sharing.Occurrences.of(
        np.full(len(doc_indices), 5, np.uint64), doc_indices, np.zeros_like(doc_indices)
    )
    blocks = sharing.WindowComparison(
        buckets=8, key_bytes=8, text_bytes=2, place_bytes=1
    ).blocks(hot_occurrences)
    assert sum(blocks["n"].to_pylist()) == 8000 and max(blocks["n"].to_pylist()) <= 1001


def test_normalize_whitespace_matches_split_and_join(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        " a",
        "a ",
        "a \nb\n c\td  e\x0bf\r\n",
        "\x1fa\x85b\x00",
    ]
    normalized_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", normalize_whitespace(F.col("text"))
    )
    assert_rows_equal(
        normalized_df,
        [(i, " ".join(split_words(text))) for i, text in enumerate(texts)],
    )


def test_repeated_passages_query_matches_brute_force(spark, small_tables):
    docs = read_table_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (*counts, sha256(" ".join(remaining_words)))
        for *counts, remaining_words in brute_force_deduplicate(docs, 13)
    ]
    assert_rows_equal(
        queries.repeated_passages(spark, small_tables).drop("longest_repeat"), expected
    )
