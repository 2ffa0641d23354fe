from __future__ import annotations

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from gatecast.llm import fingerprints
from gatecast.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from gatecast.session import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_documents, random_words, join_passages


def generalised_jaccard(left, right):
    return (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    def make_pairs(seed):
        a, b, *rest = random_words(seed, 200, 10**9)
        return {
            "overlapping sets": (rest[:150], rest[50:]),
            "same set, other weights": ([a] * 90 + [b] * 10, [a] * 10 + [b] * 90),
            "one term": ([a] * 3, [a] * 4),
            "repeated whole": (rest, rest * 3),
            "one heavy term": ([a] * 500 + rest[:99], [a] * 400 + rest[99:]),
            "nothing shared": (rest[:99], rest[99:]),
        }

    rows = [
        (case, seed, join_passages(words))
        for seed in range(100)
        for case, pair in make_pairs(seed).items()
        for words in pair
    ]
    fingerprints_df = fingerprint_texts(
        create_small_df(spark, rows, "kind string, seed int, text string"),
        ["kind", "seed"],
    )
    pairs_df = fingerprints_df.groupBy("kind", "seed").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    collision_rates = dict(
        pairs_df.groupBy("kind")
        .agg(F.avg(fingerprint_similarity(F.col("a"), F.col("b"))))
        .collect()
    )
    # 6,400 samples per case give a standard error of at most 0.00625.
    for case, rate in collision_rates.items():
        assert rate == pytest.approx(
            mean(generalised_jaccard(*make_pairs(seed)[case]) for seed in range(3)),
            abs=0.02,
        )


def test_pruning_high_hash_values_does_not_change_samples(spark, monkeypatch):
    # Two million samples are enough to include some with an unusually high minimum hash value.
    text_expr = "concat(repeat(concat('a', id, ' '), int(id % 3)), 'b', id, ' c', id % 100) AS text"
    docs_df = spark.range(250_000).selectExpr("id AS doc_id", text_expr)
    pruned_df = fingerprint_texts(docs_df, samples=8)
    monkeypatch.setattr(
        fingerprints._WeightedMinHashSql,
        "up_to",
        lambda hash_sql, upper_bound: hash_sql.exact(),
    )
    assert pruned_df.exceptAll(fingerprint_texts(docs_df, samples=8)).isEmpty()


def test_handles_edge_cases_and_multiword_terms(spark):
    long_text = join_passages(random_words(1, 100_000))
    docs = [
        (1, "A b c"),
        (1, "A b c"),
        (None, "a\tB  c\n"),
        (2, "c b a"),
        (2, "a"),
        (3, None),
        (4, " "),
        (5, long_text),
    ]
    name_collision_df = make_documents(spark, docs).withColumns(
        {"fingerprint": F.lit(0), "term": F.lit(0), "key_0": F.lit(0)}
    )
    by_fingerprint = fingerprint_texts(
        name_collision_df, samples=8, term_words=2
    ).groupBy("fingerprint")
    groups = by_fingerprint.agg(
        F.sort_array(F.collect_list(F.zeroifnull("doc_id")))
    ).collect()
    assert sorted(ids for _, ids in groups) == [[0, 1], [2], [2], [3, 4], [5]]
    assert {len(fingerprint) for fingerprint, _ in groups} == {32}
    assert fingerprint_texts(make_documents(spark, []), samples=8).collect() == []


def test_similarity_compares_whole_samples(spark):
    df = create_small_df(
        spark,
        [("aaaabbbb", "aaaabbbc"), ("aaaa", None), (None, "aaaa")],
        "a string, b string",
    )
    assert_rows_equal(
        df.select(fingerprint_similarity(F.col("a"), F.col("b"))),
        [(0.5,), (None,), (None,)],
    )
