from __future__ import annotations

import numpy as np
import pyarrow as pa

from gatecast.llm import queries
from gatecast.llm.quality import QualityClassifier
from gatecast.session import create_small_df
from gatecast.sources.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    random_words,
    read_table_rows,
    join_passages,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_per_class_recall_on_held_out_documents(spark, medium_tables):
    scores_df = queries.quality_scores(spark, medium_tables)
    held_out_rows = (
        scores_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
        .where("held_out")
        .collect()
    )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            >= min_recall
        )


def test_batched_knn_scores_match_per_document_scores(spark, medium_tables):
    docs_df, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    model = QualityClassifier.fit(docs_df, labels_df, max_examples=100, neighbours=30)
    assert len(model.labels) == 100

    def knn_score(text):
        similarities = model.vectors @ model.embed(pa.array([text]))[0]
        is_neighbour = similarities >= np.sort(similarities)[-30] - 1e-9
        return float(
            np.average(
                model.labels[is_neighbour], weights=similarities[is_neighbour].clip(0)
            )
        )

    expected = [
        (doc_id, knn_score(text))
        for doc_id, text in read_table_rows(
            medium_tables, "documents", "doc_id", "text"
        )
    ]
    assert_rows_equal(model.score(docs_df).select("doc_id", "score"), expected, 1e-8)


def test_handles_ties_and_edge_cases_in_training_and_scoring(spark):
    good_text = join_passages(random_words(1, 50))
    spam_text = "BUY!! " * 50
    docs = [
        (1, good_text),
        (1, good_text),
        (2, spam_text),
        (3, spam_text),
        (4, None),
        (None, good_text),
        (5, "x"),
        (6, spam_text * 4000),
    ]
    labels_df = create_small_df(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (4, 1), (5, None), (None, 0)],
        LABELS_SCHEMA,
    )
    model = QualityClassifier.fit(make_documents(spark, docs), labels_df, neighbours=1)
    assert model.labels.tolist() == [1.0, 0.0, 0.5]
    scored_df = model.score(
        make_documents(spark, [*docs[:6], docs[7], (7, " ")])
    ).select("doc_id", "score", "predicted")
    tied_rows = [(doc_id, 0.25, 0) for doc_id in (2, 3, 6)]
    assert_rows_equal(
        scored_df,
        [
            (1, 1.0, 1),
            (1, 1.0, 1),
            (None, 1.0, 1),
            (4, 0.0, 0),
            (7, 0.0, 0),
            *tied_rows,
        ],
    )


def test_empty_training_set_accepts_non_blank_documents(spark):
    docs_df = make_documents(spark, [(1, "a b")])
    model = QualityClassifier.fit(docs_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert_rows_equal(model.score(docs_df).select("score", "predicted"), [(0.5, 1)])
