from __future__ import annotations

import numpy as np
import pytest

from gatecast.operators import metrics
from gatecast.session import create_small_df
from tests.brute_force import pairwise_auc
from tests.comparing import assert_rows_equal


def make_scored_df(spark, labels, scores, group="a"):
    rows = [
        (group, label, score, int(score > 0.5)) for label, score in zip(labels, scores)
    ]
    return create_small_df(
        spark,
        rows,
        "name string, delay_flag int, prediction double, predicted_label int",
    )


def test_auc_counts_tied_scores_as_half(spark):
    evaluation = metrics.Evaluation.of(
        make_scored_df(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    )
    assert_rows_equal(
        evaluation.summary(), [(4, 2, 2, 0, 1, 1, 1.0, 0.5, 2 / 3, 0.75, 0.875)]
    )
    assert_rows_equal(
        evaluation.roc_curve(),
        [(0.9, 1, 0, 0.5, 0.0), (0.5, 2, 1, 1.0, 0.5), (0.1, 2, 2, 1.0, 1.0)],
    )


def test_missing_class_gives_null_auc_and_zero_ratios(spark):
    scored_df = make_scored_df(spark, [0, 0], [0.1, 0.2])
    assert_rows_equal(metrics.roc_auc(scored_df), [(0, 2, None)])
    counts = metrics.confusion_counts(scored_df)
    assert_rows_equal(
        metrics.confusion_matrix(counts), [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    )
    report_df = metrics.classification_report(counts).select(
        "report_line", "f1_score", "support"
    )
    assert_rows_equal(
        report_df,
        [("0", 1.0, 2), ("1", 0.0, 0), ("macro avg", 0.5, 2), ("weighted avg", 1.0, 2)],
    )


def test_roc_auc_returns_one_row_for_empty_input(spark):
    assert_rows_equal(metrics.roc_auc(make_scored_df(spark, [], [])), [(0, 0, None)])


def test_approx_auc_is_accurate_across_score_scales(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=2000)
    scores = (labels * 0.3 + rng.random(2000)) / 1.3
    scored_df = make_scored_df(spark, labels, scores, "spread").union(
        make_scored_df(spark, labels, 0.5 + scores / 1e6, None)
    )
    auc_rows = metrics.approx_roc_auc(
        scored_df.union(make_scored_df(spark, labels, scores * 1e9, "huge")), ["name"]
    ).collect()
    assert [row.auc for row in auc_rows] == pytest.approx(
        [pairwise_auc(labels, scores)] * 3, abs=0.005
    )


def test_auc_by_ranges_is_exact_with_many_ties(spark, as_on_a_cluster):
    rng = np.random.default_rng(4)
    labels = rng.integers(2, size=3000)
    scores = np.where(
        rng.random(3000) < 0.3, 0.5, (labels * 0.3 + rng.random(3000)).round(2)
    )
    scored_df = make_scored_df(spark, labels, scores).union(
        make_scored_df(spark, labels, -scores, None)
    )
    auc_df = metrics.roc_auc_by_ranges(
        scored_df.union(make_scored_df(spark, [1], [0.5], "one class")), ["name"]
    )
    auc = pairwise_auc(labels, scores)
    class_counts = (int(labels.sum()), int((1 - labels).sum()))
    assert_rows_equal(
        auc_df,
        [
            ("a", *class_counts, auc),
            (None, *class_counts, 1 - auc),
            ("one class", 1, 0, None),
        ],
    )
