"""Check that hyperparameter search shares work across candidates without changing scores. Test data is synthetic."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from gatecast.ml import newton, passes
from gatecast.ml.logistic import Logistic
from gatecast.ml.preparation import TrainingSet
from gatecast.operators import metrics
from gatecast.schemas import FEATURES
from tests.building import make_feature_row, make_df
from tests.comparing import assert_rows_equal


def test_regularization_candidates_share_passes_and_match_individual_fits(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    flights = [
        make_feature_row(
            i, int(temp_c + rng.logistic() > 1), temp_c=temp_c, dep_hour=i % 5
        )
        for i, temp_c in enumerate(rng.normal(size=3000))
    ]
    training_set = TrainingSet.of(
        make_df(spark, FEATURES, [*flights, make_feature_row(-1, 0, dep_hour=24)])
    )
    candidates = [Logistic(c=c) for c in (0.01, 1, 100)]
    individual_models = [candidate.fit(training_set) for candidate in candidates]
    calls, original_total_sums = [], passes.total_sums
    monkeypatch.setattr(
        passes,
        "total_sums",
        lambda *args: calls.append(list(args[0])) or original_total_sums(*args),
    )
    for (model,), expected in zip(
        Logistic.fit_each(candidates, training_set), individual_models
    ):
        np.testing.assert_allclose(model.coefficients, expected.coefficients, atol=1e-6)
    assert calls[:4] == [[1]] * 4


def test_packed_auc_matches_unpacked_auc(spark, monkeypatch):
    monkeypatch.setattr(metrics, "_PACKED_ROWS", 2000)
    scored_df = spark.range(0, 45_000, numPartitions=3).selectExpr(
        "int(id % 4) AS candidate",
        "CASE WHEN id % 4 = 3 THEN 1 WHEN id % 97 > 0 THEN int(pmod(hash(id), 900) < id % 701) END AS delay_flag",
        "if(id % 3 = 0, 0.5D, id % 701 / 701) AS prediction",
    )
    expected = metrics.roc_auc_by_ranges(scored_df, ["candidate"]).collect()
    assert_rows_equal(
        metrics.roc_auc_by_ranges(scored_df, ["candidate"], packed=True),
        expected,
        tolerance=0,
    )


def test_design_block_indexes_category_pairs_without_sorting(monkeypatch):
    rng, levels = np.random.default_rng(7), [3, 6, 4]
    first, second, third = indexes = rng.integers(3, size=(3, 500))
    matrix = np.column_stack(
        [rng.integers(2, size=500), rng.normal(size=500), *indexes]
    )
    pairs = [
        15 * row + column
        for row, column in combinations([2 + first, 5 + second, 11 + third], 2)
    ]
    expected = np.unique(pairs, return_inverse=True)
    monkeypatch.setattr(
        np, "unique", lambda *_, **__: pytest.fail("The pairs were sorted")
    )
    block = newton.DesignBlock(matrix, levels)
    np.testing.assert_equal((block.cells, block.cell_indexes), expected)
