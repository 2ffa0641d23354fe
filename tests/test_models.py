from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest

from gatecast.ml import newton
from gatecast.ml.logistic import Logistic
from gatecast.ml.per_origin import fit_per_origin
from gatecast.ml.preparation import TrainingSet, drop_incomplete_rows
from gatecast.operators.sampling import stratified_folds
from gatecast.plans.training import Splits
from gatecast.queries.preparation import is_training
from gatecast.schemas import FEATURES
from gatecast.streaming.scoring import score_flights
from tests import brute_force
from tests.building import make_feature_row, make_df, values
from tests.comparing import assert_rows_equal


@dataclass
class DenseSplits:
    """Dense design matrices and labels for the training and holdout periods, indexed by flight ID."""

    x: pd.DataFrame
    y: pd.Series
    later_x: pd.DataFrame
    later_y: pd.Series


@pytest.fixture(scope="module")
def splits(history) -> Splits:
    return Splits(
        TrainingSet.of(history.where(is_training())), history.where(~is_training())
    )


@pytest.fixture(scope="module")
def dense(history) -> DenseSplits:
    train_pdf, holdout_pdf = [
        drop_incomplete_rows(history.where(condition)).toPandas().set_index("flight_id")
        for condition in (is_training(), ~is_training())
    ]
    train_x, holdout_x = brute_force.design_matrices(train_pdf, holdout_pdf)
    return DenseSplits(train_x, train_pdf.delay_flag, holdout_x, holdout_pdf.delay_flag)


@pytest.fixture(scope="module")
def optimum(dense) -> pd.Series:
    return brute_force.fit_logistic_newton(
        dense.x, dense.y, brute_force.balanced_weights(dense.y)
    )


@pytest.fixture(scope="module")
def logistic(splits):
    return Logistic().fit(splits.training)


def test_logistic_coefficients_match_reference(logistic, optimum):
    assert_rows_equal(logistic.named_coefficients(), optimum.items(), tolerance=1e-6)
    top_coefficients = optimum.iloc[1:].abs().nlargest(20)
    assert_rows_equal(
        logistic.ranked_coefficients(20).select("importance_rank", "feature"),
        enumerate(top_coefficients.index, 1),
    )


def test_newton_solver_converges_on_separable_data_across_weights():
    block = newton.DesignBlock(
        np.array([[0, -1, 0], [0, -0.1, 1], [1, 0.1, 1], [1, 30, 1]]), levels=[2]
    )
    for cost in (1e-3, 1, 1e6):
        state = newton.FitState.start(
            [2], np.array([0, 0.25, 0.75]), np.ones(3), np.array([cost, 5 * cost])
        ).solve(block)
        np.testing.assert_allclose(
            state.sums(block).gradient, [0, *-state.coefficients], atol=1e-3
        )


def test_single_class_category_needs_no_extra_iterations():
    index = np.arange(100_000)
    is_rare = index < 10
    block = newton.DesignBlock(
        np.column_stack([(index % 2) & ~is_rare, is_rare]), levels=[2]
    )
    state = newton.FitState.start(
        [2], np.array([0.9999, 0.0001]), np.full(2, 0.01), np.full(2, 100.0)
    )
    for _ in range(5):
        state = state.advance(state.sums(block))
    assert state.converged


def test_fit_rejects_single_class_training_set(spark):
    with pytest.raises(ValueError, match="punctual and delayed"):
        Logistic().fit(
            TrainingSet.of(
                make_df(
                    spark,
                    FEATURES,
                    [make_feature_row(1, 0), make_feature_row(2, 1, temp_c=None)],
                )
            )
        )


def test_per_origin_models_match_reference_for_single_and_multiple_blocks(history):
    models = fit_per_origin(history, block_rows=500)
    expected_summary, expected_coefficients = [], []
    for origin, group in drop_incomplete_rows(history).toPandas().groupby("origin"):
        (x,), y, auc = brute_force.design_matrices(group), group.delay_flag, None
        if y.nunique() == 2:
            coefficients = brute_force.fit_logistic_newton(
                x, y, brute_force.balanced_weights(y)
            )
            expected_coefficients += [(origin, *item) for item in coefficients.items()]
            auc = brute_force.pairwise_auc(
                y, brute_force.probabilities(x, coefficients)
            )
        expected_summary.append((origin, len(y), int(y.sum()), x.shape[1], auc))
    assert_rows_equal(models.summary(), expected_summary, tolerance=1e-4)
    assert_rows_equal(models.coefficients(), expected_coefficients, tolerance=1e-4)
