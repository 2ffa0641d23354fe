"""Principal component analysis (PCA) of the design matrix."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from gatecast.ml import newton, passes
from gatecast.ml.preparation import TrainingSet
from gatecast.schemas import ID, LABEL

DEFAULT_COMPONENTS = 3

# Eigensolver settings: extra search directions, Krylov steps per restart, and stopping criteria.
_OVERSAMPLING_DIRECTIONS = 3
_KRYLOV_STEPS = 20
_MAX_RESTARTS = 1000
_RESIDUAL_TOLERANCE = 1e-11

# A symmetric matrix, represented by its matrix-vector product.
LinearOperator = Callable[[np.ndarray], np.ndarray]


def component_names(k: int = DEFAULT_COMPONENTS) -> list[str]:
    return [f"pc{i + 1}" for i in range(k)]


def covariance_operator(training_set: TrainingSet) -> LinearOperator:
    """Return the design matrix covariance as an operator, from a sparse Gram matrix computed in one pass.

    At zero coefficients, every row's logistic curvature is 1/4. With a cost of 4, the Hessian
    therefore equals the Gram matrix, and its intercept row holds the column sums.
    """
    means, deviations = training_set.preprocessor.encoded_scales
    initial_fit = newton.FitState.start(
        training_set.preprocessor.levels, means, deviations, np.full(2, 4.0)
    )
    gram = passes.total_sums({0: initial_fit}, training_set.rows).get(0)
    if gram is None:
        return np.zeros_like
    n_rows = gram.dense_rows[0, 0]
    column_sums = gram.dense_rows[0, 1:]

    def matvec(vector: np.ndarray) -> np.ndarray:
        scaled = vector / deviations
        centred = np.concatenate([[-(column_sums @ scaled) / n_rows], scaled])
        return gram.times(centred)[1:] / (n_rows * deviations)

    return matvec


def leading_eigenvectors(matvec: LinearOperator, n_features: int, k: int) -> np.ndarray:
    """Return the top ``k`` eigenvectors by eigenvalue, as rows, using restarted block Lanczos iteration."""
    rng = np.random.default_rng(0)
    block = rng.normal(size=(k + _OVERSAMPLING_DIRECTIONS, n_features))
    for _ in range(_MAX_RESTARTS):
        basis = basis_products = np.empty((0, n_features))
        for _ in range(min(_KRYLOV_STEPS, math.ceil(n_features / len(block)))):
            block = block[: n_features - len(basis)]
            for _ in range(2):
                block = np.linalg.qr((block - block @ basis.T @ basis).T).Q.T
            block_products = np.array([matvec(vector) for vector in block])
            basis = np.vstack([basis, block])
            basis_products = np.vstack([basis_products, block_products])
            # A tiny perturbation supplies new directions when the products lie in the span of the basis.
            block = block_products + rng.normal(
                size=block_products.shape
            ) * 1e-13 / math.sqrt(n_features)
        eigenvalues, eigenvectors = np.linalg.eigh(basis @ basis_products.T)
        top_vectors = eigenvectors.T[::-1][: k + _OVERSAMPLING_DIRECTIONS]
        block = top_vectors @ basis
        residuals = (
            top_vectors[:k] @ basis_products - eigenvalues[::-1][:k, None] * block[:k]
        )
        if np.abs(residuals).max() <= _RESIDUAL_TOLERANCE * max(1.0, eigenvalues[-1]):
            return block[:k]
    raise ArithmeticError("The principal components did not converge")


def principal_directions(
    training_set: TrainingSet, k: int = DEFAULT_COMPONENTS
) -> np.ndarray:
    """Return the top ``k`` principal axes as unit vectors, each with its largest loading made positive."""
    directions = leading_eigenvectors(
        covariance_operator(training_set),
        len(training_set.preprocessor.feature_names),
        k,
    )
    largest_loadings = directions[np.arange(k), np.abs(directions).argmax(axis=1)]
    return directions * np.sign(largest_loadings)[:, None]


def project(training_set: TrainingSet, k: int = DEFAULT_COMPONENTS) -> DataFrame:
    """Return each training row's id, label and centred component scores ``pc1`` to ``pc<k>``."""
    component_indexes = {name: i for i, name in enumerate(component_names(k))}
    directions = principal_directions(training_set, k)
    projected_df = training_set.preprocessor.with_linear_scores(
        training_set.rows, directions, np.zeros(k), component_indexes
    )
    return projected_df.select(ID, LABEL, *component_indexes)
