"""Newton's method for weighted, L2-penalised logistic regression.

The loss, gradient and Hessian are sums over rows. Tasks compute partial aggregates per block with
:meth:`FitState.sums`, Spark merges them, and :meth:`FitState.advance` takes one Newton step. A fit
typically converges in about five passes.

The coefficients are the intercept, one slope per z-score, and one term per category value for its
unscaled 0/1 indicator. Standardising the indicators only changes each term's penalty, so every row
keeps nine non-zero entries. The Hessian is stored sparsely, for co-occurring category values only,
and steps are solved by conjugate gradient, so nothing is quadratic in the number of features.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import combinations
from typing import Any

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PASSES = 100
# A fit has converged once a step changes no standardised coefficient by more than this. Convergence
# is quadratic, so the remaining error is far smaller.
_STEP_TOLERANCE = 1e-4
# The objective sums many terms, so smaller relative changes in either direction are rounding noise.
_OBJECTIVE_TOLERANCE = 1e-12
# Minimum relative damping per step. On very large inputs the penalty is lost to floating-point error.
_MIN_RELATIVE_PENALTY = 1e-10
# Relative residual at which the conjugate gradient solver stops.
_CG_TOLERANCE = 1e-10


class DesignBlock:
    """A block of encoded rows whose columns are the label, the z-scores and the category indexes.

    ``cells`` holds the distinct pairs of co-occurring category values, and ``cell_indexes`` maps
    each row's pairs to their positions in ``cells``.
    """

    def __init__(self, matrix: np.ndarray, levels: Sequence[int]):
        n_dense = matrix.shape[1] - len(levels)
        self.labels = matrix[:, 0].astype(np.intp)
        self.dense = np.vstack([np.ones(len(matrix)), matrix[:, 1:n_dense].T])
        self.indexes = np.ascontiguousarray(matrix[:, n_dense:].T, dtype=np.intp)
        *offsets, width = np.cumsum([n_dense, *levels], dtype=np.int64)
        term_indexes = [offset + index for offset, index in zip(offsets, self.indexes)]
        pairs = np.array(
            [row * width + column for row, column in combinations(term_indexes, 2)],
            np.int64,
        )
        self.cells, self.cell_indexes = _unique_with_inverse(pairs, width * width)


def _unique_with_inverse(
    values: np.ndarray, domain_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique values and inverse indexes, avoiding a sort for ``domain_size`` or more values."""
    if values.size < domain_size:
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(domain_size, bool)
    is_present[values] = True
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1).take(values)


@dataclass(frozen=True)
class LossAggregate:
    """The unpenalised loss, gradient and Hessian, summed over a set of rows.

    ``dense`` holds the flattened Hessian rows for the intercept and numeric features. The remaining
    entries above the diagonal are sparse: ``cells`` holds their flat indexes
    (``row * width + column``) and ``curvatures`` their values.
    """

    loss: float
    gradient: np.ndarray
    dense: np.ndarray
    cells: np.ndarray
    curvatures: np.ndarray

    SCHEMA = (
        "loss double, gradient array<double>, dense array<double>, "
        "cells array<bigint>, curvatures array<double>"
    )

    @classmethod
    def total(cls, partials: Iterable[Any]) -> LossAggregate:
        """Merge partial aggregates, given as instances or as rows matching ``SCHEMA``."""
        columns = zip(
            *[
                [getattr(partial, field.name) for field in fields(cls)]
                for partial in partials
            ]
        )
        losses, gradients, dense, cells, curvatures = columns
        unique_cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
        merged_curvatures = np.bincount(
            inverse, np.concatenate(curvatures), len(unique_cells)
        )
        return cls(
            sum(losses), sum(gradients), sum(dense), unique_cells, merged_curvatures
        )

    def scaled(self, factor: float) -> LossAggregate:
        """Return the aggregate at the same coefficients with every row's cost multiplied by ``factor``."""
        scaled_fields = ("loss", "gradient", "dense", "curvatures")
        return replace(
            self, **{name: factor * getattr(self, name) for name in scaled_fields}
        )

    @cached_property
    def dense_rows(self) -> np.ndarray:
        return self.dense.reshape(-1, len(self.gradient))

    @cached_property
    def diagonal(self) -> np.ndarray:
        """The Hessian diagonal. Indicators equal their squares, so their entries come from the intercept row."""
        return np.concatenate(
            [self.dense_rows.diagonal(), self.dense_rows[0, len(self.dense_rows) :]]
        )

    @cached_property
    def _rows_and_columns(self) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(self.cells, len(self.gradient))

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product."""
        (rows, columns), n_dense = self._rows_and_columns, len(self.dense_rows)
        product = self.diagonal * vector + vector[:n_dense] @ self.dense_rows
        product += np.bincount(rows, self.curvatures * vector[columns], len(vector))
        product += np.bincount(columns, self.curvatures * vector[rows], len(vector))
        product[:n_dense] = self.dense_rows @ vector
        return product


@dataclass(frozen=True)
class FitState:
    """The optimiser state for one model.

    ``costs`` is C times each class weight. ``trial`` holds the coefficients to evaluate in the next
    pass, or the solution once ``converged``. ``best`` holds those with the lowest objective so far.
    """

    levels: Sequence[int]
    means: np.ndarray
    deviations: np.ndarray
    costs: np.ndarray
    trial: np.ndarray
    best: np.ndarray
    best_objective: float = float("inf")
    converged: bool = False

    SCHEMA = (
        "levels array<int>, means array<double>, deviations array<double>, costs array<double>, "
        "trial array<double>, best array<double>, best_objective double, converged boolean"
    )

    @classmethod
    def start(
        cls,
        levels: Sequence[int],
        means: np.ndarray,
        deviations: np.ndarray,
        costs: np.ndarray,
    ) -> FitState:
        zeros = np.zeros(1 + len(means))
        return cls(levels, means, deviations, costs, zeros, zeros)

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> FitState:
        """Build the state from a row matching ``SCHEMA``."""
        return cls(*[row[field.name] for field in fields(cls)])

    @property
    def coefficients(self) -> np.ndarray:
        """The coefficients on the standardised scale."""
        return self.trial[1:] * self.deviations

    @property
    def intercept(self) -> float:
        """The intercept on the standardised scale."""
        return float(self.trial[0] + self.trial[1:] @ self.means)

    def margins(self, block: DesignBlock) -> np.ndarray:
        """Return each row's log odds, summed term by term so that identical rows tie exactly."""
        dense_margins = sum(
            slope * values for slope, values in zip(self.trial, block.dense)
        )
        return dense_margins + sum(
            self.trial[span][index] for span, index in zip(self._spans(), block.indexes)
        )

    def sums(self, block: DesignBlock) -> LossAggregate:
        margins = self.margins(block)
        costs = self.costs[block.labels]
        softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
        probabilities = np.exp(margins - softplus)
        curvature = costs * probabilities * (1 - probabilities)
        factors = np.vstack(
            [costs * (probabilities - block.labels), curvature * block.dense]
        )
        category_sums = [
            [np.bincount(index, factor, n_levels) for factor in factors]
            for index, n_levels in zip(block.indexes, self.levels)
        ]
        derivatives = np.hstack([factors @ block.dense.T, *category_sums])
        cell_curvatures = np.zeros(len(block.cells))
        for index in block.cell_indexes:
            cell_curvatures += np.bincount(index, curvature, len(cell_curvatures))
        loss = costs @ (softplus - block.labels * margins)
        return LossAggregate(
            loss, derivatives[0], derivatives[1:].ravel(), block.cells, cell_curvatures
        )

    def advance(self, aggregate: LossAggregate) -> FitState:
        """Take a Newton step from the aggregate over all rows, or halve the last step if it overshot."""
        penalty = np.concatenate([[0.0], self.deviations**2])
        objective = aggregate.loss + penalty @ self.trial**2 / 2
        if objective > self.best_objective * (1 + _OBJECTIVE_TOLERANCE):
            return replace(self, trial=(self.trial + self.best) / 2)
        gradient = aggregate.gradient + penalty * self.trial
        damping = penalty * max(1.0, _MIN_RELATIVE_PENALTY * aggregate.diagonal[0])
        step = _solve_conjugate_gradient(
            lambda x: aggregate.times(x) + damping * x,
            aggregate.diagonal + damping,
            gradient,
        )
        if not self.trial.any():
            step = self._lengthen_first_step(
                step, gradient, aggregate.dense_rows[0], penalty
            )
        max_change = np.abs(
            [step[0] + step[1:] @ self.means, *(step[1:] * self.deviations)]
        ).max()
        return replace(
            self,
            trial=self.trial - step,
            best=self.trial,
            best_objective=objective,
            converged=bool(
                max_change <= _STEP_TOLERANCE
                or gradient @ step <= _OBJECTIVE_TOLERANCE * objective
            ),
        )

    def solve(self, block: DesignBlock) -> FitState:
        """Fit a model whose rows are all in one block."""
        fit = self
        for _ in range(MAX_PASSES):
            fit = fit.advance(fit.sums(block))
            if fit.converged:
                return fit
        raise convergence_error()

    def _lengthen_first_step(
        self,
        step: np.ndarray,
        gradient: np.ndarray,
        curvature: np.ndarray,
        penalty: np.ndarray,
    ) -> np.ndarray:
        """Move the terms of category values seen in only one class directly towards their optimum.

        Newton's method would move such a term by about 1 per pass, until ``cost * exp(-term)`` falls
        to ``penalty * term``. At zero coefficients, its gradient is half the total cost of its rows
        and its curvature is a quarter of that cost.
        """
        is_single_class = np.isclose(np.abs(gradient), 2 * curvature, rtol=1e-9, atol=0)
        is_single_class[: self._spans()[0].start] = False
        log_cost_ratio = np.log1p(
            4 * curvature[is_single_class] / penalty[is_single_class]
        )
        extended_step = step.copy()
        extended_step[is_single_class] = np.sign(gradient[is_single_class]) * (
            log_cost_ratio - np.log1p(log_cost_ratio)
        )
        # Step halving can only recover from an overshoot along a descent direction.
        return extended_step if gradient @ extended_step > gradient @ step else step

    def _spans(self) -> list[slice]:
        """Return each categorical feature's slice of the coefficient vector."""
        ends = len(self.trial) - sum(self.levels) + np.cumsum(self.levels)
        return [slice(end - n_levels, end) for end, n_levels in zip(ends, self.levels)]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by matrix-free conjugate gradient with a diagonal preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    # Exact arithmetic needs at most len(rhs) iterations. Stopping early still gives a descent direction.
    for _ in range(10 * len(rhs)):
        if sq_norm <= _CG_TOLERANCE**2 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        preconditioned = residual / diagonal
        sq_norm, previous_sq_norm = residual @ preconditioned, sq_norm
        direction = preconditioned + sq_norm / previous_sq_norm * direction
    return solution


def fit_and_block(row: Mapping[str, Any]) -> tuple[FitState, DesignBlock]:
    """Deserialise a row with the ``FitState.SCHEMA`` columns and a flattened block in ``matrix``."""
    fit = FitState.from_row(row)
    width = len(fit.trial) - sum(fit.levels) + len(fit.levels)
    return fit, DesignBlock(row["matrix"].reshape(-1, width), fit.levels)


def convergence_error() -> ArithmeticError:
    return ArithmeticError(f"A logistic model did not converge in {MAX_PASSES} passes")
