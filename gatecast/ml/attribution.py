"""Closed-form Shapley values and local surrogate weights for a random forest.

Both measure the forest's prediction when some of a flight's inputs are held fixed and the rest are
sampled from their marginal distributions over all flights. A leaf is a hyperrectangle with one
condition per input, so the probability of reaching it is a product over the inputs. If each input is
fixed with probability ``t``, that product gives the marginal contribution of input ``j``. Integrating
over ``t`` gives the Shapley value (Owen, 1972). Evaluating at one particular ``t`` gives the weight of a
linear model fitted to all perturbation masks under an exponential kernel, as in LIME (Ribeiro et al., 2016).

Neither requires sampling, and a flight's Shapley values sum to its score minus the base value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# The kernel width is this factor times the square root of the number of inputs.
KERNEL_WIDTH = 0.75
# Small enough for the working arrays to fit in the CPU cache.
_LEAVES_PER_BATCH = 16
_ROWS_PER_BATCH = 2048
# Adjacent leaves share most of their conditions, so a group of this size yields few distinct row signatures.
_LEAVES_PER_GROUP = 64
_MAX_PATTERNS = 1 << 16
# Lower bound that avoids division by zero when a product is divided by one of its factors.
_MIN_PROBABILITY = 1e-30


@dataclass(frozen=True)
class ForestLeaves:
    """All leaves of a forest, defined over binned inputs.

    ``values`` holds each leaf's contribution to the score. ``admits[j][leaf, bin]`` is true if that bin
    of input ``j`` satisfies the leaf's condition, and ``chances[leaf, j]`` is the fraction of flights
    that satisfy it.
    """

    values: np.ndarray
    admits: Sequence[np.ndarray]
    chances: np.ndarray

    @property
    def base_value(self) -> float:
        """The expected score when every input is sampled independently."""
        return float(self.values @ self.chances.prod(axis=1))

    def explain(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the Shapley values and surrogate weights for each row of ``bins``, one column per input.

        Rows that satisfy the same conditions in a leaf group share a signature, and effects are computed
        once per signature.
        """
        n_inputs = len(self.admits)
        row_indexes = np.arange(len(bins), dtype=np.int32)
        columns = np.ascontiguousarray(bins.T, dtype=np.intp)
        totals = np.zeros((len(bins), 2 * n_inputs))
        index_by_signature = np.empty(_MAX_PATTERNS, np.int32)
        for group, codes_by_input in self._groups(0, len(self.values)):
            signatures = np.zeros(len(bins), np.intp)
            for bin_codes, column in zip(codes_by_input, columns):
                if bin_codes.any():
                    signatures += bin_codes.take(column)
            index_by_signature[signatures] = row_indexes
            unique_indexes = np.flatnonzero(
                index_by_signature.take(signatures) == row_indexes
            )
            index_by_signature[signatures[unique_indexes]] = row_indexes[
                : len(unique_indexes)
            ]
            effects = self._effects(group, columns.take(unique_indexes, axis=1))
            inverse = index_by_signature.take(signatures)
            for row_start in range(0, len(bins), _ROWS_PER_BATCH):
                row_slice = slice(row_start, row_start + _ROWS_PER_BATCH)
                totals[row_slice] += effects.take(inverse[row_slice], axis=0)
        return totals[:, :n_inputs], totals[:, n_inputs:]

    def _groups(
        self, start: int, stop: int
    ) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield contiguous leaf groups, each with a mixed-radix code per input and bin.

        A row's signature is the sum of its bins' codes.
        """
        if stop - start <= _LEAVES_PER_GROUP:
            leaf_bits = np.uint64(1) << np.arange(stop - start, dtype=np.uint64)
            bin_classes = [
                np.unique(leaf_bits @ mask[start:stop], return_inverse=True)[1]
                for mask in self.admits
            ]
            cardinalities = [int(class_ids.max()) + 1 for class_ids in bin_classes]
            if math.prod(cardinalities) <= _MAX_PATTERNS:
                yield slice(start, stop), [
                    class_ids * math.prod(cardinalities[:j])
                    for j, class_ids in enumerate(bin_classes)
                ]
                return
        yield from self._groups(start, (start + stop) // 2)
        yield from self._groups((start + stop) // 2, stop)

    def _effects(self, group: slice, columns: np.ndarray) -> np.ndarray:
        """Return a leaf group's contribution to each row's Shapley values and surrogate weights."""
        totals = np.zeros((columns.shape[1], 2 * len(self.admits)))
        for leaf_start in range(group.start, group.stop, _LEAVES_PER_BATCH):
            leaf_slice = slice(
                leaf_start, min(leaf_start + _LEAVES_PER_BATCH, group.stop)
            )
            patterns = sum(
                np.ascontiguousarray(mask[leaf_slice].T.astype(np.uint16) << j).take(
                    column, axis=0
                )
                for j, (mask, column) in enumerate(zip(self.admits, columns))
            )
            effects_by_leaf = self._effects_by_pattern(leaf_slice)
            for row_start in range(0, len(totals), _ROWS_PER_BATCH):
                row_slice = slice(row_start, row_start + _ROWS_PER_BATCH)
                for effects, pattern in zip(effects_by_leaf, patterns[row_slice].T):
                    totals[row_slice] += effects.take(pattern, axis=0)
        return totals

    def _effects_by_pattern(self, leaf_slice: slice) -> np.ndarray:
        """Compute each leaf's Shapley values and surrogate weights for every bitmask of satisfied conditions."""
        n_inputs = len(self.admits)
        satisfied = (np.arange(1 << n_inputs) >> np.arange(n_inputs)[:, None]) & 1
        probabilities = np.maximum(self.chances[leaf_slice, :, None], _MIN_PROBABILITY)
        delta = satisfied - probabilities

        def leave_one_out_product(t: float) -> np.ndarray:
            factors = probabilities + t * delta
            return factors.prod(axis=1, keepdims=True) / factors

        # Gauss-Legendre quadrature with this many points integrates the polynomial in t exactly.
        points, weights = np.polynomial.legendre.leggauss((n_inputs + 1) // 2)
        shapley = sum(
            w / 2 * leave_one_out_product((x + 1) / 2) for x, w in zip(points, weights)
        )
        surrogate = leave_one_out_product(
            1 / (1 + np.exp(-1 / (KERNEL_WIDTH**2 * n_inputs)))
        )
        gain = self.values[leaf_slice, None, None] * delta
        effects = np.concatenate([gain * shapley, gain * surrogate], axis=1)
        return np.ascontiguousarray(effects.transpose(0, 2, 1))
