from __future__ import annotations

from itertools import permutations, product

import numpy as np
import pytest

from gatecast.ml.attribution import KERNEL_WIDTH, ForestLeaves
from gatecast.plans.training import explain_forest


def test_closed_form_attributions_match_brute_force():
    rng = np.random.default_rng(7)
    n_features, n_bins, n_leaves = 4, 3, 40
    bin_probs = rng.dirichlet(np.ones(n_bins), size=n_features)
    bin_mask = rng.random((n_features, n_leaves, n_bins)) < 0.6
    leaves = ForestLeaves(
        rng.random(n_leaves), bin_mask, np.einsum("jlb,jb->lj", bin_mask, bin_probs)
    )
    row = np.array([2, 0, 1, 1])

    def expected_score(coalition) -> float:
        """Return the expected score, marginalising over all bins of the features outside the coalition."""
        total = 0.0
        for bins in product(range(n_bins), repeat=n_features):
            leaf_mask = bin_mask[
                range(n_features), :, np.where(coalition, row, bins)
            ].all(axis=0)
            total += (
                bin_probs[range(n_features), bins].prod()
                * leaves.values[leaf_mask].sum()
            )
        return total

    coalition_scores = {
        coalition: expected_score(coalition)
        for coalition in product([False, True], repeat=n_features)
    }
    marginal_contributions = [
        [
            coalition_scores[tuple(ranks <= rank)]
            - coalition_scores[tuple(ranks < rank)]
            for rank in ranks
        ]
        for ranks in map(np.array, permutations(range(n_features)))
    ]
    design_matrix = np.array([[1, *coalition] for coalition in coalition_scores], float)
    sqrt_weights = np.exp(
        -(design_matrix == 0).sum(axis=1) / (KERNEL_WIDTH**2 * n_features) / 2
    )
    coefficients = np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None],
        list(coalition_scores.values()) * sqrt_weights,
    )[0]

    (shapley,), (surrogate,) = leaves.explain(row[None])
    np.testing.assert_allclose(shapley, np.mean(marginal_contributions, axis=0))
    np.testing.assert_allclose(surrogate, coefficients[1:])


def test_equivalent_rows_are_computed_once_per_leaf_group(monkeypatch):
    rng = np.random.default_rng(7)
    bin_mask = (rng.random((4, 150, 3)) < 0.6).repeat(10, axis=2)
    leaves = ForestLeaves(rng.random(150), bin_mask, bin_mask.mean(axis=2).T)
    rows = rng.integers(30, size=(5000, 4))
    batch_sizes = []
    original_effects = ForestLeaves._effects
    expected = original_effects(leaves, slice(0, 150), rows.T)
    monkeypatch.setattr(
        ForestLeaves,
        "_effects",
        lambda *args: batch_sizes.append(args[2].shape[1]) or original_effects(*args),
    )
    np.testing.assert_allclose(np.hstack(leaves.explain(rows)), expected, atol=1e-12)
    assert max(batch_sizes) == 3**4
