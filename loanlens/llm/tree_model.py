"""Tree-structured conditional random field (CRF) with binary node states (Lafferty et al., 2001).

A node in the on state has a unary log potential that is linear in its features, plus a pairwise
log potential that depends on the edge type and its parent's state. One upward and one downward
sum-product pass give exact marginals. Each pass processes the whole forest one level at a time.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A batch of trees as per-node arrays: parent (-1 for roots), depth, edge type and features."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, excluding the roots."""
        by_depth = np.argsort(self.depths, kind="stable")
        return np.split(by_depth, np.flatnonzero(np.diff(self.depths[by_depth])) + 1)[
            1:
        ]


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF. `couplings` holds the (parent off, parent on) log potentials per edge type."""

    weights: np.ndarray
    couplings: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        labels: np.ndarray,
        n_edge_kinds: int,
        l2_penalty: float = 0.3,
        n_steps: int = 150,
    ) -> Self:
        """Maximize the L2-regularized log-likelihood of the labels using Rprop."""
        n_features = forest.features.shape[1]
        has_parent = forest.parents >= 0

        def compute_sufficient_stats(
            p_on: np.ndarray, p_both_on: np.ndarray
        ) -> np.ndarray:
            edge_counts = [
                np.bincount(forest.edge_kinds, probs * has_parent, n_edge_kinds)
                for probs in (p_on - p_both_on, p_both_on)
            ]
            feature_sums = p_on.astype(forest.features.dtype) @ forest.features
            return np.concatenate([feature_sums, np.column_stack(edge_counts).ravel()])

        def build_model(parameters: np.ndarray) -> Self:
            return cls(parameters[:n_features], parameters[n_features:].reshape(-1, 2))

        labels = labels.astype(float)
        observed = compute_sufficient_stats(labels, labels * labels[forest.parents])
        parameters, signs = np.zeros(len(observed)), np.zeros(len(observed))
        steps = np.full(len(observed), 0.1)
        for _ in range(n_steps):
            expected = compute_sufficient_stats(
                *build_model(parameters).marginals(forest)
            )
            gradient_signs = np.sign(observed - expected - l2_penalty * parameters)
            agreement = gradient_signs * signs
            steps = np.minimum(
                steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
            )
            signs = np.where(agreement < 0, 0, gradient_signs)
            parameters = parameters + signs * steps
        return build_model(parameters)

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return P(node on) and P(node on, parent on) for each node.

        Messages and beliefs are stored as log-odds.
        """
        beliefs = (forest.features @ self.weights.astype(forest.features.dtype)).astype(
            float
        )
        coupling_off, coupling_on = self.couplings[forest.edge_kinds].T
        messages = np.zeros(len(beliefs))
        for level in reversed(forest.levels):
            messages[level] = _softplus(beliefs[level] + coupling_on[level])
            messages[level] -= _softplus(beliefs[level] + coupling_off[level])
            np.add.at(beliefs, forest.parents[level], messages[level])

        p_on = _sigmoid(beliefs)
        p_both_on = np.zeros(len(beliefs))
        p_given_off = _sigmoid(beliefs + coupling_off)
        p_given_on = _sigmoid(beliefs + coupling_on)
        for level in forest.levels:
            p_parent_on = p_on[forest.parents[level]]
            p_both_on[level] = p_parent_on * p_given_on[level]
            p_on[level] = p_both_on[level] + (1 - p_parent_on) * p_given_off[level]
        return p_on, p_both_on


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2
