"""A tree-structured conditional random field (CRF) that separates a page's main content from boilerplate.

Each node has a hidden state, which is 1 if it contains main text. The potential between a node and its parent
has two factors, both learned from the node's features. The transition factor is the probability of each state
given the parent's state. The unary factor is a leaf's own evidence, weighted by its fraction of the page's text,
so even a thousand comments carry at most one page's weight. Sum-product message passing gives exact marginals:
the upward pass sends evidence from text to its containers, and the downward pass resolves ambiguous children.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from wattloom.llm.batches import lengths_to_offsets
from wattloom.llm.node_features import FEATURE_SLOTS, FeatureTree

_TRAINING_STEPS = 80
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 0.3


class Forest:
    """Page trees concatenated into flat arrays so that message passing is vectorised per level."""

    def __init__(self, trees: Sequence[FeatureTree]):
        self.offsets = lengths_to_offsets([len(tree.parent) for tree in trees])
        parent, depth, self.features, self.share = map(np.concatenate, zip(*trees))
        self.parent = parent + np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )


def compute_pairwise_marginals(
    forest: Forest, log_potentials: np.ndarray
) -> np.ndarray:
    """Compute ``P(parent = p, node = c)`` at ``[node, p, c]`` from log-potentials of the same shape.

    Roots are fixed to state 1.
    """
    roots, *levels = forest.levels
    from_children, to_parent = np.zeros((2, len(log_potentials), 2))
    for level in reversed(levels):
        to_parent[level] = np.logaddexp.reduce(
            log_potentials[level] + from_children[level, None, :], axis=2
        )
        np.add.at(from_children, forest.parent[level], to_parent[level])
    marginals = np.zeros_like(log_potentials)
    marginals[roots, 1, 1] = 1
    for level in levels:
        conditionals = np.exp(
            log_potentials[level]
            + from_children[level, None, :]
            - to_parent[level, :, None]
        )
        marginals[level] = (
            marginals[forest.parent[level]].sum(axis=1)[:, :, None] * conditionals
        )
    return marginals


@dataclass(frozen=True)
class ContentModel:
    """A CRF with three weights per feature: transition weights for parent states 0 and 1, and a unary weight."""

    weights: np.ndarray

    @classmethod
    def fit(cls, forest: Forest, labels: np.ndarray) -> Self:
        """Maximise the conditional likelihood of the node labels with AdaGrad."""
        observed = np.zeros((len(labels), 2, 2))
        observed[np.arange(len(labels)), labels[forest.parent], labels] = 1
        weights, squared_grad_sum = np.zeros((2, FEATURE_SLOTS, 3))
        slots = forest.features.ravel().astype(np.intp)
        features_per_node = forest.features.shape[1]
        for _ in range(_TRAINING_STEPS):
            log_transitions, log_potentials = cls(weights)._potentials(forest)
            residuals = observed - compute_pairwise_marginals(forest, log_potentials)
            transition_grad = residuals[:, :, 1] - residuals.sum(axis=2) * np.exp(
                log_transitions[:, :, 1]
            )
            unary_grad = residuals[:, :, 1].sum(axis=1) * forest.share
            score_grads = (*transition_grad.T, unary_grad)
            weight_grads = [
                np.bincount(slots, grad.repeat(features_per_node), FEATURE_SLOTS)
                for grad in score_grads
            ]
            gradient = np.column_stack(weight_grads) - _WEIGHT_DECAY * weights
            squared_grad_sum += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum + 1)
        return cls(weights)

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node contains main text."""
        return compute_pairwise_marginals(forest, self._potentials(forest)[1])[
            :, :, 1
        ].sum(axis=1)

    def _potentials(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the log transition factors and full log-potentials, both indexed ``[node, parent state, state]``."""
        scores = sum(self.weights.take(slots, axis=0) for slots in forest.features.T)
        log_transitions = -np.logaddexp(0, scores[:, :2, None] * [1, -1])
        return log_transitions, log_transitions + (scores[:, 2] * forest.share)[
            :, None, None
        ] * [0, 1]
