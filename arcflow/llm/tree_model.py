"""A graphical model that labels the nodes of trees 0 or 1, with exact sum-product inference.

Each node has a potential from its signs, each edge one from the labels of parent and child.
Messages passed from the leaves up and from the roots down give every node's exact marginal.  All
trees of a batch are handled together, one depth at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Nodes of many trees: parent (-1: none), depth, kind of the edge above, and signs.

    ``sign_nodes`` and ``signs`` list the (node, number of its sign) pairs.
    """

    parents: np.ndarray
    depths: np.ndarray
    edges: np.ndarray
    sign_nodes: np.ndarray
    signs: np.ndarray


@dataclass
class TreeModel:
    """``weights`` of the signs for label 1; ``pairs[edge kind, parent label, child label]``."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 of each node, and of each (parent, child) label pair."""
        size = len(forest.parents)
        up = np.zeros((size, 2))
        up[:, 1] = np.bincount(forest.sign_nodes, self.weights[forest.signs], minlength=size)
        order = np.argsort(forest.depths, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(forest.depths))[:-1]) if size else []
        message = np.zeros((size, 2))
        for nodes in reversed(levels[1:]):
            scores = self.pairs[forest.edges[nodes]] + up[nodes, None, :]
            message[nodes] = np.logaddexp(scores[:, :, 0], scores[:, :, 1])
            np.add.at(up, forest.parents[nodes], message[nodes])
        belief, both = up.copy(), np.zeros((size, 2, 2))
        for nodes in levels[1:]:
            above = belief[forest.parents[nodes]] - message[nodes]
            scores = self.pairs[forest.edges[nodes]] + above[:, :, None] + up[nodes, None, :]
            belief[nodes] = np.logaddexp(scores[:, 0], scores[:, 1])
            scores -= scores.max(axis=(1, 2), keepdims=True)
            both[nodes] = np.exp(scores)
            both[nodes] /= both[nodes].sum(axis=(1, 2), keepdims=True)
        apart = np.clip(belief[:, 0] - belief[:, 1], -500, 500)
        return 1 / (1 + np.exp(apart)), both


def train(forest: Forest, labels: np.ndarray, n_signs: int, steps: int = 150, ridge: float = 2e-5) -> TreeModel:
    """Fit by gradient ascent on the labels' mean log-likelihood: observed less expected counts."""
    model = TreeModel(np.zeros(n_signs), np.zeros((forest.edges.max(initial=0) + 1, 2, 2)))
    inner = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((len(labels), 2, 2))
    seen[inner, labels[forest.parents[inner]], labels[inner]] = 1
    speed = [np.full(n_signs, 1e-8), np.full(model.pairs.shape, 1e-8)]
    for _ in range(steps):
        one, both = model.marginals(forest)
        nodes = np.bincount(forest.signs, (labels - one)[forest.sign_nodes], minlength=n_signs)
        edges = np.zeros_like(model.pairs)
        np.add.at(edges, forest.edges[inner], (seen - both)[inner])
        for part, gradient, past in zip((model.weights, model.pairs), (nodes, edges), speed):
            gradient = gradient / len(labels) - ridge * part
            past += gradient**2
            part += 0.5 * gradient / np.sqrt(past)
    return model
