"""A tree-structured conditional random field (CRF) with binary node states and exact sum-product inference.

A node's unary potential is linear in its features. Each edge adds a pairwise potential for the parent and child
states, looked up by the child's node type. Trees are processed in batches, one depth level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 150
_LEARNING_RATE = 0.1


class Forest:
    """A batch of trees, defined by the nodes' ``parents`` (indices; ignored for roots) and ``depths`` (0 for roots)."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def gather_up(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate bottom-up, combining each node's value with those of all its descendants."""
        values = values.copy()
        for nodes in reversed(self.levels):
            combine.at(values, self.parents[nodes], values[nodes])
        return values

    def pass_down(
        self, values: np.ndarray, combine: np.ufunc = np.maximum
    ) -> np.ndarray:
        """Propagate top-down, combining each node's value with those of all its ancestors."""
        values = values.copy()
        for nodes in self.levels:
            values[nodes] = combine(values[nodes], values[self.parents[nodes]])
        return values


@dataclass(frozen=True)
class TreeModel:
    """CRF log potentials: feature ``weights`` for state 1, and ``edges[node_type, parent_state, child_state]``."""

    weights: np.ndarray
    edges: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, node_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1, and the pairwise marginals ``[node, parent_state, node_state]``.

        Messages are log odds. After the upward pass, a node's belief covers its own subtree. The downward pass
        incorporates the parent's belief, excluding the node's own message.
        """
        beliefs = features @ self.weights
        messages = np.zeros(len(node_types))
        for nodes in reversed(forest.levels):
            potentials = self.edges[node_types[nodes]]
            given_parent = np.logaddexp(
                potentials[:, :, 0], potentials[:, :, 1] + beliefs[nodes, None]
            )
            messages[nodes] = given_parent[:, 1] - given_parent[:, 0]
            np.add.at(beliefs, forest.parents[nodes], messages[nodes])

        edge_probs = np.zeros((len(node_types), 2, 2))
        for nodes in forest.levels:
            joint = self.edges[node_types[nodes]]
            joint[:, 1, :] += (beliefs[forest.parents[nodes]] - messages[nodes])[
                :, None
            ]
            joint[:, :, 1] += beliefs[nodes, None]
            off, on = np.logaddexp(joint[:, 0, :], joint[:, 1, :]).T
            beliefs[nodes], edge_probs[nodes] = on - off, np.exp(
                joint - np.logaddexp(off, on)[:, None, None]
            )
        return np.exp(-np.logaddexp(0, -beliefs)), edge_probs

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        node_types: np.ndarray,
        states: np.ndarray,
        l2_penalty: float,
    ) -> TreeModel:
        """Return the maximum a posteriori (MAP) fit to ``states``, with a Gaussian prior centred on this model.

        ``l2_penalty`` is the prior's precision per tree. Uses gradient ascent with Adam, where the log-likelihood
        gradient is the observed counts minus the expected counts under the marginals.
        """
        edge_counts = np.zeros_like(self.edges)
        for nodes in forest.levels:
            np.add.at(
                edge_counts,
                (node_types[nodes], states[forest.parents[nodes]], states[nodes]),
                1,
            )
        type_mask = np.eye(len(self.edges))[node_types].T

        def apply_delta(delta: np.ndarray) -> TreeModel:
            weight_delta, edge_delta = np.split(delta, [len(self.weights)])
            return TreeModel(
                self.weights + weight_delta,
                self.edges + edge_delta.reshape(self.edges.shape),
            )

        delta, moment1, moment2 = np.zeros((3, self.weights.size + self.edges.size))
        for step in range(1, TRAINING_STEPS + 1):
            node_probs, edge_probs = apply_delta(delta).marginals(
                forest, features, node_types
            )
            data_grad = np.append(
                (states - node_probs) @ features,
                edge_counts - np.tensordot(type_mask, edge_probs, 1),
            )
            gradient = data_grad / len(forest.roots) - l2_penalty * delta
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            delta += (
                _LEARNING_RATE
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
            )
        return apply_delta(delta)
