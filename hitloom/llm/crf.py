"""A pairwise conditional random field, with inference and training by loopy belief propagation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BP_ITERATIONS = 6
_DAMPING = 0.25
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class Graph:
    """The nodes and edges of a batch of documents.

    Attributes:
        features: The feature indices of each node, with shape [node, feature].
        edges: For each edge type, the node indices of the endpoints, with shape [endpoint, edge].
    """

    features: np.ndarray
    edges: Sequence[np.ndarray]


@dataclass(frozen=True)
class ConditionalRandomField:
    """A CRF's log potentials: `unary` has shape [label, feature] and `pairwise` [edge type, label, label]."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        label_count: int,
        feature_count: int,
        steps: int = 60,
        l2: float = 0.3,
    ) -> ConditionalRandomField:
        """Maximize the conditional likelihood with AdaGrad, using beliefs to approximate the marginals."""
        model = cls(
            np.zeros((label_count, feature_count)),
            np.zeros((len(graph.edges), label_count, label_count)),
        )
        one_hot = np.eye(label_count)[:, labels]
        observed_pairs = np.array(
            [one_hot[:, src] @ one_hot[:, dst].T for src, dst in graph.edges]
        )
        squared_grad_sums = [
            np.full_like(model.unary, 1e-6),
            np.full_like(model.pairwise, 1e-6),
        ]
        for _ in range(steps):
            beliefs, cavities = model._propagate(graph)
            residuals = (one_hot - beliefs).repeat(graph.features.shape[1], axis=1)
            gradients = (
                _sum_by_group(graph.features.ravel(), residuals, feature_count),
                observed_pairs
                - list(map(_sum_pairwise_beliefs, np.exp(model.pairwise), cavities)),
            )
            for weights, gradient, squared_grad_sum in zip(
                (model.unary, model.pairwise), gradients, squared_grad_sums
            ):
                gradient -= l2 * weights
                squared_grad_sum += gradient**2
                weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return approximate marginals with shape [label, node]. They are exact if the graph is a shallow tree."""
        return self._propagate(graph)[0]

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run sum-product message passing, updating all edges in parallel.

        Returns the beliefs and, for each edge type, the cavity distributions with shape
        [label, endpoint, edge]: each endpoint's belief excluding the message along that edge.
        """
        unary_scores = self.unary[:, graph.features.T].sum(axis=1).astype(np.float32)
        potentials = np.exp(self.pairwise).astype(np.float32)
        messages = [
            np.zeros((len(unary_scores), *endpoints.shape), np.float32)
            for endpoints in graph.edges
        ]
        receivers = np.concatenate([endpoints.ravel() for endpoints in graph.edges])
        logits = unary_scores
        for _ in range(_BP_ITERATIONS):
            cavities = [
                _softmax(logits.take(endpoints, axis=1) - message)
                for endpoints, message in zip(graph.edges, messages)
            ]
            for potential, cavity, message in zip(potentials, cavities, messages):
                new_message = np.stack(
                    [potential @ cavity[:, 1], potential.T @ cavity[:, 0]], axis=1
                )
                message += (1 - _DAMPING) * (
                    np.log(new_message / new_message.max(axis=0)) - message
                )
            incoming = np.hstack(
                [message.reshape(len(unary_scores), -1) for message in messages]
            )
            logits = unary_scores + _sum_by_group(
                receivers, incoming, unary_scores.shape[1]
            ).astype(np.float32)
        return _softmax(logits), cavities


def _sum_pairwise_beliefs(potential: np.ndarray, cavity: np.ndarray) -> np.ndarray:
    """Sum the beliefs for each label pair over all edges of one type."""
    src, dst = cavity[:, 0], cavity[:, 1]
    return potential * (src / (src * (potential @ dst)).sum(axis=0) @ dst.T)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    return weights / weights.sum(axis=0)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    return np.array(
        [np.bincount(group_ids, row, group_count) for row in values], np.float64
    )
