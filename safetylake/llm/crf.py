"""A pairwise conditional random field on any graph, with loopy belief propagation for inference and training."""

from typing import NamedTuple

import numpy as np

# Use a fixed iteration count so that a document's result does not depend on other documents in the same graph.
SWEEPS = 8


class Graph(NamedTuple):
    """A graph with weighted node features and edges from ``left`` to ``right`` nodes.

    An edge's log potential is its strength times the sum of two terms: the agreement weight for its kind, if the
    labels are equal, and the transition weight for the label pair, if ``is_chain`` is set.
    """

    features: np.ndarray
    values: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kinds: np.ndarray
    is_chain: np.ndarray
    strengths: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


class Crf(NamedTuple):
    """CRF weights per (label, feature), per pair of adjacent labels and per edge kind. Labels are always axis 0."""

    emissions: np.ndarray
    transitions: np.ndarray
    agreements: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Estimate the marginal probability of each label at each node."""
        return self._propagate(graph, self._potentials(graph))[0]

    def _potentials(self, graph: Graph) -> np.ndarray:
        same_label = np.eye(len(self.transitions))[:, :, None]
        scores = (
            same_label * self.agreements[graph.kinds]
            + self.transitions[:, :, None] * graph.is_chain
        )
        return np.exp(scores * graph.strengths)

    def _propagate(
        self, graph: Graph, potentials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node beliefs and, for each edge, its left and right node beliefs excluding its own message."""
        unary_scores = (self.emissions[:, graph.features] * graph.values).sum(axis=1)
        beliefs = unary_scores
        to_left = to_right = np.zeros((len(unary_scores), len(graph.left)))
        receivers = np.concatenate([graph.left, graph.right])
        for _ in range(SWEEPS):
            from_left = _softmax(beliefs[:, graph.left] - to_left)
            from_right = _softmax(beliefs[:, graph.right] - to_right)
            to_right = np.log(np.einsum("le,lre->re", from_left, potentials))
            to_left = np.log(np.einsum("re,lre->le", from_right, potentials))
            messages = np.concatenate([to_left, to_right], axis=1)
            beliefs = unary_scores + np.stack(
                [
                    np.bincount(receivers, message, unary_scores.shape[1])
                    for message in messages
                ]
            )
        return _softmax(beliefs), from_left, from_right

    def _gradient(self, graph: Graph, labels: np.ndarray) -> "Crf":
        """Compute the gradient as observed minus expected counts, using beliefs to approximate the marginals."""
        potentials = self._potentials(graph)
        beliefs, from_left, from_right = self._propagate(graph, potentials)
        pair_beliefs = from_left[:, None] * potentials * from_right
        observed_pairs = labels[:, None, graph.left] * labels[:, graph.right]
        grad_pairs = (
            observed_pairs - pair_beliefs / pair_beliefs.sum(axis=(0, 1))
        ) * graph.strengths
        grad_emissions = (
            np.bincount(
                graph.features.ravel(),
                (graph.values * residual).ravel(),
                self.emissions.shape[1],
            )
            for residual in labels - beliefs
        )
        grad_agreements = np.bincount(
            graph.kinds, grad_pairs.trace(), len(self.agreements)
        )
        return self._make(
            [
                np.stack(list(grad_emissions)),
                grad_pairs @ graph.is_chain,
                grad_agreements,
            ]
        )

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        n_features: int,
        n_kinds: int,
        steps: int = 200,
        l2_penalty: float = 0.05,
    ) -> "Crf":
        """Maximise the L2-regularised conditional log-likelihood of the one-hot ``labels`` using AdaGrad."""
        model = cls(
            np.zeros((len(labels), n_features)),
            np.zeros((len(labels), len(labels))),
            np.zeros(n_kinds),
        )
        accumulators = [np.full_like(weights, 1e-3) for weights in model]
        for _ in range(steps):
            for weights, grad, accumulator in zip(
                model, model._gradient(graph, labels), accumulators, strict=True
            ):
                regularised_grad = grad - l2_penalty * weights
                accumulator += regularised_grad**2
                weights += 0.5 * regularised_grad / np.sqrt(accumulator)
        return model
