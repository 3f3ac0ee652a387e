"""A generative label model that infers latent labels from the votes of labeling functions (LFs).

Inspired by Ratner et al., "Data Programming" (2016). Given the label, each LF's probability of
voting may depend on one other LF, so that correlated LFs are not double-counted. The dependencies
form a Chow-Liu forest, learned jointly with the probabilities by expectation maximisation. Edges
are added one at a time so that they don't absorb correlation that the label should explain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from assaykit.llm.logistic import sigmoid

_MAX_ITERATIONS, _TOLERANCE = 2000, 1e-6
_SMOOTHING = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A label model parameterized by pairwise vote counts.

    ``joint[y, i, a, j, b]`` is the weighted count of texts with label y where LF i votes a and LF j
    votes b. ``parents`` maps each LF to the LF it depends on, or to itself if there is none.
    ``polarity`` is true for LFs whose vote indicates label 1.
    """

    polarity: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known: np.ndarray,
        polarity: np.ndarray,
    ) -> LabelModel:
        """Fit the model to distinct rows of ``votes``, weighted by their ``counts``.

        ``known`` holds each row's ground-truth label, or NaN if unlabeled. All rows may be
        unlabeled, since the posteriors are initialized by majority vote.
        """
        vote_margin = votes @ np.where(polarity, 1.0, -1.0)
        posterior = np.where(vote_margin > 0, 0.99, 0.01)
        max_edges = 1
        for _ in range(_MAX_ITERATIONS):
            labels = np.where(np.isnan(known), posterior, known)
            joint = np.stack(
                [_compute_pair_weights(votes, counts * p) for p in (1 - labels, labels)]
            )
            model = cls(polarity, joint, _build_dependency_forest(joint, max_edges))
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if counts @ abs(posterior - prev_posterior) <= _TOLERANCE * counts.sum():
                if (
                    np.count_nonzero(model.parents != np.arange(len(polarity)))
                    < max_edges
                ):
                    break
                max_edges += 1
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        states = votes.astype(np.int64)
        pair_counts = self.joint[
            :, lf_indices, states, self.parents, states[:, self.parents]
        ]
        parent_counts = self._alone[:, self.parents, states[:, self.parents]]
        totals = np.where(
            self.parents == lf_indices, self._classes[:, None, None], parent_counts
        )
        likelihoods = (pair_counts + _SMOOTHING) / (totals + 2 * _SMOOTHING)
        log_joint = np.log(self._classes + _SMOOTHING)[:, None] + np.log(
            likelihoods
        ).sum(axis=2)
        return sigmoid(log_joint[1] - log_joint[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated fraction of each LF's votes that are correct."""
        vote_counts = self._alone[:, :, 1] + _SMOOTHING
        return np.where(
            self.polarity, vote_counts[1], vote_counts[0]
        ) / vote_counts.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LF votes after controlling for the label."""
        vote_counts = self._alone[:, :, 1]
        class_counts = np.maximum(self._classes, _SMOOTHING)[:, None, None]
        covariance = (
            self.joint[:, :, 1, :, 1]
            - vote_counts[:, :, None] * vote_counts[:, None] / class_counts
        ).sum(0)
        std = np.sqrt(np.maximum(covariance.diagonal(), _SMOOTHING))
        return covariance / np.outer(std, std)

    @property
    def _alone(self) -> np.ndarray:
        return self.joint[:, :, :, 0].sum(axis=-1)

    @property
    def _classes(self) -> np.ndarray:
        return self._alone[:, 0].sum(axis=-1)


def _compute_pair_weights(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    num_rows, num_lfs = votes.shape
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(num_rows, 2 * num_lfs)
        .astype(np.float64)
    )
    return ((one_hot.T * weights) @ one_hot).reshape(num_lfs, 2, num_lfs, 2)


def _build_dependency_forest(joint: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each LF's parent in a maximum spanning forest, keeping the top ``max_edges`` edges.

    Uses Prim's algorithm over the edges whose log-likelihood gain exceeds the BIC penalty for their
    two parameters.
    """
    tiny = np.finfo(float).tiny
    marginals = joint[:, :, :, 0].sum(axis=-1)
    class_counts = marginals[:, 0].sum(axis=-1)
    independent = np.einsum(
        "yia,yjb,y->yiajb", marginals, marginals, 1 / (class_counts + _SMOOTHING)
    )
    likelihood_gain = (joint * (np.log(joint + tiny) - np.log(independent + tiny))).sum(
        (0, 2, 4)
    )
    edge_scores = likelihood_gain - np.log(class_counts.sum() + 2)

    parents = np.arange(len(edge_scores))
    best_scores = np.zeros(len(edge_scores))
    unvisited = np.ones(len(edge_scores), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_scores, -1))
        unvisited[node] = False
        improved = unvisited & (edge_scores[node] > best_scores)
        parents[improved], best_scores[improved] = node, edge_scores[node, improved]
    pruned = np.argsort(-best_scores, kind="stable")[max_edges:]
    parents[pruned] = pruned
    return parents
