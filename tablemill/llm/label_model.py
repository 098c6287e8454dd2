"""A generative label model that converts noisy votes into probabilities of the latent label.

Each labelling function (LF) is conditioned on the label and on one parent LF, so correlated LFs are
not double-counted. The dependencies form the tree that maximises conditional mutual information
(Chow and Liu, 1968). The tree and the probabilities are learned by expectation-maximisation.
"""

from dataclasses import dataclass

import numpy as np

from tablemill.llm.additive_model import sigmoid

_PSEUDO_COUNT = 0.05
_MAX_ITER = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A model defined by the prior of label 1, each LF's parent and pairwise joint distributions.

    ``joint[label, i, j, a, b]`` is the probability that LF i votes a and LF j votes b, given the
    label. LF 0 is the root of the tree.
    """

    prior: float
    parents: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        initial_labels: np.ndarray,
        is_labelled: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to rows of boolean ``votes``, weighted by their ``counts``.

        Fitting starts from ``initial_labels``. Those marked by ``is_labelled`` are ground truth and
        stay fixed.
        """
        posterior = initial_labels = initial_labels.astype(float)
        for _ in range(_MAX_ITER):
            model = cls._from_weights(
                votes, counts * np.stack([1 - posterior, posterior])
            )
            previous = posterior
            posterior = np.where(is_labelled, initial_labels, model.posterior(votes))
            if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        vote_indices = votes.astype(np.intp)
        lf_indices = np.arange(len(self.parents))
        conditionals = self.joint / self.joint.sum(axis=3, keepdims=True)
        likelihoods = conditionals[
            :, lf_indices, self.parents, vote_indices, vote_indices[:, self.parents]
        ]
        likelihoods[:, :, 0] = self._marginals()[:, 0, vote_indices[:, 0]]
        log_likelihood_0, log_likelihood_1 = np.log(likelihoods).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )

    def accuracies(self) -> np.ndarray:
        """Estimate each LF's accuracy against the latent label."""
        negative, positive = self._marginals()
        return (1 - self.prior) * negative[:, 0] + self.prior * positive[:, 1]

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs after controlling for the label."""
        vote_rates = self._marginals()[:, :, 1]
        class_covariances = (
            self.joint[:, :, :, 1, 1] - vote_rates[:, :, None] * vote_rates[:, None, :]
        )
        covariances = np.tensordot([1 - self.prior, self.prior], class_covariances, 1)
        std_devs = np.sqrt(
            np.dot([1 - self.prior, self.prior], vote_rates * (1 - vote_rates))
        )
        return covariances / np.outer(std_devs, std_devs)

    def _marginals(self) -> np.ndarray:
        return self.joint[:, :, 0].sum(axis=3)

    @classmethod
    def _from_weights(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Fit the maximum-likelihood model given each row's weights for the two labels (M-step)."""
        one_hot = np.stack([~votes, votes], axis=2).astype(float)
        joint = np.einsum("lr,ria,rjb->lijab", weights, one_hot, one_hot, optimize=True)
        joint += _PSEUDO_COUNT
        totals = joint.sum(axis=(3, 4), keepdims=True)
        joint /= totals
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = (totals * joint * np.log(joint / marginal_product)).sum(
            axis=(0, 3, 4)
        )
        prior = (weights[1].sum() + _PSEUDO_COUNT) / (weights.sum() + 1)
        return cls(float(prior), _maximum_spanning_tree(mutual_info), joint)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm from node 0)."""
    nodes = np.arange(len(edge_weights))
    parents = np.zeros_like(nodes)
    in_tree = nodes == 0
    while not in_tree.all():
        best_weights = edge_weights[nodes, parents]
        node = np.where(in_tree, -np.inf, best_weights).argmax()
        in_tree[node] = True
        parents[~in_tree & (edge_weights[node] > best_weights)] = node
    return parents
