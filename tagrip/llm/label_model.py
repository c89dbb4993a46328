"""A generative model of noisy labelling functions (LFs) given a text's latent class (Ratner et al. 2016).

To avoid double-counting correlated LFs, each vote is conditioned on the class and on its parent's
vote in a Chow-Liu tree (Chow and Liu 1968). Expectation maximisation (EM) fits the tree structure
and its parameters to the number of texts with each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

SMOOTHING = 0.05
TOLERANCE = 1e-6
# The tree stabilises within a few EM steps. It is frozen after this many so that the fit converges.
TREE_STEPS = 10


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. ``joint[c, i, j, a, b]`` is P(LF ``i`` votes ``a``, LF ``j`` votes ``b`` | class ``c``)."""

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """The probability of a positive vote for each class and LF."""
        return np.einsum("ciib->ci", self.joint[..., 1, :])

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that a text it flags is toxic."""
        return self.prior[1] * self.rates[1] / (self.prior @ self.rates)

    @property
    def correlations(self) -> np.ndarray:
        """The within-class correlation of each pair of LFs, averaged using the class prior."""
        rates = self.rates
        stddev = np.sqrt(rates * (1 - rates))
        covariance = self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        return np.tensordot(
            self.prior, covariance / (stddev[:, :, None] * stddev[:, None, :]), 1
        )

    def log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each class and row of votes."""
        vote_indices = votes.astype(np.intp)
        children = np.arange(1, len(self.parents))
        parent_joint = self.joint[:, children, self.parents[1:]]
        log_conditionals = np.log(
            parent_joint / parent_joint.sum(axis=2, keepdims=True)
        )
        root_log_probs = np.log(self.prior[:, None] * self.joint[:, 0, 0].sum(axis=2))[
            :, vote_indices[:, 0]
        ]
        return root_log_probs + log_conditionals[
            :, children - 1, vote_indices[:, 1:], vote_indices[:, self.parents[1:]]
        ].sum(axis=2)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each row of votes."""
        log_clean, log_toxic = self.log_likelihoods(votes)
        return np.exp(log_toxic - np.logaddexp(log_clean, log_toxic))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by EM to vote patterns weighted by ``counts``. ``labels`` is 0, 1, or NaN if unlabelled."""
    is_labelled = ~np.isnan(labels)
    toxic_probs = np.where(is_labelled, labels, votes.sum(axis=1) > 2)
    # If both classes have labels, they give a better initialisation than thresholding the vote count.
    weights = counts * is_labelled if len(set(labels[is_labelled])) == 2 else counts
    parents = None
    prev_log_likelihood = -np.inf
    step = 0
    while True:
        model = _m_step(
            votes,
            weights * np.array([1 - toxic_probs, toxic_probs]),
            parents if step >= TREE_STEPS else None,
        )
        toxic_probs = np.where(is_labelled, labels, model.posterior(votes))
        weights = counts
        log_joint = model.log_likelihoods(votes)
        log_likelihood = counts @ np.where(
            is_labelled,
            np.where(labels == 1, log_joint[1], log_joint[0]),
            np.logaddexp(*log_joint),
        )
        if (
            step > TREE_STEPS
            and log_likelihood - prev_log_likelihood <= TOLERANCE * counts.sum()
        ):
            return model
        parents = model.parents
        prev_log_likelihood = log_likelihood
        step = step + 1


def _m_step(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray | None
) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * num_lfs).astype(float)
    )
    cooccurrences = np.array(
        [one_hot.T @ (one_hot * class_weights[:, None]) for class_weights in weights]
    )
    totals = weights.sum(axis=1) + 4 * SMOOTHING
    joint = (
        cooccurrences.reshape(2, num_lfs, 2, num_lfs, 2).swapaxes(2, 3) + SMOOTHING
    ) / totals[:, None, None, None, None]
    prior = totals / totals.sum()
    if parents is None:
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        parents = _max_spanning_tree(
            np.einsum("c,cijab->ij", prior, joint * np.log(joint / marginal_product))
        )
    return LabelModel(prior, joint, parents)


def _max_spanning_tree(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of mutual information, using Prim's algorithm from LF 0."""
    parents = np.zeros(len(mutual_info), np.intp)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
