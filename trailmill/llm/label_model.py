"""A generative label model that combines weak supervision votes into probabilistic labels.

Each voter (labelling function) either fires on a text or abstains. Its vote is conditioned on the
true label and on one parent voter, so correlated voters aren't counted as independent evidence. The
dependencies form a maximum spanning tree over the correlations (after Friedman et al., "Bayesian
Network Classifiers", 1997). The tree and probabilities are fitted to vote pattern counts by
expectation maximisation. Labels are not required, but are used where available.
"""

from dataclasses import dataclass

import numpy as np

# Pseudo-counts that keep estimates away from 0 and 1, and shrink dependencies towards independence.
_PSEUDO_COUNT = 0.5
_INDEPENDENCE_WEIGHT = 5.0

# Sample weight of a labelled text, so that the unlabelled majority doesn't dominate the fit.
_LABEL_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """``fire_rates[label, voter, parent_fired]`` is the probability that a voter fires.

    The voter at the root of the tree is its own parent. ``accuracies`` holds each voter's
    precision: the probability of label 1 given that the voter fires.
    """

    priors: np.ndarray
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        voters = np.arange(len(self.parents))
        rates = self.fire_rates[:, voters, votes[:, self.parents].astype(int)]
        log_lik_0, log_lik_1 = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(log_lik_1 - log_lik_0 + np.log(self.priors[1] / self.priors[0]))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_iterations: int = 100
) -> LabelModel:
    """Fit the model to boolean vote patterns weighted by ``counts``. Unknown ``labels`` are NaN."""
    counts = np.where(np.isnan(labels), counts, _LABEL_WEIGHT * counts)
    posteriors = np.where(votes.any(axis=1), 0.99, 0.01)
    for _ in range(n_iterations):
        posteriors = np.where(np.isnan(labels), posteriors, labels)
        model = _fit_maximum_likelihood(
            votes, np.stack([1 - posteriors, posteriors]) * counts
        )
        posteriors = model.posterior(votes)
    return model


def _fit_maximum_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Run the M-step: estimate the model from the expected counts ``weights[label, row]``."""
    label_counts = weights.sum(axis=1) + 2 * _PSEUDO_COUNT
    fire_counts = weights @ votes + _PSEUDO_COUNT
    marginals = (
        np.stack([label_counts[:, None] - fire_counts, fire_counts], axis=2)
        / label_counts[:, None, None]
    )
    independent_probs = np.einsum("lva,lpb->lvpab", marginals, marginals)

    outcomes = np.stack([~votes, votes], axis=2).astype(float)
    joint_counts = np.einsum("lr,rva,rpb->lvpab", weights, outcomes, outcomes)
    joint_counts += _INDEPENDENCE_WEIGHT * independent_probs
    joint_probs = joint_counts / joint_counts.sum(axis=(3, 4), keepdims=True)
    std_products = np.sqrt(independent_probs[..., 0, 0] * independent_probs[..., 1, 1])
    correlations = (joint_probs - independent_probs)[..., 1, 1] / std_products
    # Redundant voters are correlated under both labels. A correlation under only one label more
    # likely indicates a group of mislabelled texts.
    min_correlations = correlations.min(axis=0).clip(0)
    shrink_factors = (min_correlations / np.maximum(correlations, 1e-12))[
        ..., None, None
    ]
    parents = _maximum_spanning_tree(min_correlations)

    parent_joint = (
        independent_probs + shrink_factors * (joint_probs - independent_probs)
    )[:, np.arange(len(parents)), parents]
    fire_rates = parent_joint[:, :, 1] / parent_joint.sum(axis=2)
    fire_rates[:, 0] = marginals[:, 0, 1:]
    return LabelModel(
        label_counts / label_counts.sum(),
        parents,
        fire_rates,
        fire_counts[1] / fire_counts.sum(axis=0),
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(edge_weights), dtype=int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
