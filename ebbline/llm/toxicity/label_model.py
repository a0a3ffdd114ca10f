"""A generative model of labeling function (LF) votes, conditioned on a text's latent label.

Each LF depends on the label, which models its accuracy, and on at most one other LF, which models their correlation.
The dependencies form the tree that maximises conditional mutual information (Chow and Liu, 1968), so correlated LFs
are not double-counted. Expectation maximisation (EM) needs only the count of each vote pattern.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Priors, weighted by a pseudo-count of `PRIOR_TEXTS`: 10% of texts are toxic, and an LF fires on 30% of the texts in
# its target class and almost never on the other class.
PRIOR_TEXTS = 2.0
PRIOR_TOXIC_SHARE = 0.1
PRIOR_RATES = {"own side": 0.3, "other side": 0.002}
# EM has converged when every vote pattern's posterior changes by less than this.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    toxic_share: float
    # Index of each LF's parent in the dependency tree, or -1 if it has none.
    parents: np.ndarray
    # Vote probability, indexed by LF, label and the parent's vote.
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        predicts_toxic: Sequence[bool],
    ) -> "LabelModel":
        """Fit the model from vote patterns, their text `counts` and their `labels` (NaN where unknown).

        Assuming independent LFs can mistake correlation for label signal, so EM is also initialised from a tree of
        their unconditional correlations. Each initialisation is fitted, then refitted with a re-estimated tree.
        """
        polarities = np.array(predicts_toxic, bool)
        prior = np.where(
            polarities[:, None] == [False, True],
            PRIOR_RATES["own side"],
            PRIOR_RATES["other side"],
        )
        prior_model = cls(
            PRIOR_TOXIC_SHARE,
            np.full(len(polarities), -1),
            np.stack([prior, prior], axis=2),
        )
        label_mask = np.where(labels[:, None] == [1, 0], -np.inf, 0)

        def e_step(model: LabelModel) -> np.ndarray:
            log_joint = model._log_joint(votes) + label_mask
            return np.exp(log_joint - np.logaddexp(*log_joint.T)[:, None])

        def run_em(model: LabelModel, parents: np.ndarray) -> LabelModel:
            posteriors = e_step(model)
            while True:
                model = cls._likeliest(
                    votes, counts[:, None] * posteriors, parents, prior
                )
                previous_posteriors = posteriors
                posteriors = e_step(model)
                if np.abs(posteriors - previous_posteriors).max(initial=0) < TOLERANCE:
                    return model

        def penalised_log_likelihood(model: LabelModel) -> float:
            log_likelihood = counts @ np.logaddexp(
                *(model._log_joint(votes) + label_mask).T
            )
            return log_likelihood - (model.parents >= 0).sum() * _edge_cost(counts)

        initial_models = [
            run_em(prior_model, tree)
            for tree in (
                prior_model.parents,
                _fit_dependency_tree(votes, counts[:, None]),
            )
        ]
        refitted_models = [
            run_em(model, _fit_dependency_tree(votes, counts[:, None] * e_step(model)))
            for model in initial_models
        ]
        return max(refitted_models, key=penalised_log_likelihood)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote pattern."""
        log_non_toxic, log_toxic = self._log_joint(votes).T
        return np.exp(log_toxic - np.logaddexp(log_non_toxic, log_toxic))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each vote pattern and label."""
        rates = self.rates[
            np.arange(len(self.rates)), :, _parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes[:, :, None], rates, 1 - rates)).sum(
            axis=1
        )
        return log_likelihood + np.log([1 - self.toxic_share, self.toxic_share])

    @classmethod
    def _likeliest(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        parents: np.ndarray,
        prior: np.ndarray,
    ) -> "LabelModel":
        """Run the M-step: estimate the parameters from the expected text counts per vote pattern and label."""
        parent_votes = _parent_votes(votes, parents)
        rates = [
            ((votes * parent_mask).T @ weights + PRIOR_TEXTS * prior)
            / (parent_mask.T @ weights + PRIOR_TEXTS)
            for parent_mask in (1 - parent_votes, parent_votes)
        ]
        toxic_share = (weights[:, 1].sum() + PRIOR_TEXTS * PRIOR_TOXIC_SHARE) / (
            weights.sum() + PRIOR_TEXTS
        )
        return cls(toxic_share, parents, np.stack(rates, axis=2))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _edge_cost(counts: np.ndarray) -> float:
    """Return the Bayesian information criterion (BIC) log-likelihood penalty for a dependency's two parameters."""
    return np.log(counts.sum() + 2)


def _fit_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of the edges whose gain exceeds the BIC penalty."""
    gain = np.zeros((votes.shape[1],) * 2)
    for counts in weights.T:
        for left in (votes, 1 - votes):
            for right in (votes, 1 - votes):
                joint_counts = (left.T * counts) @ right
                marginal_product = np.outer(counts @ left, counts @ right)
                ratio = np.divide(
                    joint_counts * counts.sum(),
                    marginal_product,
                    out=np.ones_like(gain),
                    where=joint_counts > 1e-9,
                )
                gain += joint_counts * np.log(ratio)
    parents = np.full(len(gain), -1)
    best_gain = np.full(len(gain), _edge_cost(weights))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gain, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    return parents
