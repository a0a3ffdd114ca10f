"""Brute-force reference implementations of the metrics and models, written directly from their definitions."""

from decimal import Decimal, localcontext
from itertools import combinations
from math import comb

import numpy as np


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def auc_by_ranks(labels, scores) -> float:
    """Compute `auc` from ranks, for inputs too large for pairwise comparison."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    negative_scores = np.sort(scores[labels == 0])
    ranks = (
        sum(
            np.searchsorted(negative_scores, scores[labels == 1], side)
            for side in ("left", "right")
        )
        / 2
    )
    return ranks.mean() / len(negative_scores)


def count_concordance_pairs(durations, events, risks) -> tuple[int, int, int]:
    """Return the counts of comparable, concordant and tied pairs."""
    durations = np.asarray(durations)
    events = np.asarray(events)
    risks = np.round(np.asarray(risks), 8)
    survives_longer = (durations > durations[:, None]) | (
        (durations == durations[:, None]) & ~events
    )
    comparable = events[:, None] & survives_longer
    return (
        comparable.sum(),
        (comparable & (risks[:, None] > risks)).sum(),
        (comparable & (risks[:, None] == risks)).sum(),
    )


def concordance(durations, events, risks) -> float:
    comparable, concordant, tied = count_concordance_pairs(durations, events, risks)
    return (concordant + tied / 2) / comparable


def mean_dynamic_auc(train, test, weeks) -> float:
    """Average the weekly cumulative/dynamic AUCs, weighted by the drops in the test survival curve.

    Cases use inverse probability of censoring weights (IPCW).
    """

    def kaplan_meier(riders, horizon: int, event_flag: bool) -> float:
        survival = 1.0
        for time in np.unique(
            riders.duration[(riders.duration <= horizon) & (riders.event == event_flag)]
        ):
            at_time = riders.duration == time
            at_risk = (riders.duration > time) | at_time & (event_flag | ~riders.event)
            survival *= (
                1 - (at_time & (riders.event == event_flag)).sum() / at_risk.sum()
            )
        return survival

    ipcw = test.duration[test.event].map(
        lambda time: 1 / (kaplan_meier(train, time, False) or np.inf)
    )
    aucs, survival_drops = [], []
    for prev_week, week in zip([-1, *weeks], weeks):
        cases = test[test.event & (test.duration <= week)]
        controls = test[test.duration > week]
        if len(cases) and len(controls):
            pair_signs = np.sign(
                cases.risk.round(8).to_numpy()[:, None]
                - controls.risk.round(8).to_numpy()
            )
            aucs.append(
                np.average((pair_signs.mean(axis=1) + 1) / 2, weights=ipcw[cases.index])
            )
            survival_drops.append(
                kaplan_meier(test, prev_week, True) - kaplan_meier(test, week, True)
            )
    return np.average(aucs, weights=survival_drops)


def fit_logistic_regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return the weights followed by the intercept.

    The objective is the summed log loss plus half the sum of squared weights.
    """
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1]), 0)
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design + np.diag(penalty)
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + penalty * weights)
    return weights


def cox_likelihood(
    x, durations, events, beta, efron: bool
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the partial log-likelihood, its gradient and the observed information matrix."""
    risk = np.exp(x @ beta)
    log_likelihood = (x[events] @ beta).sum()
    gradient = x[events].sum(axis=0)
    information = 0
    for time in np.unique(durations[events]):
        tied = events & (durations == time)
        for tie_idx in range(tied.sum()):
            weight = risk * ((durations >= time) - efron * tied * tie_idx / tied.sum())
            mean = weight @ x / weight.sum()
            log_likelihood -= np.log(weight.sum())
            gradient = gradient - mean
            information = (
                information + (x - mean).T * weight @ (x - mean) / weight.sum()
            )
    return log_likelihood, gradient, information


def precise_cox_step(x, durations, events, beta) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Newton step and standard errors at `beta`, using Efron's tie correction and 80-digit precision."""
    to_decimal = np.vectorize(Decimal)
    with localcontext(prec=80):
        x, n_features = to_decimal(x), len(beta)
        risk = np.exp(x @ to_decimal(beta))
        design = np.column_stack([to_decimal(np.ones(len(x))), x])
        gradient, information, risk_set_moments = x[events].sum(axis=0), 0, 0
        for time in np.unique(durations)[::-1]:
            at_time, tied = durations == time, events & (durations == time)
            risk_set_moments = (
                risk_set_moments + design[at_time].T * risk[at_time] @ design[at_time]
            )
            for tie_idx in range(n_tied := int(tied.sum())):
                moments = (
                    risk_set_moments
                    - design[tied].T * risk[tied] @ design[tied] * tie_idx / n_tied
                )
                moments = moments / moments[0, 0]
                gradient = gradient - moments[0, 1:]
                information = (
                    information
                    + moments[1:, 1:]
                    - np.outer(moments[0, 1:], moments[0, 1:])
                )
        augmented = np.column_stack(
            [information, to_decimal(np.eye(n_features)), gradient]
        )
        for pivot in range(n_features):
            pivot_row = augmented[pivot] / augmented[pivot, pivot]
            augmented = augmented - np.outer(augmented[:, pivot], pivot_row)
            augmented[pivot] = pivot_row
    return augmented[:, -1].astype(float), np.sqrt(
        augmented[:, n_features:-1].diagonal().astype(float)
    )


def fit_elastic_net_cox(
    x, durations, events, alpha: float, l1_ratio: float
) -> np.ndarray:
    """Fit an elastic-net Cox model by proximal gradient descent. Covariates must be standardised."""
    at_risk = durations >= durations[events, None]
    beta = np.zeros(x.shape[1])
    for _ in range(600):
        weights = at_risk * np.exp(x @ beta)
        gradient = (x[events] - weights @ x / weights.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
        updated_beta = beta + 0.5 * (gradient / len(x) - alpha * (1 - l1_ratio) * beta)
        beta = np.sign(updated_beta) * np.maximum(
            np.abs(updated_beta) - 0.5 * alpha * l1_ratio, 0
        )
    return beta


def boosted_margins(
    splits: np.ndarray, y: np.ndarray, settings, n_trees: int
) -> np.ndarray:
    """Return the margins from greedy second-order gradient boosting without row subsampling.

    `splits[s, row]` is true if candidate split s assigns the row to the left child.
    """
    margin = np.zeros(len(y))
    max_step = settings.max_delta_step or np.inf

    def leaf_weight(g, h):
        return np.clip(-g / (h + settings.leaf_penalty), -max_step, max_step)

    def leaf_gain(g, h):
        return -(
            2 * g * leaf_weight(g, h)
            + (h + settings.leaf_penalty) * leaf_weight(g, h) ** 2
        )

    def grow_tree(row_mask, g, h, depth):
        left = splits & row_mask
        right = ~splits & row_mask
        gain = (
            leaf_gain(left @ g, left @ h)
            + leaf_gain(right @ g, right @ h)
            - leaf_gain(row_mask @ g, row_mask @ h)
        )
        gain[np.minimum(left @ h, right @ h) < settings.min_child_weight] = -np.inf
        if depth == settings.max_depth or gain.max() <= settings.gamma:
            margin[row_mask] += settings.eta * leaf_weight(row_mask @ g, row_mask @ h)
        else:
            grow_tree(left[gain.argmax()], g, h, depth + 1)
            grow_tree(right[gain.argmax()], g, h, depth + 1)

    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        grow_tree(np.ones(len(y), dtype=bool), p - y, p * (1 - p), 0)
    return margin


def shapley_values(
    nodes, features: list[str], x: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the base value and per-row Shapley values by enumerating every feature subset.

    `x` holds the training rows.
    """

    def expected_value(tree, node_id, row_mask, subset):
        node = tree[node_id]
        if node.left == node_id:
            return np.full(len(x), node.value)
        left = (x[:, node.column] >= node.low) & (x[:, node.column] <= node.high)
        left_weight = left if node.feature in subset else left[row_mask].mean()
        child_values = expected_value(
            tree, node.left, row_mask & left, subset
        ), expected_value(tree, node.right, row_mask & ~left, subset)
        return left_weight * child_values[0] + (1 - left_weight) * child_values[1]

    trees = [list(tree.itertuples()) for _, tree in nodes.groupby("tree")]
    n_features = len(features)
    subsets = [
        frozenset(subset)
        for length in range(n_features + 1)
        for subset in combinations(features, length)
    ]
    payoffs = {
        subset: sum(
            expected_value(tree, 0, np.ones(len(x), bool), subset) for tree in trees
        )
        for subset in subsets
    }
    values = np.zeros((len(x), n_features))
    for subset in subsets[:-1]:
        for i, feature in enumerate(features):
            values[:, i] += (payoffs[subset | {feature}] - payoffs[subset]) / (
                n_features * comb(n_features - 1, len(subset))
            )
    return payoffs[frozenset()][0], values


def fit_isotonic_regression(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their fitted values, using the max-min formula over all interval means."""
    distinct_scores, index = np.unique(scores, return_inverse=True)
    cum_counts, cum_positives = (
        np.append(0, np.bincount(index, weights).cumsum()) for weights in (None, labels)
    )
    fitted = np.zeros(len(distinct_scores))
    for start in range(len(distinct_scores)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return distinct_scores, fitted


def schoenfeld_residuals(x, durations, events, beta) -> np.ndarray:
    """Return each event's observed minus expected covariates, using Efron's tie correction."""
    risk = np.exp(x @ beta)
    expected = np.zeros_like(x)
    for time in np.unique(durations[events]):
        tied = events & (durations == time)
        weights = [
            risk * ((durations >= time) - tied * tie_idx / tied.sum())
            for tie_idx in range(tied.sum())
        ]
        expected[tied] = np.mean(
            [weight @ x / weight.sum() for weight in weights], axis=0
        )
    return (x - expected)[events]
