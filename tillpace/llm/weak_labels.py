"""A generative model of voters' accuracies and correlations, and a linear classifier."""

from __future__ import annotations

import numpy as np


def _tree(votes: np.ndarray, weight: np.ndarray) -> list[int]:
    """Each voter's parent in the tree of strongest dependence within the classes."""
    m = votes.shape[1]
    strength = np.zeros((m, m))
    for w in weight.T:
        total = w.sum()
        for i in range(m):
            for j in range(i):
                for a in (0, 1):
                    for b in (0, 1):
                        both = w[(votes[:, i] == a) & (votes[:, j] == b)].sum() / total
                        alone = w[votes[:, i] == a].sum() * w[votes[:, j] == b].sum() / total**2
                        if both > 0:
                            strength[i, j] += total * both * np.log(both / alone)
    strength += strength.T
    parent, open_ = [-1] * m, set(range(1, m))
    best = {i: 0 for i in open_}
    while open_:
        i = max(open_, key=lambda x: (strength[x, best[x]], -x))
        parent[i] = best[i]
        open_.remove(i)
        best |= {x: i for x in open_ if strength[x, i] > strength[x, best[x]]}
    return parent


def fit_label_model(votes: np.ndarray, unlabelled: np.ndarray, negative: np.ndarray, positive: np.ndarray, first: np.ndarray, rounds: int = 30) -> np.ndarray:
    """P(positive | votes) for each distinct row of 0/1 ``votes``, from counts of its items.

    ``first`` is the guess to start from where labels are missing.

    Expectation-maximisation: a voter's accuracy and its correlation with its parent are
    the class's frequencies of its vote given the parent's. Known labels stay as they are.
    """
    posterior = (positive + first) / (positive + negative + 1)
    for _ in range(rounds):
        weight = np.stack([negative + unlabelled * (1 - posterior), positive + unlabelled * posterior], axis=1) + 1e-6
        parent = _tree(votes, weight)
        log = np.log(weight.sum(axis=0) / weight.sum())[None, :].repeat(len(votes), 0)
        for i, up in enumerate(parent):
            above = votes[:, up] if up >= 0 else np.zeros(len(votes), int)
            for a in (0, 1):
                own = above == a
                fired = (weight[own] * votes[own, i][:, None]).sum(axis=0)
                p = (fired + 0.05) / (weight[own].sum(axis=0) + 0.1)
                log[own] += np.log(np.where(votes[own, i][:, None] == 1, p, 1 - p))
        posterior = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -30, 30)))
    return posterior


def fit_classifier(x: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 0.05, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the last being the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (target - p)) - ridge * w
        step = np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w += np.clip(step, -2, 2)
    return w
