"""Gradient-boosted trees for a yes/no target, with monotonic constraints.

Training works on a bounded sample in one process; the fitted trees are flat numpy arrays that
score many rows at once inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees' nodes in shared arrays.  A leaf points to itself, so every row can take ``depth`` steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The modelled probability of a yes for each row of features."""
        score = np.full(len(rows), self.start)
        index = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[index, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            score += self.value[node]
        return 1 / (1 + np.exp(-score))


def fit_trees(rows: np.ndarray, target: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 32, penalty: float = 5.0) -> Trees:
    """Fit boosted trees.

    ``directions`` has one entry per feature: 1 when a higher value may only raise the probability,
    -1 when it may only lower it, 0 when it is free.  A target with a single value gives no splits.
    """
    share = np.clip(target.mean() if len(target) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(rows) else np.zeros(0) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    nodes: list[list[float]] = []
    roots = []
    score = np.full(len(rows), start)

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        """Add the node for these rows and everything below it; leaf values stay within low and high."""
        at = len(nodes)
        value = float(np.clip(gradient[members].sum() / (weight[members].sum() + penalty), low, high))
        nodes.append([0, np.inf, at, at, rate * value])
        split = best_split(members, low, high) if level < depth else None
        if split is None:
            score[members] += rate * value
            return at
        feature, edge, low_side, high_side = split
        middle = (low_side + high_side) / 2
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}
        goes_left = binned[members, feature] <= edge
        left_bounds, right_bounds = bounds[directions[feature]]
        left = grow(members[goes_left], level + 1, *left_bounds)
        right = grow(members[~goes_left], level + 1, *right_bounds)
        nodes[at] = [feature, edges[feature][edge], left, right, 0.0]
        return at

    def best_split(members: np.ndarray, low: float, high: float) -> tuple[int, int, float, float] | None:
        total, mass = gradient[members].sum(), weight[members].sum()
        best, found = total**2 / (mass + penalty) + 1e-6, None
        for feature, direction in enumerate(directions):
            if not len(edges[feature]):
                continue
            size = len(edges[feature]) + 1
            left = np.bincount(binned[members, feature], gradient[members], size).cumsum()[:-1]
            left_mass = np.bincount(binned[members, feature], weight[members], size).cumsum()[:-1]
            left_value = np.clip(left / (left_mass + penalty), low, high)
            right_value = np.clip((total - left) / (mass - left_mass + penalty), low, high)
            gain = left**2 / (left_mass + penalty) + (total - left) ** 2 / (mass - left_mass + penalty)
            gain[direction * (right_value - left_value) < 0] = -np.inf
            edge = int(gain.argmax())
            if gain[edge] > best:
                best, found = gain[edge], (feature, edge, float(left_value[edge]), float(right_value[edge]))
        return found

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = target - chance, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
    table = np.array(nodes)
    whole = table[:, [0, 2, 3]].astype(np.int64)
    return Trees(whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4], np.array(roots), depth, start)
