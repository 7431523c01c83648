"""A generalised additive model with pairwise interactions, learned by boosting shallow trees in turn."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32
PAIR_BINS = 8
RATE = 0.15
SMOOTH = 5.0


def _leaves(gradient: np.ndarray, weight: np.ndarray, splits: int = 2) -> np.ndarray:
    """A tree over ordered bins: the best cuts one after another, and each leaf's Newton step."""
    cuts = [0, len(gradient)]
    g, h = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    value = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + SMOOTH)
    for _ in range(splits):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gains = value(a, at) + value(at, b) - value(a, b)
                i = int(gains.argmax())
                best = max(best, (float(gains[i]), int(at[i])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + SMOOTH)
    return step


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree over two features: one cut in each, with a step for each of the four parts; and its gain."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    part = lambda x: (x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1], x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + x[:-1, :-1])
    gs, hs = part(g), part(h)
    gains = sum(a**2 / (b + SMOOTH) for a, b in zip(gs, hs))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = [float(a[i, j] / (b[i, j] + SMOOTH)) for a, b in zip(gs, hs)]
    step = np.empty_like(gradient)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = values
    return float(gains[i, j]), step


@dataclass
class AdditiveTrees:
    """Lookup tables: one for each feature and one for each chosen pair of features."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def _bins(self, rows: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(edges)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row: the sum of its bins' values, through the logistic function."""
        total = np.full(len(rows), self.start)
        for table, at in zip(self.tables, self._bins(rows, self.edges)):
            total += table[at]
        coarse = self._bins(rows, self.coarse)
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6) -> AdditiveTrees:
    """Fit by cyclic boosting: every round adds one small tree to each feature's table, then likewise for pairs.

    The pairs are those in which a tree over both features gains most once the
    single features are fitted. Without labels of both kinds the score is constant.
    """
    mean = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveTrees(float(np.log(mean / (1 - mean))))
    if not 0 < labels.sum() < len(labels):
        return model
    quantiles = lambda n: [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, n + 1)[1:-1])) for i in range(rows.shape[1])]
    model.edges, model.coarse = quantiles(BINS), quantiles(PAIR_BINS)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine, coarse = model._bins(rows, model.edges), model._bins(rows, model.coarse)
    total = np.full(len(rows), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for table, at in zip(model.tables, fine):
            gradient, weight = slopes()
            step = RATE * _leaves(np.bincount(at, gradient, len(table)), np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    def tree(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        cell, (gradient, weight) = coarse[i] * shape[1] + coarse[j], slopes()
        sums = [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (gradient, weight)]
        return *_quadrants(*sums), cell

    able = [i for i, e in enumerate(model.coarse) if len(e)]
    ranked = sorted(((i, j) for i in able for j in able if i < j), key=lambda p: -tree(*p)[0])
    for pair in ranked[:pairs]:
        model.pairs[pair] = np.zeros((len(model.coarse[pair[0]]) + 1, len(model.coarse[pair[1]]) + 1))
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            _, step, cell = tree(*pair)
            table += RATE * step
            total += RATE * step.ravel()[cell]
    return model
