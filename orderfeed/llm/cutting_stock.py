"""The cutting-stock problem over a histogram of lengths, by column generation."""

from __future__ import annotations

import numpy as np

GAP = 0.001


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity: an unbounded knapsack by dynamic programming."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fit = np.searchsorted(sizes, room, "right")
        if fit:
            with_size = values[:fit] + value[room - sizes[:fit]]
            best = int(with_size.argmax())
            if with_size[best] > value[room] + 1e-12:
                value[room], choice[room] = with_size[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], pattern


def relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, in fractions: the linear program's solution.

    A basis of as many patterns as sizes is improved one pattern at a time. The
    knapsack prices all patterns at once. It ends within GAP of the fewest
    sequences: when no pattern can save more, or when so little is padding.
    """
    full = sizes @ demand / capacity
    often = capacity // sizes
    patterns, inverse = np.diag(often).astype(float), np.diag(1 / often)
    while True:
        use = inverse @ demand
        if use.sum() <= (1 + GAP) * full:
            return patterns, np.maximum(use, 0)
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + GAP:
            return patterns, np.maximum(use, 0)
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row


def solve(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: pieces}) with whole numbers of copies that use up the histogram exactly.

    The linear program's fractions are rounded down. What is left, at most about
    one sequence for each size, is filled pattern by pattern, largest piece first.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), dtype=int)
    if not len(sizes):
        return []
    left = np.array([histogram[s] for s in sizes], dtype=np.int64)
    patterns, use = relaxed(sizes, left.astype(float), capacity)
    chosen = []
    for i in np.argsort(-use):
        pattern = patterns[:, i].astype(np.int64)
        held = pattern > 0
        copies = int(min(np.floor(use[i] + 1e-6), (left[held] // pattern[held]).min()))
        if copies > 0:
            left -= copies * pattern
            chosen.append((pattern, copies))
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in range(len(sizes) - 1, -1, -1):
            take = min(left[i], room // sizes[i])
            pattern[i], room = take, room - take * sizes[i]
        copies = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left -= copies * pattern
        chosen.append((pattern, copies))
    return [({int(s): int(n) for s, n in zip(sizes, pattern) if n}, copies) for pattern, copies in chosen]
