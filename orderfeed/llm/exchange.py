"""Exchange clustering of words into classes from counts of neighbouring words."""

from __future__ import annotations

import numpy as np

SWEEPS = 12


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def information(joint: np.ndarray) -> float:
    """What the class before a word tells about the word's own, summed over all pairs; exchange makes it large."""
    return float(_xlogx(joint).sum() - _xlogx(joint.sum(0)).sum() - _xlogx(joint.sum(1)).sum() + _xlogx(joint.sum()))


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class of each word, so that a class bigram model gives the text a high likelihood.

    ``pairs[a, b]`` counts word a before word b; the last row and column stand for
    all other words, which keep a class of their own, number ``classes``. Each word
    in turn moves to the class that gains most, until no word moves.
    """
    words = len(pairs) - 1
    of = np.append(np.arange(words) % classes, classes)
    member = np.eye(classes + 1)[of]
    after, before = pairs @ member, pairs.T @ member  # by word and its neighbour's class
    joint = member.T @ after
    for _ in range(SWEEPS):
        moved = False
        for w in np.flatnonzero(pairs[:-1].sum(1) + pairs[:, :-1].sum(0)):
            own, twice = of[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[own] -= twice
            left[own] -= twice
            joint[own] -= right
            joint[:, own] -= left
            joint[own, own] -= twice
            gain = (_xlogx(joint + right) - _xlogx(joint)).sum(1) + (_xlogx(joint.T + left) - _xlogx(joint.T)).sum(1)
            same = np.diag(joint)
            gain += _xlogx(same + right + left + twice) + _xlogx(same) - _xlogx(same + right) - _xlogx(same + left)
            for sums, more in ((joint.sum(1), right.sum() + twice), (joint.sum(0), left.sum() + twice)):
                gain -= _xlogx(sums + more) - _xlogx(sums)
            best = int(gain[:classes].argmax())
            if gain[best] <= gain[own] + 1e-6:
                best = own
            joint[best] += right
            joint[:, best] += left
            joint[best, best] += twice
            if best != own:
                moved, of[w] = True, best
                after[:, own] -= pairs[:, w]
                after[:, best] += pairs[:, w]
                before[:, own] -= pairs[w]
                before[:, best] += pairs[w]
        if not moved:
            break
    return of


def nearest_class(after: np.ndarray, before: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """One exchange step for further words, by the classes of the words after and before each."""
    smooth = joint + 0.1
    follow = np.log(smooth / smooth.sum(1, keepdims=True))
    precede = np.log(smooth / smooth.sum(0, keepdims=True))
    return (after @ follow[:-1].T + before @ precede[:, :-1]).argmax(1)
