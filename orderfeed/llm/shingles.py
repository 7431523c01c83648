"""Weighted word shingles of texts and consistent samples of them."""

from __future__ import annotations

from zlib import crc32

import numpy as np

WORDS = 5
#: Document frequencies are counted in this many hash buckets, whatever the corpus size.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
BANDS, ROWS = 12, 3
TABLE = 1 << 16
BLOCK = 1 << 14

#: ASCII letters lower-cased, digits and non-ASCII bytes kept, all else a space.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 if b < 128 else b for b in range(256))


def shingle_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words and how often each occurs; a shorter text is one run."""
    words = text.translate(LETTERS).split()
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    runs = max(1, len(words) - WORDS + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(WORDS, len(words))):
        mixed = (mixed ^ codes[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(20)).astype(np.uint32), return_counts=True)


def bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint32(BUCKETS - 1)


def rarity(documents: int, frequencies: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each bucket, smoothed and scaled to lie between 1 and 2."""
    return (1 + np.log((1 + documents) / (1 + np.minimum(frequencies, documents))) / np.log(2 + documents)).astype(np.float32)


class ConsistentSampler:
    """Improved consistent weighted sampling.

    Two texts give the same sample with a probability equal to their weighted
    Jaccard similarity. A shingle's random numbers for a sample are looked up by its
    hash in tables of fixed size.
    """

    def __init__(self, samples: int = BANDS * ROWS):
        random = np.random.default_rng(20)
        self.rate = random.gamma(2, 1, TABLE).astype(np.float32)
        self.shift = random.random(TABLE, np.float32)
        self.cost = np.log(random.gamma(2, 1, TABLE)).astype(np.float32)
        self.mix = (random.integers(1 << 31, size=(samples, 1)) * 2 + 1).astype(np.uint32)

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each sample a number made of the chosen shingle and its weight's level."""
        least = chosen = None
        for at in range(0, len(hashes), BLOCK):
            part, logs = hashes[at : at + BLOCK], np.log(weights[at : at + BLOCK])
            cell = (part * self.mix) >> np.uint32(16)
            rate, shift = self.rate[cell], self.shift[cell]
            level = np.floor(logs / rate + shift)
            value = self.cost[cell] - rate * (level - shift + 1)
            best = value.argmin(axis=1)
            row = np.arange(len(best))
            lowest = value[row, best]
            code = part[best].astype(np.uint64) * np.uint64(0x100000001B3) + level[row, best].astype(np.int64).astype(np.uint64)
            if least is None:
                least, chosen = lowest, code
            else:
                better = lowest < least
                least, chosen = np.where(better, lowest, least), np.where(better, code, chosen)
        return chosen

    def bands(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One key for each band of ROWS samples."""
        samples = self.samples(hashes, weights).reshape(-1, ROWS)
        keys = np.arange(len(samples), dtype=np.uint64)
        for i in range(ROWS):
            keys = (keys ^ samples[:, i]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(31)
        return keys.view(np.int64)


def similar_pairs(sets: list[np.ndarray], rarities: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs that join up all sets connected by a weighted Jaccard similarity of ``least`` or more.

    A set has two rows, its distinct shingles and their counts. Two sets share the
    smaller of a shingle's two counts: each count that occurs for a shingle is a step
    of its own, weighted by its distance from the next smaller one, and a set holds
    all steps up to its count.
    """
    of = np.repeat(np.arange(len(sets)), [s.shape[1] for s in sets])
    hashes, counts = np.concatenate(sets, axis=1).astype(np.int64)
    steps, place = np.unique(hashes << 32 | counts, return_inverse=True)
    found, height = steps >> 32, steps & 0xFFFFFFFF
    lowest = np.append(True, found[1:] != found[:-1])[: len(found)]
    weights = rarities[bucket(found.astype(np.uint32))] * np.where(lowest, height, height - np.roll(height, 1)).astype(np.float64)
    first = np.maximum.accumulate(np.where(lowest, np.arange(len(found)), 0))[place]
    held = place - first + 1
    of, place = np.repeat(of, held), np.arange(held.sum()) + np.repeat(first - np.cumsum(held) + held, held)
    totals = np.bincount(of, weights[place], len(sets))
    common = np.bincount(place) > 1  # what only one set has can't be shared
    column = np.cumsum(common) - 1
    shared = common[place]
    of, place, weights = of[shared], column[place[shared]], weights[common]
    order = np.argsort(place, kind="stable")
    of, place = of[order], place[order]
    both = np.zeros((len(sets), len(sets)))
    for at in range(0, len(weights), BLOCK):
        low, high = np.searchsorted(place, [at, at + BLOCK])
        holds = np.zeros((len(sets), min(BLOCK, len(weights) - at)), np.float32)
        holds[of[low:high], place[low:high] - at] = 1
        both += (holds * weights[at : at + BLOCK].astype(np.float32)) @ holds.T
    near = both >= least * (totals[:, None] + totals - both) - 1e-4
    label, pairs = np.arange(len(sets)), []
    for a, b in np.argwhere(np.triu(near, 1)):
        if label[a] != label[b]:
            label[label == label[b]] = label[a]
            pairs.append((int(a), int(b)))
    return pairs
