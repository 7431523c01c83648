"""Runs of one or two words of many texts, each different one found by an open-addressed table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from orderfeed.llm.words import bytes_of

#: What each byte of a text is written as: digits, a-z and all beyond ASCII as they are, A-Z in lower case, others as a space.
WRITTEN = np.array([b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.uint8)
#: By length in bytes, which bits of a 64-bit word count.
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Grams:
    """Occurrences of runs of words: the text, the first byte and the end of each, in ``data``."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray) -> Grams:
        """All words, and all pairs of successive words, of each text."""
        data, at = bytes_of(pc.binary_join_element_wise(texts, pa.scalar(b"", texts.type), pa.scalar(b" ", texts.type)))
        data = WRITTEN[data]
        word = data != 32
        kept = word | np.append(False, word[:-1])  # one space after each word
        data, in_word = data[kept], word[kept]
        end = np.flatnonzero(~in_word)
        start = np.append(0, end[:-1] + 1)[: len(end)]
        text = np.searchsorted(np.cumsum(kept)[at[1:] - 1], start, "right")
        pair = np.flatnonzero(text[1:] == text[:-1])
        return cls(data, np.append(text, text[pair]), np.append(start, start[pair]), np.append(end, end[pair + 1]))

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def _lanes(self) -> np.ndarray:
        """The eight bytes from each byte on."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,)).copy()

    def equal(self, these: np.ndarray, those: np.ndarray) -> np.ndarray:
        """Whether the bytes of two occurrences are the same, pair by pair."""
        size = self.end[these] - self.start[these]
        same = size == self.end[those] - self.start[those]
        at, left = 0, np.flatnonzero(same & (these != those))
        while len(left):
            differ = self._lanes[self.start[these[left]] + at] ^ self._lanes[self.start[those[left]] + at]
            bad = differ & MASKS[np.minimum(size[left] - at, 8)] != 0
            same[left[bad]] = False
            at += 8
            left = left[~bad & (size[left] > at)]
        return same


class GramTable:
    """The different runs of words among ``grams``, in an open-addressed table.

    Keys are 64-bit hashes, and equal ones are compared byte by byte. ``slots`` has the
    slot of each occurrence; ``owner``, ``bucket`` and ``count`` belong to the slots in
    use, numbered from 0.
    """

    def __init__(self, grams: Grams, buckets: int):
        data, spans = grams.data.tobytes(), list(zip(grams.start.tolist(), grams.end.tolist()))
        keys = np.fromiter((xxh64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(spans))
        size = 1 << max(1, 2 * len(keys)).bit_length()
        place, owner = (keys & np.uint64(size - 1)).astype(np.int64), np.full(size, -1)
        waiting = np.arange(len(keys))
        while len(waiting):
            at = place[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            holder = owner[at]
            found = keys[holder] == keys[waiting]
            found[found] = grams.equal(waiting[found], holder[found])
            waiting = waiting[~found]
            place[waiting] = (place[waiting] + 1) & (size - 1)
        mine = owner[place]
        owns = mine == np.arange(len(mine))
        self.owner, self.slots = np.flatnonzero(owns), (np.cumsum(owns) - 1)[mine]
        self.count = np.bincount(self.slots, minlength=len(self.owner))
        self.bucket = np.fromiter((crc32(data[a:b]) % buckets for (a, b), own in zip(spans, owns.tolist()) if own), np.int64, len(self.owner))
