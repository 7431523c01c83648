"""Cut many texts into words at once and translate each different word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Translated words that a Python worker keeps; beyond it, only those of the latest texts stay.
REMEMBERED = 800_000
#: Bytes of text that are cut and translated at a time.
RUN_BYTES = 4 << 20


def runs(batches: Iterator[pa.RecordBatch], text: str, limit: int = RUN_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text, given beside them; null texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            size = max(1, int(np.searchsorted(ends, before + limit, "right")) - start)
            yield batch.slice(start, size), pa.concat_arrays([texts.slice(start, size)])
            start += size


def bytes_of(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where in them each text starts and the last ends."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def spans(data: np.ndarray, starts: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of ``data`` from each start to the next one or the end, without copying."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


@lru_cache(16)
def among(chosen: bytes) -> np.ndarray:
    """For each of the 256 bytes, whether it is one of ``chosen``."""
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return table


class WordTable:
    """What each word translates to, for the words met so far.

    ``cut`` marks the bytes of many texts at which words start (a text's first byte
    always does); ``translate`` gives the bytes that stand for each of many words.
    A text's translation is that of its words, one after another.
    """

    def __init__(self, cut: Callable[[pa.LargeBinaryArray], np.ndarray], translate: Callable[[list[bytes]], list[bytes]]):
        self.cut, self.translate = cut, translate
        self.words = self.values = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.LargeBinaryArray) -> tuple[memoryview, np.ndarray]:
        """Translations of all texts in one stretch of memory, and where each starts and the last ends."""
        data, at = bytes_of(texts)
        marks = self.cut(texts)
        marks[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(marks)
        coded = spans(data, starts).dictionary_encode()
        values = self._values(coded.dictionary)
        found = values.take(coded.indices)
        out, ends = bytes_of(found)
        return memoryview(np.ascontiguousarray(out)), ends[np.searchsorted(starts, at)]

    def _values(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        found = pc.index_in(words, value_set=self.words)
        known, where = found.is_valid().to_numpy(zero_copy_only=False), found.fill_null(0).to_numpy().astype(np.int64)
        new = words.filter(found.is_null())
        if len(new):
            if len(self.words) + len(new) > REMEMBERED:
                kept = pa.array(where[known])
                self.words, self.values = self.words.take(kept), self.values.take(kept)
                where[known] = np.arange(len(kept))
            where[~known] = len(self.words) + np.arange(len(new))
            self.words = pa.concat_arrays([self.words, new])
            self.values = pa.concat_arrays([self.values, pa.array(self.translate(new.to_pylist()), pa.large_binary())])
        return self.values.take(pa.array(where))
