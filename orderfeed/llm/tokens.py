"""Encode whole texts with a tokenizer file, each different word only once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderfeed.llm.words import WordTable, among, bytes_of

#: White space outside ASCII, after which a space doesn't start a new word.
WIDE_SPACE = "[\u0085   -     　]"
#: Letters that normalisation changes only in case, one by one.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įĲ-ɏ]+")
ASCII_SPACES, STOPS = "\t\n\v\f\r ", b",."
ASCII_LETTERS = bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)])


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level tokenizers write each byte: itself if it can be seen, else the next from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(seen))
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


def word_starts(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Marks the bytes at which both supported kinds of tokenizer always start a new token.

    These are white space after anything else, and a comma or full stop after a
    letter. What comes before them has no effect on the tokens after.
    """
    data, at = bytes_of(texts)
    space, marks = among(ASCII_SPACES.encode())[data], np.zeros(len(data), bool)
    marks[1:] = space[1:] & ~space[:-1]
    wide = pa.compute.match_substring_regex(texts.cast(pa.large_string()), WIDE_SPACE).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(wide):  # only ASCII is sure to be no white space there
        marks[at[i] + 1 : at[i + 1]] &= data[at[i] : at[i + 1] - 1] < 128
    marks[1:] |= among(STOPS)[data[1:]] & among(ASCII_LETTERS)[data[:-1]]
    return marks


class Encoder:
    """Token ids of words, as little-endian unsigned 32-bit integers, just as the tokenizer gives them in a text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.spaces = bool(self.ids("a a") != self.ids("a") * 2)  # a space is encoded together with the word after it
        self.any_case = self.ids("Ab") == self.ids("ab")

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, words: list[bytes]) -> list[bytes]:
        found: list[list[int]] = [[]] * len(words)
        others, merge = [], self.tokenizer.model.tokenize
        for i, word in enumerate(words):
            text = word.decode()
            letters = text.removeprefix(" ") if self.spaces else text.lstrip(ASCII_SPACES)
            if LETTERS.fullmatch(letters):  # one piece as it is, so only the merges are left to do
                core = text if self.spaces else letters
                core = core.lower() if self.any_case else core
                found[i] = [token.id for token in merge(core.encode().decode("latin-1").translate(BYTE_LETTERS))]
            else:
                others.append(i)
        for i, code in zip(others, self.tokenizer.encode_batch_fast([words[i].decode() for i in others], add_special_tokens=False)):
            found[i] = code.ids
        sizes = np.cumsum([0, *map(len, found)])
        flat = np.fromiter(chain.from_iterable(found), "<u4", sizes[-1]).tobytes()
        return [flat[4 * a : 4 * b] for a, b in zip(sizes, sizes[1:])]


@lru_cache(2)
def encoder(definition: str) -> WordTable:
    """One table of encoded words for each Python worker and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
    return WordTable(word_starts, Encoder(definition))


def tokenizer_definition(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's text, a few MB, sent to all executors, which need not see the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
