"""Encode and decode texts with a sentencepiece model whose pieces grew by merging.

Merging has a useful property: what follows a piece never changes how the text up to
it is split. So every prefix of a text has one last piece, and the split of a text
is read off backwards. A piece can end a prefix if the last piece before it and the
piece itself would not have merged across their border, which depends on no other
piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from orderfeed.llm.words import WordTable, bytes_of, runs

#: How pieces write a space.
SPACE = "▁"
NEVER = float("-inf")
#: Remembered tests of two neighbours, after which a Python worker starts anew.
PAIRS = 400_000
#: Bytes of text that are encoded at a time.
RUN_BYTES = 2 << 20


class PrefixTable:
    """The last piece of every prefix of a word.

    ``merges`` tells for each piece met so far how it comes about: the score of every
    merge and the pieces at its left and right edge after it; none if merging never
    makes the piece.
    """

    def __init__(self, model: SentencePieceProcessor):
        pieces = {model.id_to_piece(i): i for i in range(len(model))
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.scores = {piece: model.get_score(i) for piece, i in pieces.items() if len(piece) > 1}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if model.unk_id() in self.bytes or model.normalize(f"a \tÅÅ {SPACE}") != f"{SPACE}a{SPACE}\tÅÅ{SPACE}{SPACE}":
            raise ValueError("the model must know all bytes and change nothing in a text but its spaces")
        self.ids = {piece: np.array([i], "<u4").tobytes() for piece, i in pieces.items()}
        self.merges: dict[str, list[tuple[float, str, str]] | None] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        if piece not in self.merges:
            self.merges[piece] = self._merge(piece)
        return self.merges[piece]

    def _merge(self, piece: str) -> list[tuple[float, str, str]] | None:
        parts, steps = list(piece), []
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == NEVER:
                return None
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            steps.append((score, parts[0], parts[-1]))
        return steps

    def _apart(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart while both come about: always the best merge is next, of equal ones the first.

        Nothing on the left is the start of a word.
        """
        before, after = self._history(left), self._history(right)
        if after is None or not left:
            return after is not None
        edge, start, i, j = left[-1], right[0], 0, 0
        while True:
            own = before[i][0] if i < len(before) else NEVER
            other = after[j][0] if j < len(after) else NEVER
            across = self.scores.get(edge + start, NEVER)
            if across > own and across >= other:
                return False
            if own == other == NEVER:
                return True
            if own >= other:
                edge, i = before[i][2], i + 1
            else:
                start, j = after[j][1], j + 1

    def last_pieces(self, word: str) -> list[str | None]:
        """For the prefix of each length its last piece; none if that is a character without a piece."""
        last: list[str | None] = [None] * (len(word) + 1)
        pairs = self.pairs
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                pair = (last[start] or word[start - 1 : start], piece)
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._apart(*pair)
                if fits:
                    last[end + 1] = piece
        return last

    def encode(self, word: str) -> bytes:
        """Ids of a word, little-endian unsigned 32-bit; a character without a piece becomes its bytes."""
        last, at, ids = self.last_pieces(word), len(word), []
        while at:
            piece = last[at]
            ids.append(self.ids[piece] if piece else np.array([self.bytes[b] for b in word[at - 1].encode()], "<u4").tobytes())
            at -= len(piece or " ")
        return b"".join(reversed(ids))

    def __call__(self, words: list[bytes]) -> list[bytes]:
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        return [self.encode(word.decode().replace(" ", SPACE)) for word in words]


def borders(pieces: Iterable[str]) -> Callable[[pa.LargeBinaryArray], np.ndarray]:
    """Marks where no piece can reach across, as none holds the two bytes there side by side."""
    inside = np.zeros((256, 256), bool)
    for piece in pieces:
        data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
        inside[data[:-1], data[1:]] = True
    inside[:, 0x80:0xC0] = True  # the rest of a character
    apart = ~inside.ravel()

    def starts(texts: pa.LargeBinaryArray) -> np.ndarray:
        data = bytes_of(texts)[0]
        marks = np.zeros(len(data), bool)
        marks[1:] = apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return marks

    return starts


@lru_cache(2)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(2)
def encoder(model: bytes) -> WordTable:
    """One table of encoded words for each Python worker and model."""
    table = PrefixTable(processor(model))
    return WordTable(borders(table.ids), table)


def _translated(rows: DataFrame, model: str, source: str, added: dict[str, T.DataType],
                translate: Callable[[bytes, pa.RecordBatch], Iterator[tuple[pa.RecordBatch, list[pa.Array]]]]) -> DataFrame:
    """``rows`` with the columns ``added`` (name to type), which ``translate`` makes of the column ``source``."""
    with open(model, "rb") as file:
        send = rows.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in rows.columns if c not in added]
    given = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{source}`").alias("source"))
    names = [f"new{i}" for i in range(len(added))]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, arrays in translate(send.value, batch):
                yield pa.RecordBatch.from_arrays([some.column("row"), *arrays], ["row", *names])

    schema = T.StructType([given.schema["row"], *map(T.StructField, names, added.values())])
    return given.mapInArrow(apply, schema).select("row.*", *[F.col(n).alias(c) for n, c in zip(names, added)])


def _decoded(model: bytes, ids: pa.Array) -> pa.Array:
    decode = processor(model).decode
    return pa.array([decode(one.as_py() or []) for one in ids], pa.string())


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in column ``ids``, an array, without begin and end.

    They are those of the sentencepiece library without sampling. A null or empty
    text has none. ``decoded`` names a further column for the text that the ids stand
    for. Columns that already have these names are replaced; all rows and other
    columns stay as they are.
    """
    def encode(model: bytes, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        table = encoder(model)
        for some, texts in runs([batch], "source", RUN_BYTES):
            # every text starts with a space of its own, if it has anything
            written = pc.replace_substring(texts, SPACE.encode(), b" ")
            space, nothing = pa.scalar(b" ", texts.type), pa.scalar(b"", texts.type)
            lead = pc.if_else(pc.equal(written, nothing), nothing, space)
            found, ends = table(pc.binary_join_element_wise(lead, written, nothing))
            lists = pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), pa.array(np.frombuffer(found, "<i4")))
            yield some, [lists] if decoded is None else [lists, _decoded(model, lists)]

    return _translated(docs, model, text, {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {}), encode)


def decode_ids(rows: DataFrame, model: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``rows`` with the text that each array of ids stands for in column ``decoded``; null or no ids give an empty text."""
    return _translated(rows, model, ids, {decoded: T.StringType()}, lambda model, batch: iter([(batch, [_decoded(model, batch.column("source"))])]))
