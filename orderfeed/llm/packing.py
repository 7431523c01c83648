"""Pack documents' tokens into training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderfeed.llm.common import numbered, stored
from orderfeed.llm.cutting_stock import solve
from orderfeed.llm.tokens import encoder, tokenizer_definition
from orderfeed.llm.words import runs

#: Tokens by which lengths are told apart; a piece wastes less than this in its sequence.
UNIT = 8


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int, key: str, text: str,
                  with_ids: bool = False) -> DataFrame:
    """Token pieces of each document: as many of full length as it fills, then the rest.

    ``piece`` numbers them; numbers are unique in one run, but another run may give others.
    """
    definition = tokenizer_definition(docs.sparkSession, tokenizer)
    end, width = end_id.to_bytes(4, "little"), 4 * length
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = (f"piece long, key {rows.schema['key'].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long"
              + ", ids binary" * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, piece = encoder(definition.value), TaskContext.get().partitionId() << 40
        for batch, texts in runs(batches, "text"):
            ids, ends = encode(texts)
            of, columns = [], [[] for _ in range(5)]
            for row, (first, last) in enumerate(zip(ends, ends[1:])):
                whole = bytes(ids[first:last]) + end
                for at in range(0, len(whole), width):
                    part = whole[at : at + width]
                    of.append(row)
                    for column, value in zip(columns, (at // 4, len(part) // 4, crc32(part), len(whole) // 4, part)):
                        column.append(value)
            numbers = pa.array(np.arange(piece, piece + len(of)))
            piece += len(of)
            arrays = [numbers, batch.column("key").take(pa.array(of)), *(pa.array(c, pa.int64()) for c in columns[:4])]
            if with_ids:
                arrays.append(pa.array(columns[4], pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, ["piece", "key", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(arrays)])

    return rows.mapInArrow(cut, schema)


def place_pieces(pieces: DataFrame, length: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most the sequences' length.

    Lengths are counted in units. The cutting-stock patterns over that histogram,
    whose size is fixed, say how many pieces of each length share a sequence; the
    pieces of a length are numbered and take their places in that order.
    """
    spark = pieces.sparkSession
    units = pieces.withColumn("units", F.ceil(F.col("length") / UNIT).cast("int"))
    histogram = {r["units"]: r["n"] for r in units.groupBy("units").agg(F.count("*").alias("n")).collect()}
    slots, taken, first = [], dict.fromkeys(histogram, 0), 0
    for pattern, copies in solve(histogram, length // UNIT):
        for size, each in pattern.items():
            slots.append((size, taken[size], taken[size] + each * copies, each, first))
            taken[size] += each * copies
        first += copies
    places = spark.createDataFrame(slots, "of_units int, low long, high long, each long, first long")
    ranked = numbered(units, ["units"], order, "rank", chunks=256)
    # a few rows for each pattern, and about as many patterns as lengths in units
    here = (F.col("units") == F.col("of_units")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    sequence = F.expr("first + (rank - low) div each")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.join(F.broadcast(places), here).withColumn("sequence_id", sequence)
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, key: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``length`` tokens, a multiple of UNIT.

    Returns ``key``, ``start`` and ``length`` of the piece in the document's
    tokens, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and, if
    wanted, ``ids`` (little-endian unsigned 32-bit). Each document ends with
    ``end_id``; a null or empty text is that id alone. Repeated rows are packed as
    often as they occur. An empty table gives no pieces.
    """
    pieces = stored(cut_documents(docs, tokenizer, end_id, length, key, text, with_ids), "pieces")
    placed = place_pieces(pieces.drop("ids"), length, ["key", "start", "ids_crc32", "piece"])
    if with_ids:  # they take no part in the placing
        placed = placed.join(pieces.select("piece", "ids"), "piece")
    return placed.drop("piece").withColumnRenamed("key", key)
