"""Draw documents that resemble a target, by the importance of their words and pairs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderfeed.llm.common import ranked, stored
from orderfeed.llm.grams import Grams, GramTable
from orderfeed.llm.words import runs

#: Bytes of text that share a table, so that it fits in a processor's cache.
RUN_BYTES = 1 << 18


def interned(rows: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """All texts in runs of about RUN_BYTES, with a table of the different words and pairs of words of each run.

    A row has the ``keys`` and ``words`` (how many) of its texts, the ``bucket`` and
    ``count`` of each slot of its table, and in ``slots`` the slot of every word of all
    texts, then of every pair. All but the keys are bytes of unsigned integers.
    """
    given = rows.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def intern(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in runs(batches, "text", RUN_BYTES):
            grams = Grams.of(texts)
            table = GramTable(grams, buckets)
            words = (np.bincount(grams.text, minlength=len(texts)) + 1) // 2  # of n words, n - 1 start a pair
            keys = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), batch.column("key"))
            parts = words.astype("<u4"), table.bucket.astype("<u4"), table.count.astype("<u4"), table.slots.astype(slot_type(len(table.count)))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array([part.tobytes()], pa.binary()) for part in parts)],
                                             ["keys", "words", "bucket", "count", "slots"])

    return given.mapInArrow(intern, f"keys array<{given.schema['key'].dataType.simpleString()}>, words binary, bucket binary, count binary, slots binary")


def slot_type(slots: int) -> str:
    return "<u2" if slots <= 1 << 16 else "<u4"


def bucket_counts(tables: DataFrame, buckets: int) -> np.ndarray:
    """How many words and pairs of words of all runs fall into each bucket; each task sends one row for a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for bucket, n in zip(batch.column("bucket"), batch.column("count")):
                np.add.at(held, np.frombuffer(bucket.as_buffer(), "<u4"), np.frombuffer(n.as_buffer(), "<u4"))
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["bucket", "n"])

    counted = tables.select("bucket", "count").mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the log share of each bucket, counted once more than seen, is higher in the target."""
    s, t = raw.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh_documents(tables: DataFrame, gain: np.ndarray) -> DataFrame:
    """For each document ``key``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""
    send = tables.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, bucket, slots = (batch.column(c)[i].as_buffer() for c in ("words", "bucket", "slots"))
                words, bucket = np.frombuffer(words, "<u4").astype(np.int64), np.frombuffer(bucket, "<u4")
                slots = np.frombuffer(slots, slot_type(len(bucket)))
                pairs, row = np.maximum(words - 1, 0), np.arange(len(words))
                of = np.concatenate([np.repeat(row, words), np.repeat(row, pairs)])
                total = np.bincount(of, send.value[bucket][slots], len(words)).astype(np.int64)  # exact below 2 ** 53
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[i].values, pa.array(words), pa.array(words + pairs), pa.array(total // np.maximum(words + pairs, 1))],
                    ["key", "n_words", "n_features", "weight"])

    key = tables.schema["keys"].dataType.elementType.simpleString()
    return tables.drop("count").mapInArrow(weigh, f"key {key}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, likelier those that resemble ``target``.

    Returns for every document ``key``, ``n_features`` (its words and pairs of
    successive words), ``weight`` (their mean gain, in thousandths), ``score`` and
    ``rank``, from 1 for the highest score, null if it isn't drawn. A score is the
    weight plus Gumbel noise that key and seed decide, so the highest are a sample
    without replacement by importance. Ties go to smaller keys.

    Null and empty texts have no features and weight 0. Repeated rows count and are
    drawn as often as they occur. Without documents there are no rows; an empty
    target favours what is rare in ``docs``.
    """
    tables = stored(interned(docs, key, text, buckets), "interned")
    gain = gains(bucket_counts(tables, buckets), bucket_counts(interned(target, text, text, buckets), buckets))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296)))
    scored = stored(weigh_documents(tables, gain).withColumn("score", F.col("weight") + noise), "weights")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    places = ranked(scored.where(able), [F.desc("score"), F.asc("key")], "rank")
    every = places.unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
    return every.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
