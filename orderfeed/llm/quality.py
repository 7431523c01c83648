"""Score documents' quality from measures of their text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderfeed.llm.additive_trees import AdditiveTrees, learn
from orderfeed.llm.common import id_remainder, slices

#: Labelled documents learned from at most, chosen by hash.
LABELLED = 20_000
KEPT_FROM = 0.3
MARKS = b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"

FEATURES = [
    "words", "word_length", "distinct_words", "commonest_word", "repeated_next", "upper", "digits", "marks", "stops",
    "not_ascii", "lines", "distinct_lines", "short_words", "bars",
]


def measures(text: bytes) -> tuple[float, ...]:
    """The FEATURES of a text, most of them as shares of its bytes, words or lines."""
    size = max(1, len(text))
    words = text.split()
    many = max(1, len(words))
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        np.log1p(len(words)), len(text) / many, len(counts) / many, max(counts.values(), default=0) / many,
        sum(a == b for a, b in zip(words, words[1:])) / many, bytes_[65:91].sum() / size, bytes_[48:58].sum() / size,
        bytes_[list(MARKS)].sum() / size, (bytes_[44] + bytes_[46]) / many, bytes_[128:].sum() / size,
        np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)), sum(len(w) < 4 for w in counts) / max(1, len(counts)), counts[b"|"] / many,
    )


def _measured(docs: DataFrame, finish: str, add) -> DataFrame:
    """Rows of ``docs`` without their text, with what ``add`` makes of its measures."""
    kept = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            rows = np.array([measures(t) for t in texts], float)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), add(rows)], [*kept, finish.split()[0]])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(measure, f"{schema}, {finish}")


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  most: int = LABELLED) -> AdditiveTrees:
    """Learn from at most ``most`` labelled documents, a bound that makes them fit in the driver; null labels don't count."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("of"), F.col(label).cast("double").alias("label"))
    some = known.orderBy(F.xxhash64("of"), "of", "label").limit(most)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    both = texts.join(F.broadcast(some), F.col("key") == F.col("of")).select("key", "label", "text")
    listed = lambda rows: pa.array(list(rows), pa.list_(pa.float64()))
    found = _measured(both, "measures array<double>", listed).toArrow().sort_by("key")
    rows = np.array(found["measures"].to_pylist(), float).reshape(-1, len(FEATURES))
    return learn(rows, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveTrees, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, to all rows in place of their text; null and empty texts are scored alike."""
    send = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("score").withColumn("text", F.col(text).cast("string"))
    return _measured(rows, "score double", lambda measured: pa.array(send.value.score(measured)))


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with a score of KEPT_FROM or more, with all their columns."""
    learned = id_remainder(F.col(key), 5) != 0
    send = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels.where(learned), key, text))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, text):
            scores = send.value.score(np.array([measures(t) for t in texts], float))
            yield batch.filter(pa.array(scores >= KEPT_FROM))

    return docs.mapInArrow(keep, docs.schema)
