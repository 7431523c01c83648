"""Classes of near-duplicate documents by consistent weighted sampling of TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderfeed.llm import shingles as sh
from orderfeed.llm.common import slices, stored
from orderfeed.llm.components import components

SIMILARITY = 0.8
#: Texts compared with each other in one go are at most about twice this many.
BLOCK_TEXTS = 256
FILTER_BITS = 1 << 22


def shingle_rarities(docs: DataFrame, text: str) -> np.ndarray:
    """Inverse document frequency of every shingle bucket, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(sh.BUCKETS, np.int64), 0
        for _, texts in slices(batches, "text"):
            for value in texts:
                hashes, _ = sh.shingle_counts(value)
                seen[np.unique(sh.bucket(hashes))] += 1
                documents += bool(len(hashes))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, -1), pa.int64()), pa.array(np.append(seen[held], documents), pa.int64())], ["bucket", "n"])

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # BUCKETS rows and one at most
    buckets, counts = rows["bucket"].to_numpy(), rows["n"].to_numpy()
    frequencies = np.zeros(sh.BUCKETS, np.int64)
    frequencies[buckets[buckets >= 0]] = counts[buckets >= 0]
    return sh.rarity(int(counts[buckets < 0].sum()), frequencies)


def _banded(docs: DataFrame, rarities) -> DataFrame:
    """Band keys of each text; none for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = sh.ConsistentSampler()
        for batch, texts in slices(batches, "text"):
            bands = []
            for value in texts:
                hashes, counts = sh.shingle_counts(value)
                weights = rarities.value[sh.bucket(hashes)] * counts.astype(np.float32)
                bands.append(sampler.bands(hashes, weights) if len(hashes) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("digest"), pa.array(bands, pa.list_(pa.int64()))], ["key", "digest", "bands"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", _digest("text").alias("digest"), "text").mapInArrow(
        sign, f"key {kind}, digest string, bands array<long>")


def _groups(texts: DataFrame) -> DataFrame:
    """Texts that share a band, each with the groups in which it is to be compared.

    Buckets with the very same texts are one. A large bucket is dealt into blocks,
    and each two blocks are a group, so all its pairs are compared but never in one task.
    """
    banded = texts.select("key", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("mixed"), F.min("key").alias("first"), F.max("key").alias("last"))
    distinct = buckets.where("n > 1").groupBy("n", "mixed", "first", "last").agg(F.min("band").alias("of_band"))
    members = banded.join(distinct.select("of_band", "n"), F.col("band") == F.col("of_band"))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    dealt = members.select("key", "band", blocks.alias("blocks"), F.pmod(F.xxhash64("key"), blocks).cast("int").alias("block"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block")))
    return dealt.select("key", "band", "block", F.explode(others).alias("other")).select(
        "key", "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _shingled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the texts in ``wanted`` and, as its filter has a fixed size, of some others."""
    bit = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    maps = wanted.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    held = np.zeros(FILTER_BITS + (1 << 15), bool)
    for row in maps:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
        at = (row["at"] - 1) * len(bits)  # bucket 1 starts with the number 1, which stands for bit 0
        held[at : at + len(bits)] |= bits
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(held))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = np.unpackbits(packed.value).astype(bool)
        for batch, texts in slices(batches, "text"):
            rows = np.flatnonzero(inside[batch.column("bit").to_numpy()])
            sets = [np.stack(sh.shingle_counts(texts[i])).astype(np.uint32).tobytes() for i in rows]
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.array(sets, pa.binary())], ["of", "shingles"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", bit.alias("bit"), "text").mapInArrow(shingle, f"of {kind}, shingles binary")


def _compared(groups: DataFrame, rarities, least: float) -> DataFrame:
    """Links a-b between similar texts of a group; rows of a group follow each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, keys, sets = None, [], []
        links: list[tuple] = []

        def close():
            if len(keys) > 1:
                links.extend((keys[a], keys[b]) for a, b in sh.similar_pairs(sets, rarities.value, least))

        def take():
            out = pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], kind) for i in (0, 1)], ["a", "b"])
            links.clear()
            return out

        for batch in batches:
            kind = batch.column("key").type
            columns = [batch.column(c).to_pylist() for c in ("band", "low", "high", "key", "shingles")]
            for band, low, high, key, shingled in zip(*columns):
                if (band, low, high) != of:
                    close()
                    of, keys, sets = (band, low, high), [], []
                keys.append(key)
                sets.append(np.frombuffer(shingled, np.uint32).reshape(2, -1))
            if links:
                yield take()
        close()
        if links:
            yield take()

    kind = groups.schema["key"].dataType.simpleString()
    together = groups.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return together.mapInArrow(compare, f"a {kind}, b {kind}")


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """Each document's ``key`` and ``class_id``, the least key among the documents it is connected to.

    Two documents are linked if their texts are equal, or if the weighted Jaccard
    similarity of their five-word shingles, by count and rarity, is ``least`` or
    more. Letter case and punctuation don't count. Texts of fewer words are one
    shingle. A null text is linked to nothing; empty texts are equal; rows without
    a key have no class. Repeated rows give one row each, and so do different texts
    with one key.

    Equal texts are compared as one. Texts that agree in a band of samples are
    compared exactly, all pairs in blocks, whatever the size of their bucket.
    """
    return _classified(docs, key, text, least).select(F.col("key").alias(key), "class_id")


def _digest(text: str) -> Column:
    return F.md5(F.col(text).cast("string").cast("binary"))


def _classified(docs: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """``key``, the text's ``digest`` and ``class_id`` of every row."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rarities = docs.sparkSession.sparkContext.broadcast(shingle_rarities(rows, "text"))
    signed = stored(_banded(rows, rarities), "bands")
    texts = stored(
        signed.where("key is not null and digest is not null").groupBy("digest")
        .agg(F.min("key").alias("key"), F.first("bands").alias("bands")), "texts")
    groups = stored(_groups(texts), "groups")
    sets = _shingled(rows, groups).join(texts.select(F.col("key").alias("text_key")), F.col("of") == F.col("text_key"), "left_semi")
    linked = _compared(groups.join(sets, F.col("key") == F.col("of")), rarities, least)
    classes = components(linked)
    by_text = texts.join(classes, F.col("key") == F.col("node"), "left").select(
        F.col("digest").alias("of_digest"), F.coalesce("component", "key").alias("class_id"))
    return signed.join(by_text, F.col("digest") == F.col("of_digest"), "left").select(
        "key", "digest", F.coalesce("class_id", "key").alias("class_id"))


def one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the least key of each class, with all its columns; rows repeated in key and text stay once."""
    classes = _classified(docs, key, text, SIMILARITY)
    extra = classes.where("key != class_id").select(F.col("key").alias("_extra"), F.col("digest").alias("_of")).distinct()
    rows = docs.withColumn("_digest", _digest(text))
    kept = rows.join(extra, (F.col(key) == F.col("_extra")) & (F.col("_digest") == F.col("_of")), "left_anti")
    return kept.dropDuplicates([key, "_digest"]).drop("_digest")
