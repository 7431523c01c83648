"""Each corpus operator applied to the whole of its table.

Every function takes a session and the folder that holds the tables ``documents``,
``benchmark``, ``labels``, ``pages`` and ``embeddings``. Tokenizer files lie in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderfeed.llm import (class_ngrams, decontamination, hard_negatives, licences, merged_pieces, near_duplicates, nearest, packing,
                           quality, resampling, sharding, token_files, url_trust)
from orderfeed.llm.common import id_remainder, shared_path, table

URL_RULES = [
    url_trust.Rule("allow", "org", "/"), url_trust.Rule("block", "example.org", "/es/"), url_trust.Rule("block", "example.org", "/en/1"),
    url_trust.Rule("allow", "com", "/fr/"), url_trust.Rule("block", "com", "/de/"),
]
SHARDS = 8
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents are, or name in a line: doc_id, digest, licence, notices."""
    return licences.licence_scan(table(spark, sf_dir, "documents"), licences.known_licences(spark))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece of a document."""
    docs = table(spark, sf_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, length=SEQUENCE_TOKENS)


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written to token files and read back: doc_id, start, n_tokens, ids_crc32."""
    docs, path = table(spark, sf_dir, "documents"), shared_path(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    read = token_files.read_token_files(spark, path, docs.schema["doc_id"].dataType.simpleString())
    return read.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether that is a twentieth of it or more."""
    hits = decontamination.passage_hits(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", "text", sharding.text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shard_documents(docs, SHARDS, keep=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates: doc_id, class_id."""
    return near_duplicates.duplicate_classes(table(spark, sf_dir, "documents"))


def class_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a class bigram model learned from nine tenths of them."""
    docs = table(spark, sf_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    scores = class_ngrams.score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def largest_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner product with every fiftieth: query_id, rank, vec_id, score."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest.top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url allowed or blocked, by URL_RULES or by its host's place in the link graph."""
    judged = url_trust.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = quality.learn_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= quality.KEPT_FROM).cast("int"))


def benchmark_like_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's; all others have no rank."""
    return resampling.resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def anchor_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; a seventh of the labels are moved on by one, as wrong labels would be."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, sf_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sentencepiece ids and back: doc_id, n_tokens and digests of the ids and of the decoded text."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = merged_pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), decoded="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
