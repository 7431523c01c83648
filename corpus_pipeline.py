"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept and the folder
of the other tables. Its result is written before the next stage reads it, so a
stage can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderfeed.llm import decontamination, near_duplicates, packing, quality
from orderfeed.llm.common import stored, table
from orderfeed.llm.queries import SEQUENCE_TOKENS, tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality model accepts; it learns from the labels of ``docs``."""
    return quality.good_documents(docs, table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items for a twentieth of their words or more."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in pieces, with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``sf_dir``; each result is written to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
