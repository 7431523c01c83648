"""Recognise licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word; the right one is canonical.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "sub license": "sublicense", "non commercial": "noncommercial", "copyright holder": "copyright owner",
    "copyright holders": "copyright owners", "favour": "favor", "fulfil": "fulfill", "organisation": "organization",
    "https": "http", "v2": "version 2", "v3": "version 3", "per cent": "percent", "acknowledgement": "acknowledgment",
}
SUBJECTS = ("", "this work is ", "this file is ", "this program is ", "this project is ", "this software is ", "this code is ")
VERBS = ("licensed", "released", "distributed", "published", "available")
#: A line that says who holds the copyright: the word with a year, a sign or a blank to fill in. Text about copyright stays.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright[ :]+(?:[(\[<{©\d]|[^\n]*\b(?:19|20)\d\d\b)|\(c\)[ :]*\d{4}|©)"
                  r"[^\n]*(?:\n|$)")
#: Known wordings that are sent whole to every task; more are joined by shuffling.
SENT_WORDINGS = 200_000


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, words one space apart, one spelling for each word."""
    bare = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    spaced = F.trim(F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "))
    padded = F.concat(F.lit(" "), spaced, F.lit(" "))
    for old, new in SPELLINGS.items():
        padded = F.replace(padded, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.trim(padded)


def known_licences(spark: SparkSession) -> DataFrame:
    """Columns licence and text: whole licences, and notices made from each licence's names."""
    listed = json.loads(files("orderfeed.llm").joinpath("licences.json").read_text("utf-8"))
    rows = [(entry["id"], text) for entry in listed for text in entry["texts"]]
    rows += [
        (entry["id"], f"{subject}{verb} under {article}{name}")
        for entry in listed for name in entry["names"] for subject in SUBJECTS for verb in VERBS for article in ("", "the ")
    ]
    return spark.createDataFrame(rows, "licence string, text string")


def licence_scan(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences that each document is as a whole, or names in a line of its own.

    Returns ``key``, ``digest`` (of the whole canonical text), ``licence`` (the
    known licence with that digest, else null) and ``notices`` (sorted licences of
    the lines whose canonical form is a known wording). Null and empty texts, and
    those without a letter or digit, have no licence. Every input row gives one
    row, repeated rows too; rows without a key get no notices. If licences share a
    wording, the first id counts.
    """
    wording = canonical(F.col("text"))
    digests = known.where(wording != "").groupBy(F.sha2(wording, 256).alias("known_digest")).agg(
        F.min("licence").alias("licence"))
    if digests.limit(SENT_WORDINGS + 1).count() <= SENT_WORDINGS:
        digests = F.broadcast(digests)
    documents = docs.select(F.col(key).alias("key"), F.sha2(canonical(F.col(text)), 256).alias("digest"))
    lines = docs.select(F.col(key).alias("line_key"), F.explode(F.split(text, r"\r?\n|\r")).alias("line"))
    notices = (
        lines.select("line_key", F.sha2(canonical(F.col("line")), 256).alias("digest"))
        .join(digests, F.col("digest") == F.col("known_digest"))
        .groupBy("line_key").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    )
    return (
        documents.join(digests, F.col("digest") == F.col("known_digest"), "left")
        .join(notices, F.col("key") == F.col("line_key"), "left")
        .select(F.col("key").alias(key), "digest", "licence",
                F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
