"""Contiguous shards of nearly equal bytes that never part equal texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderfeed.llm.common import numbered, stored

TRIALS = 32
SLICE_DIGITS = 3


def text_size(text: str) -> F.Column:
    """UTF-8 bytes of the text and one for its end; a null text has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_digest(text: str) -> F.Column:
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def running_sizes(docs: DataFrame, text: str) -> DataFrame:
    """Each distinct text's digest and size with all its copies, and the sum of sizes up to it in digest order.

    Sums run inside slices of the digest space, whose number is fixed, and are
    shifted by the slices before.
    """
    part = F.substring("digest", 1, SLICE_DIGITS)
    groups = (
        docs.select(text_digest(text).alias("digest"), text_size(text).alias("size"))
        .groupBy("digest").agg(F.sum("size").alias("size")).withColumn("part", part)
    )
    groups = stored(groups, "text-groups")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = groups.groupBy("part").agg(F.sum("size").alias("of_part")).select(
        "part", F.coalesce(F.sum("of_part").over(before), F.lit(0)).alias("shift"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("digest"))
    # at most 16 ** SLICE_DIGITS rows
    return groups.withColumn("inside", inside).join(F.broadcast(shifts), "part").select(
        "digest", "size", (F.col("shift") + F.col("inside")).alias("upto"))


def _fill(sums: DataFrame, capacities: list[int], shards: int, total: int) -> list[list[int]]:
    """Greedy cuts for each capacity: a shard takes groups in order until the next would not fit."""
    cuts: list[list[int]] = [[0] for _ in capacities]
    for _ in range(shards - 1):
        row = sums.agg(*[
            F.max(F.when(F.col("upto") <= cut[-1] + capacity, F.col("upto"))).alias(f"c{i}")
            for i, (cut, capacity) in enumerate(zip(cuts, capacities))
        ]).first()
        for cut, reached in zip(cuts, row):
            cut.append(max(cut[-1], reached or 0))
        if all(cut[-1] == total for cut in cuts):
            break
    return cuts


def smallest_cuts(sums: DataFrame, shards: int) -> list[int]:
    """Running sizes at which to cut so that the largest shard is as small as possible.

    Feasible capacities form a half line. Each pass over the running sums tries
    TRIALS capacities at once, spread over the range still open.
    """
    total, largest = sums.agg(F.max("upto"), F.max("size")).first()
    if total is None:
        return []
    even = -(-total // shards)
    low, high, best = max(even, largest), even + largest, None
    while best is None or low < high:
        step = max(1, -(-(high - low) // (TRIALS - 1)))
        tried = sorted({min(high, low + i * step) for i in range(TRIALS)})
        for capacity, cuts in zip(tried, _fill(sums, tried, shards, total)):
            if total - cuts[-1] <= capacity:
                high, best = capacity, cuts
                break
            low = capacity + 1
    return best[1:]


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Texts are ordered by digest and equal texts stay together; of all ways to cut
    that order into ``shards`` runs this has the smallest largest shard. Null and
    empty texts count as equal. Repeated rows all get a slot. An empty table gives
    an empty result. ``keep`` names the columns to return beside these two, all by
    default; without the text, only small rows are shuffled. ``shard`` and
    ``slot`` are replaced if present.
    """
    sums = stored(running_sizes(docs, text), "running-sizes")
    cuts = smallest_cuts(sums, shards)
    ends = [r["digest"] for r in sums.where(F.col("upto").isin(cuts or [-1])).select("digest").collect()]
    digest = text_digest(text)
    shard = sum(((digest > F.lit(end)).cast("int") for end in sorted(ends)), F.lit(0))
    kept = [c for c in keep or docs.columns if c not in ("shard", "slot")]
    placed = docs.select(*kept, digest.alias("_digest"), shard.alias("shard"))
    return numbered(placed, ["shard"], [key, "_digest"], "slot").drop("_digest")
