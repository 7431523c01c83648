"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderfeed.llm.common import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each link a-b with the least of a and all its neighbours b."""
    least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    return links.join(least, F.col("a") == F.col("of")).select("a", "b", F.least("a", "least").alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the least node it is connected to, for every node in columns a and b.

    Large-star and small-star steps in turn link each node's neighbours to the least
    of them, until every component is a star around its least node. Each round is
    written to the shared folder. Only minima are gathered by node, so a node with
    very many links is combined before the shuffle.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        small = _with_least(large)
        small = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b").where("a != b").distinct()
        stars = stored(small, "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
