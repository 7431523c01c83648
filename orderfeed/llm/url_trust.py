"""Allow or block urls by rules and, where none fits, by trust that spreads over links between hosts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderfeed.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
#: Ranks are stored and looked at after so many steps. They have settled if these reached no new host and moved
#: less than this share of all trust and distrust.
STORED_EVERY, SETTLED = 4, 1e-3
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\b(?:href|src|action)\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'<>\s]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict for all urls of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def first_fit(rules: list[Rule], value, host: str = "host", path: str = "path") -> Column:
    """``value`` of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: -len(r.name))
    return F.coalesce(*[F.when(r.fits(F.col(host), F.col(path)), F.lit(value(r))) for r in ordered], F.lit(None).cast("string"))


def host_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Distinct edges a-b between hosts: links from a's pages to b, and between a host and its parent domain.

    A parent domain's owner answers for its subdomains and is judged by them, so
    these edges lead both ways. Names of one label are no hosts of anyone.
    """
    found = F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(LINK), F.lit(1))
    linked = pages.select(host_of(F.col(url)).alias("a"), F.explode(F.array_distinct(F.transform(
        found, lambda x: host_of(F.concat(F.lit("x:"), F.regexp_replace(x, "^[^/]*", "")))))).alias("b")).distinct()
    hosts = pages.select(host_of(F.col(url)).alias("a")).distinct().union(linked.select("b")).distinct()
    labels = F.split("a", r"\.")
    levels = hosts.where(F.size(labels) > 2).select(labels.alias("labels"), F.explode(F.sequence(F.lit(1), F.size(labels) - 2)).alias("i"))
    domain = lambda i: F.array_join(F.slice("labels", i, F.size("labels")), ".")
    nested = levels.select(domain(F.col("i")).alias("a"), domain(F.col("i") + 1).alias("b"))
    return linked.union(nested).union(nested.select("b", "a")).where("a != b and a != '' and b != ''").distinct()


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: columns ``host``, ``trust`` and ``distrust``.

    ``seeds`` has ``host``, ``allowed`` and ``blocked``, numbers of pages. Trust
    starts at allowed hosts and follows links; distrust starts at blocked hosts and
    goes back to those that link to them. Both are shared out over the links.
    """
    good, bad = seeds.agg(F.sum("allowed"), F.sum("blocked")).first()
    start = seeds.select("host", (F.col("allowed") / max(good or 0, 1)).alias("trust0"), (F.col("blocked") / max(bad or 0, 1)).alias("distrust0"))
    ways = links.select("a", "b", F.lit(True).alias("forward")).union(links.select("b", "a", F.lit(False)))
    degrees = ways.groupBy("a", "forward").agg(F.count("*").alias("degree"))
    ways = stored(ways.join(degrees, ["a", "forward"]), "host-links")
    start = stored(start, "host-seeds")
    ranks = start.select("host", F.col("trust0").alias("trust"), F.col("distrust0").alias("distrust"))
    begun = start.select("host", ((1 - DAMPING) * F.col("trust0")).alias("trust"), ((1 - DAMPING) * F.col("distrust0")).alias("distrust"))
    sums = [F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")]
    while True:
        last = ranks
        for _ in range(STORED_EVERY):
            share = ways.join(ranks, F.col("a") == F.col("host")).select(
                F.col("b").alias("host"),
                F.when(F.col("forward"), DAMPING * F.col("trust") / F.col("degree")).otherwise(0.0).alias("trust"),
                F.when(~F.col("forward"), DAMPING * F.col("distrust") / F.col("degree")).otherwise(0.0).alias("distrust"))
            ranks = share.union(begun).groupBy("host").agg(*sums)
        ranks = stored(ranks, "host-ranks")
        moved = ranks.union(last.select("host", -F.col("trust"), -F.col("distrust"))).groupBy("host").agg(*sums)
        reached = lambda some: some.agg(F.count_if(F.col("trust") > 0), F.count_if(F.col("distrust") > 0)).first()
        change = moved.agg(F.sum(F.abs("trust") + F.abs("distrust"))).first()[0] or 0
        if change < SETTLED and reached(ranks) == reached(last):
            return ranks


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", html: str = "html",
               threshold: float = 0.5) -> DataFrame:
    """Each page's ``host``, ``path``, ``rule`` (the longest that fits, else null), ``trust`` and ``verdict``.

    A fitting rule decides. Otherwise a page is blocked if distrust makes up more
    than ``threshold`` of what has reached its host; a host that nothing reaches is
    allowed. Null urls and those without '://' have an empty host and path and are
    allowed. Every row gives one row, repeated rows too.
    """
    parts = pages.select(key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parts.withColumn("rule", first_fit(rules, lambda r: r.name)).withColumn("ruled", first_fit(rules, lambda r: r.verdict))
    seeds = ruled.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    ranks = spread(host_links(pages, url, html), seeds).withColumnRenamed("host", "of_host")
    part = F.coalesce(F.col("trust") / F.nullif(F.col("trust") + F.col("distrust"), F.lit(0.0)), F.lit(1.0))
    return ruled.join(ranks, F.col("host") == F.col("of_host"), "left").select(
        key, "host", "path", "rule", part.alias("trust"),
        F.coalesce("ruled", F.when(part < 1 - threshold, "block").otherwise("allow")).alias("verdict"))
