"""Find benchmark passages inside documents by a prefix-filtered containment join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderfeed.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_WINDOWS = 100_000


def words(text: str) -> Column:
    """Words of a text: runs of ASCII letters, digits and any non-ASCII characters, ASCII lower-cased."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def item_windows(benchmark: DataFrame, item: str, text: str, length: int) -> DataFrame:
    """Distinct windows of ``length`` successive words with the items holding them; a shorter item is one window."""
    split = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(text).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        split.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.expr(f"slice(words, start, {length})").alias("window"))
        .groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def _word_rows(docs: DataFrame, text: str, *columns: str) -> DataFrame:
    """One row per word; the row after the last word has the word ''."""
    split = docs.select(*columns, words(text).alias("_words"))
    return split.select(*columns, "_words", F.posexplode(F.array_append("_words", F.lit(""))).alias("_at", "_word"))


def _anchored(docs: DataFrame, text: str, windows: DataFrame) -> DataFrame:
    """Each window with its rarest word in the documents and that word's place in it.

    A text can hold the window only where it holds this word, so this one token is
    the whole prefix that the join needs.
    """
    at = windows.select("window", "items", F.posexplode("window").alias("place", "word"))
    wanted = at.select(F.col("word").alias("_wanted")).distinct()
    counts = (
        _word_rows(docs, text).join(F.broadcast(wanted), F.col("_word") == F.col("_wanted"), "left_semi")
        .groupBy("_word").agg(F.count("*").alias("n"))
    )
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "word", "place")).alias("rarest")
    return (
        at.join(counts, F.col("word") == F.col("_word"), "left")
        .groupBy("window").agg(rarest, F.first("items").alias("items"))
        .select("window", "items", F.col("rarest.word").alias("anchor"), F.col("rarest.place").alias("place"))
    )


def passage_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text", length: int = 13) -> DataFrame:
    """Words of each document that lie in a window of a benchmark item.

    Returns ``key``, ``n_words``, ``n_hit`` (distinct word places inside an
    occurrence), ``items`` (sorted ids of items with an occurring window) and
    ``spans`` (start and length of each occurrence, in words). A null text has no
    words; an item without words, or an empty benchmark, marks nothing; an item
    without an id counts under ''. Rows that are repeated whole give one row.

    Windows are joined in blocks of bounded size by their rarest word. A pair is
    dropped where the window would start before or end after the document, and the
    words are then compared one by one.
    """
    windows = stored(item_windows(benchmark, item, item_text, length), "windows")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    anchored = [stored(_anchored(docs, text, windows.where(block == i)), "anchors") for i in range(blocks)]
    id_and_text = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_hash"))
    # '' stands after each text's last word; joined with an empty window it gives one row per document
    end = docs.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"),
        F.lit("").alias("anchor"), F.lit(0).alias("place"))
    found = reduce(DataFrame.unionByName, [
        _occurrences(id_and_text, w.unionByName(end) if i == 0 else w) for i, w in enumerate(anchored)])
    spans = F.filter(F.collect_set(F.struct("start", "length")), lambda s: s["length"] > 0)
    per_text = found.groupBy("_key", "_hash").agg(
        F.max("n_words").alias("n_words"), spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return per_text.select(
        F.col("_key").alias(key), F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"), "items", "spans")


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where a window occurs; ``windows`` has at most BLOCK_WINDOWS rows and one more, so it is broadcast."""
    start, long = F.col("_at") - F.col("place"), F.size("window")
    fits = (F.col("_word") == F.col("anchor")) & (start >= 0) & (start + long <= F.size("_words"))
    same = F.slice("_words", F.greatest(start, F.lit(0)) + 1, long) == F.col("window")
    return (
        _word_rows(docs, "_text", "_key", "_hash").join(F.broadcast(windows), fits & same)
        .select("_key", "_hash", F.size("_words").alias("n_words"), start.alias("start"), long.alias("length"), "items")
    )


def is_contaminated(hit: str = "n_hit", total: str = "n_words") -> Column:
    """At least one twentieth of the words are hit."""
    return (F.col(hit) > 0) & (20 * F.col(hit) >= F.col(total))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns; a row without a key is kept."""
    hit = passage_hits(docs, benchmark, key, text).where(is_contaminated()).select(F.col(key).alias("_hit_key"))
    return docs.join(hit, F.col(key) == F.col("_hit_key"), "left_anti")
