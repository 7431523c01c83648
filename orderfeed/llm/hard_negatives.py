"""Hard negatives of anchors, by exact inner products from matrix products modulo small primes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderfeed.llm.common import stored
from orderfeed.llm.nearest import matrix, usable

#: Anchors and rows that meet in one task. A task holds one block of each and ``TILE`` anchors' products at a time.
ANCHOR_BLOCK, ROW_BLOCK, TILE = 1 << 14, 1 << 15, 32
#: float32 holds all whole numbers up to this.
EXACT = 1 << 24
#: Products are compared in 64 bits, as hundredths.
LARGEST = 1 << 56


def primes_below(limit: int) -> Iterator[int]:
    return (n for n in range(limit - 1, 2, -1) if all(n % d for d in range(2, int(n**0.5) + 1)))


@dataclass
class Residues:
    """Primes whose product is more than twice the largest inner product, each small enough for float32.

    A residue lies between -p/2 and p/2, so a sum of ``width`` products of two
    residues stays below 2 ** 24 and comes out exact in any order of summing.
    """

    primes: list[int]

    @classmethod
    def for_products(cls, width: int, largest: int) -> Residues:
        if largest >= LARGEST:
            raise ValueError("inner products must be below 2 ** 56")
        limit = 2 * int((EXACT / max(width, 1)) ** 0.5)
        chosen, product = [], 1
        for prime in primes_below(limit):
            chosen, product = [*chosen, prime], product * prime
            if product > 2 * largest:
                return cls(chosen)
        raise ValueError(f"vectors of {width} components are too wide")

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Vectors modulo each prime, as float32."""
        return [(vectors - p * np.round(vectors / p)).astype(np.float32) for p in self.primes]

    def products(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Exact inner product of every row of ``left`` with every row of ``right``.

        The digits of a product in the mixed radix of the primes follow one after
        another from its residues; no intermediate is larger than the result.
        """
        total, radix = np.zeros((len(left[0]), len(right[0])), np.int64), 1
        for p, a, b in zip(self.primes, left, right):
            residue = (a @ b.T).astype(np.int64)
            digit = (residue - total % p) * pow(radix, -1, p) % p
            total += radix * np.where(digit > p // 2, digit - p, digit)
            radix *= p
        return total


def best_of_each(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row, ties to smaller ids; ``ids`` ascend."""
    lowest = np.iinfo(np.int64).min
    held = np.where(allowed, scores, lowest)
    if held.shape[1] > k:  # all that reach the k-th score stay for now
        held[held < np.partition(held, -k, 1)[:, -k, None]] = lowest
    row, column = np.nonzero(held > lowest)
    order = np.lexsort((column, -held[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels not nearer than that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are exact inner products of
    floor(256 * x); ties go to smaller keys. A negative's score lies between
    ``least_percent`` of the positive's and the positive's own, so a positive with a
    score below 0 has none.

    Rows without key or label take no part, nor do those whose vector is null or
    holds a null or non-finite component. Shorter vectors count as filled up with
    zeros. Of rows with the same key the least counts. An empty table gives no rows.

    Blocks of anchors meet blocks of rows twice: to find positives, then to select
    negatives in the window that each positive opens.
    """
    def plain(rows: DataFrame) -> DataFrame:
        found = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("v"))
        able = found.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable("v"))
        return able.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")

    rows, asked = stored(plain(vectors), "vectors"), stored(plain(anchors), "anchors")
    size = F.aggregate("v", F.lit(0.0), lambda total, x: total + F.pow(F.floor(256 * x.cast("double")).cast("double"), 2))
    about = lambda some: some.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0)), F.coalesce(F.max(size), F.lit(0.0))).first()
    (many, width, longest), (n_asked, asked_width, asked_longest) = about(rows), about(asked)
    width = max(width, asked_width)
    residues = Residues.for_products(width, int((longest * asked_longest) ** 0.5 * 1.001) + 1)
    of_anchors, of_rows = max(1, -(-n_asked // ANCHOR_BLOCK)), max(8, -(-many // ROW_BLOCK))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = rows.select("id", "label", "v", own(of_rows).alias("b"), every(of_anchors).alias("a"))

    def meet(left: DataFrame, windowed: bool, k: int) -> DataFrame:
        """The best ``k`` rows of each block for each row of ``left``: of the same label, or of others inside a window."""
        def search(some: pa.Table, block: pa.Table) -> pa.Table:
            parts = []
            if some.num_rows and block.num_rows:
                block = block.sort_by("id")
                ids, labels = block["id"].to_numpy(), block["label"].combine_chunks().dictionary_encode()
                codes = labels.indices.to_numpy()
                theirs = pc.index_in(some["label"].combine_chunks(), value_set=labels.dictionary).fill_null(-1).to_numpy()
                held, split = residues.split(matrix(block["v"], width)), residues.split(matrix(some["v"], width))
                for at in range(0, some.num_rows, TILE):
                    here = slice(at, at + TILE)
                    scores, same = residues.products([part[here] for part in split], held), theirs[here, None] == codes
                    own_ids = some["id"].to_numpy()[here]
                    if not windowed:
                        found = [best_of_each(scores, ids, same & (own_ids[:, None] != ids), k)]
                        limits = [np.full(len(own_ids), None)]
                    else:
                        limits = np.array([x + [None] * (positives - len(x)) for x in some["scores"][at : at + TILE].to_pylist()], object).T
                        found = []
                        for limit in limits:
                            top = np.array([-1 if x is None else x for x in limit], np.int64)[:, None]
                            inside = (scores <= top) & (scores >= -(-least_percent * top // 100))
                            found.append(best_of_each(scores, ids, ~same & inside & (top >= 0), k))
                    for limit, (row, column) in zip(limits, found):
                        parts.append((own_ids[row], ids[column], scores[row, column], limit[row]))
            columns = [np.concatenate([part[i] for part in parts]) if parts else [] for i in range(4)]
            return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("anchor_id", "id", "score", "positive_score"), columns)})

        return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(
            search, "anchor_id long, id long, score long, positive_score long")

    best = lambda *of: F.row_number().over(Window.partitionBy(*of).orderBy(F.desc("score"), "id"))
    blocks = asked.select("id", "label", "v", own(of_anchors).alias("a"))
    near = meet(blocks.withColumn("b", every(of_rows)), False, positives)
    chosen = stored(near.withColumn("place", best("anchor_id")).where(F.col("place") <= positives)
                    .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # positives with the same score open the same window
    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    hard = meet(blocks.join(windows, "id").withColumn("b", every(of_rows)), True, negatives)
    ranks = hard.withColumn("rank", best("anchor_id", "positive_score")).where(F.col("rank") <= negatives)
    return chosen.join(ranks, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
