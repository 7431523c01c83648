"""Exact largest inner products by pivot tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 24
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096
SCALE = 256
STEP = 64


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(SCALE * x), short ones filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


class PivotTable:
    """Vectors with their distances to some of them, the pivots.

    A further component gives all vectors the same length, so that the nearest to a
    query are those with the largest inner product, and the triangle inequality
    holds.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = (self.vectors**2).sum(1)
        self.square = squares.max(initial=0)
        self.rest = np.sqrt(self.square - squares)
        some = np.unique(np.linspace(0, len(ids) - 1, PIVOTS).astype(int))
        self.pivots, self.pivot_rest = self.vectors[some], self.rest[some]
        inner = self.vectors @ self.pivots.T + np.outer(self.rest, self.pivot_rest)
        self.distances = np.sqrt(np.maximum(2 * self.square - 2 * inner, 0)).T

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best vectors but the query's own, ties to smaller ids.

        A vector is at least as far as its distance to any pivot differs from the
        query's. Vectors are taken by the largest of these bounds, until the next
        bound exceeds the k-th distance found.
        """
        own = query @ query
        to_pivots = np.sqrt(np.maximum(own + self.square - 2 * (self.pivots @ query), 0))
        bounds = np.abs(self.distances - to_pivots[:, None]).max(0)
        order = np.argsort(bounds, kind="stable")
        order = order[self.ids[order] != query_id]
        slack = 1e-6 * (1 + np.sqrt(own + self.square))
        rows, scores, at, step = np.empty(0, int), np.empty(0), 0, STEP
        while at < len(order):
            if len(scores) >= k and bounds[order[at]] > np.sqrt(max(own + self.square - 2 * scores[-1], 0)) + slack:
                break
            new = order[at : at + step]
            rows, scores = np.append(rows, new), np.append(scores, self.vectors[new] @ query)
            top = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores, at, step = rows[top], scores[top], at + step, 2 * step
        return self.ids[rows], scores


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; a row with the
    query's own key is left out. Components count as floor(256 * x), and products
    are exact up to 2 ** 53. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without a key. Shorter vectors count as
    filled up with zeros. Of rows with the same key the least vector counts.

    Each block of queries meets each block of vectors in one task; the best of the
    blocks are then ranked.
    """
    def plain(rows: DataFrame) -> DataFrame:
        found = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"))
        return found.where(F.col("id").isNotNull() & usable("v")).groupBy("id").agg(F.min("v").alias("v"))

    asked, rows = plain(queries), plain(vectors)
    many, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    n_asked, asked_width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    width = max(width, asked_width)
    of_queries, of_vectors = max(1, -(-n_asked // QUERY_BLOCK)), max(1, -(-many // VECTOR_BLOCK))

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = asked.select("id", "v", own(of_queries).alias("q"), blocks(of_vectors).alias("b"))
    right = rows.select("id", "v", own(of_vectors).alias("b"), blocks(of_queries).alias("q"))

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        ids, found, scores = [], [], []
        if some.num_rows and block.num_rows:
            table = PivotTable(block["id"].to_numpy(), matrix(block["v"], width))
            for query_id, query in zip(some["id"].to_pylist(), matrix(some["v"], width)):
                best, products = table.best(query_id, query, k)
                ids += [query_id] * len(best)
                found.append(best)
                scores.append(products)
        flat = lambda parts: pa.array(np.concatenate([np.empty(0, np.int64), *(p.astype(np.int64) for p in parts)]))
        return pa.table({"query_id": pa.array(ids, pa.int64()), "vec_id": flat(found), "score": flat(scores)})

    best = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
