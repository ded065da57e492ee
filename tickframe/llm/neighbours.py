"""Approximate nearest neighbours by counting collisions on random projections.

Vectors are projected onto many random lines, each kept as a sorted array.
Around a query, a window on every line widens step by step (virtual
rehashing: no hash table is built again). A vector that falls into enough of
the windows is compared exactly. Vectors within distance ``r`` of the query
are very likely to do so once the windows fit ``r``, so the search stops when
enough neighbours lie within the current ``r``.

Queries and vectors are dealt into blocks, and every pair of blocks is
searched by a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINES = 96
#: Half-width of a window in units of the distance searched, and the share of windows a vector must fall into.
#: A vector at exactly that distance falls into 77 % of the windows on average.
HALF_WIDTH, MIN_SHARE = 1.2, 0.67
GROWTH = 1.06


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, seed: int) -> list[tuple]:
    """``(query id, vector id, distance)`` of each query's ``k`` nearest vectors found in one block, itself left out."""
    lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
    places, asked = vectors @ lines, queries @ lines
    order = np.argsort(places, axis=0)
    places = np.take_along_axis(places, order, axis=0)
    order = np.ascontiguousarray(order.T)
    # Typical distance: projections of two vectors differ by it times a standard normal number.
    typical = float(np.sqrt(2 * places.var(axis=0).mean())) or 1.0
    radii = typical * 0.5 * GROWTH ** np.arange(40)
    reach = np.append(HALF_WIDTH * radii, np.inf)
    left = np.stack([np.searchsorted(places[:, i], asked[:, i, None] - reach, "left") for i in range(LINES)], axis=2)
    right = np.stack([np.searchsorted(places[:, i], asked[:, i, None] + reach, "right") for i in range(LINES)], axis=2)
    found = []
    for q, query in enumerate(queries):
        hits = np.zeros(len(vectors), np.int64)
        seen = ids == query_ids[q]
        near, near_ids = np.empty(0), np.empty(0, ids.dtype)
        low = high = None
        for step in range(len(reach)):
            a, b = left[q, step], right[q, step]
            if low is None:
                parts = [order[i, a[i] : b[i]] for i in range(LINES)]
            else:
                parts = [order[i, a[i] : low[i]] for i in range(LINES)] + [order[i, high[i] : b[i]] for i in range(LINES)]
            low, high = a, b
            hits += np.bincount(np.concatenate(parts), minlength=len(vectors))
            fresh = np.flatnonzero((hits >= MIN_SHARE * LINES) & ~seen)
            seen[fresh] = True
            near = np.append(near, np.sqrt(((vectors[fresh] - query) ** 2).sum(axis=1)))
            near_ids = np.append(near_ids, ids[fresh])
            best = np.lexsort((near_ids, near))[:k]
            near, near_ids = near[best], near_ids[best]
            if len(near) == k and step < len(radii) and near[-1] <= radii[step]:
                break
        found += zip([query_ids[q]] * len(near), near_ids, near)
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 8192, query_rows: int = 2048, seed: int = 11,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` nearest vectors found, by Euclidean distance.

    ``queries`` has the columns of ``vectors``; a query is never its own
    neighbour. Ties go to the smaller id. Vectors that are null, zero, or
    hold a null or non-finite component take no part, and vectors are only
    compared with those of the same length. With fewer than ``k`` candidates
    all are returned. Of rows that repeat an id, the smallest vector counts.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_column).cast("array<double>")
        largest = F.array_max(F.transform(v, lambda x: F.coalesce(F.abs(x), F.lit(float("inf")))))  # NaN is above infinity
        return (df.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where((largest > 0) & (largest < float("inf")))
                .groupBy("id").agg(F.min("v").alias("v")))

    rows, asked = usable(vectors), usable(queries)
    blocks, query_blocks = (-(-df.count() // size) or 1 for df, size in ((rows, block_rows), (asked, query_rows)))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))).withColumn("size", F.size("v")))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = search_block(np.stack(left["v"]), left["id"].to_numpy(), np.stack(right["v"]), right["id"].to_numpy(), k, seed)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["block", "query_block", "size"]
    found = (dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
