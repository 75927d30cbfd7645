"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are turned into small integers, and each block of them gets an index: for
each dimension, the rows in order of their quantised component, cut into segments
of equal impact.  A query's segments, over all dimensions, are processed in falling
order of what they can add to a score.  Once enough is known, a row can still be
among the best only if its sum, with all that is left to add, reaches the k-th best
sum without it.  Processing stops when that leaves few rows, or when no segment is
left; these rows are scored exactly, so the result is exact either way.

Every block of vectors meets every block of the given queries; each pair yields k rows for
each query.  Where components are so far apart that segments would be many and nearly empty,
all rows of a block are scored exactly.  Vectors that are null or hold a null or non-finite component take
no part; vectors of different lengths are never compared; a score beyond the range of a long counts as its end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.common import saved
from llm.vectors import K, as_longs, complete, every, is_query, matrix, part, ranked, whole_numbers

#: Neighbouring integers that share a segment.
STEP = 4
#: Segments of a block at most; beyond that it has no index.
SEGMENTS = 1 << 18
#: Vectors, and queries, of a block.
BLOCK, QUERY_BLOCK = 8192, 4096
#: Rounds in which a query's segments are processed; the proof is tried after each.
ROUNDS = 6
#: Processing stops when no more rows than this can be among the best.
FEW = 200


def best_rows(values: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, rows that hold its ``k`` highest inner products, and maybe others, with their exact scores."""
    exact = values.dtype == object or queries.dtype == object
    if exact or (int(values.max()) - int(values.min())) // STEP * values.shape[1] > SEGMENTS:
        every_row = np.arange(len(values))
        return ((every_row, as_longs(values @ query)) for query in queries)
    index = ImpactIndex(values)
    return (index.best(query, k) for query in queries)


class ImpactIndex:
    """Segments of rows with the same quantised component, for each dimension of a block."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        level = np.floor_divide(values, STEP).astype(np.int64)
        low, high = int(level.min()), int(level.max())
        self.levels = np.arange(low, high + 1) * STEP
        width = high - low + 1
        segment = (level - low + np.arange(values.shape[1]) * width).T.ravel()
        self.rows = np.tile(np.arange(len(values), dtype=np.int32), values.shape[1])[np.argsort(segment, kind="stable")]
        self.sizes = np.bincount(segment, minlength=width * values.shape[1])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.filled = self.sizes > 0

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold the ``k`` highest inner products with ``query``, and maybe others, with their exact scores."""
        impact = np.maximum(query[:, None] * self.levels, query[:, None] * (self.levels + STEP - 1))
        filled = self.filled.reshape(impact.shape)
        impact = impact - np.where(filled, impact, np.iinfo(np.int64).max).min(axis=1, keepdims=True)
        unsure = int(np.abs(query).sum()) * (STEP - 1)  # how far a sum of impacts may lie above the score
        flat = impact.ravel()
        order = np.flatnonzero(self.filled)
        order = order[np.argsort(-flat[order], kind="stable")]
        cuts = np.searchsorted(np.cumsum(self.sizes[order]), np.linspace(0, len(self.rows), ROUNDS + 1)[1:-1])
        sums = np.zeros(len(self.values))
        for done in np.split(order, cuts):
            if not len(done):
                continue
            rows = np.concatenate([self.rows[a : a + n] for a, n in zip(self.starts[done].tolist(), self.sizes[done].tolist())])
            sums += np.bincount(rows, np.repeat(flat[done], self.sizes[done]), len(sums))
            # no dimension can still add more than the last processed impact, nor more than its largest
            left = 0 if done[-1] == order[-1] else int(np.minimum(np.where(filled, impact, 0).max(axis=1), flat[done[-1]]).sum())
            least = np.partition(sums, -k)[-k] - unsure if len(sums) > k else -np.inf
            possible = np.flatnonzero(sums + left >= least)
            if len(possible) <= FEW:
                break
        return possible, self.values[possible] @ query


def highest(vectors: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products for each query of ``vectors`` (vec_id, embedding, ...)."""
    usable = saved(vectors.where(complete(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("size")))
    sizes = usable.agg(F.count("*").alias("all"), F.count_if(is_query(F.col("vec_id"))).alias("queries")).first()
    blocks, query_blocks = (max(1, -(-sizes[n] // most)) for n, most in (("all", BLOCK), ("queries", QUERY_BLOCK)))
    held = usable.withColumn("block", part("vec_id", blocks)).withColumn("query_block", every(query_blocks))
    asked = usable.where(is_query(F.col("vec_id"))).withColumn("query_block", part("vec_id", query_blocks)).withColumn("block", every(blocks))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(held):
            values, queries = (whole_numbers(matrix(side["vector"])) for side in (held, asked))
            ids = held["vec_id"].to_numpy()
            for query_id, (places, scores) in zip(asked["vec_id"], best_rows(values, queries, k + 1)):  # one more, as the query may be among them
                found = ((-s, i) for s, i in zip(scores.tolist(), ids[places].tolist()) if i != query_id)
                rows += [(query_id, i, -s) for s, i in heapq.nsmallest(k, found)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    key = ["size", "block", "query_block"]
    found = asked.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score long")
    return ranked(found, "score", k)
