"""What the vector searches share: valid vectors, and matching groups of bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every so many ids a vector is a query.
QUERY_STEP = 50
K = 5
#: A component x becomes floor(SCALE * x).
SCALE = 256
LONG = np.iinfo(np.int64)


def complete(vector: Column) -> Column:
    """Whether ``vector`` has components, none of them null or non-finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def is_query(vec_id: Column) -> Column:
    return vec_id % QUERY_STEP == 0


def part(key: str, parts: Column | int) -> Column:
    """One of ``parts`` equal parts, by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.lit(5), key), parts if isinstance(parts, Column) else F.lit(parts)).cast("int")


def every(parts: Column | int) -> Column:
    """A row for each of ``parts`` parts."""
    return F.explode(F.sequence(F.lit(0), (parts if isinstance(parts, Column) else F.lit(parts)).cast("int") - 1))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix of doubles."""
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of each component: as longs where a hundred times any score fits in one, else as Python's integers."""
    scaled = np.floor(vectors * SCALE)
    if np.abs(scaled).max(initial=0) ** 2 * vectors.shape[1] < LONG.max / 200:
        return scaled.astype(np.int64)
    return np.vectorize(lambda x: int(x * SCALE // 1) if abs(x) < 2**52 else int(x) * SCALE, otypes=[object])(vectors)


def as_longs(scores: np.ndarray) -> np.ndarray:
    """Inner products of :func:`whole_numbers` as longs; those beyond the range of a long count as its end."""
    return np.array([min(max(s, LONG.min), LONG.max) for s in scores], np.int64) if scores.dtype == object else scores


def ranked(found: DataFrame, score: str, k: int) -> DataFrame:
    """The ``k`` best of (query_id, vec_id, score) for each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc(score), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", score)
