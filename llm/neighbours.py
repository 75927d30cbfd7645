"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Each table projects the unit vectors onto a few random directions and cuts each
projection into equal cells; a bucket is one cell for each direction.  What a neighbour at
a given cosine projects to is normally distributed around the query's own
projection, so the chance that it lies in a bucket is known.  A query visits
the buckets in falling order of that chance until it has covered ``REACH`` of it.  The
candidates of all tables are compared by their exact cosines.

The cosine to expect comes from a bounded sample, in which neighbours are farther
away than among all vectors, so that rather more buckets are visited than needed.
A query whose neighbours turn out to be farther away than that visits buckets again, as
many as its own cosine calls for.  One that still has too few is compared with all vectors.

Equal vectors are searched, and searched for, once.  Buckets with very many vectors or
queries are divided into parts that meet pair by pair, so no task gets a whole one.

Vectors that are null, all zero or hold a null or non-finite component take no part.
All vectors must have the same number of components.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.common import saved
from llm.vectors import K, complete, every, is_query, matrix, part, ranked

TABLES = 2
CELL = 1.0
#: Share of the chance to cover in each table; with two tables a neighbour is missed in one of 30 cases.
REACH = 0.82
#: Vectors that a bucket holds on average; it fixes the number of directions.
BUCKET = 4096
#: Vectors, and queries, of a bucket that one task compares.
PART = 8192
#: Vectors from which the cosine to expect is estimated, and how many of them are compared with the rest.
SAMPLE, SAMPLE_QUERIES = 20_000, 200


def _directions(table: int, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([4, table])
    return rng.standard_normal((width, count)), rng.uniform(0, CELL, count)


def _bucket(cells: np.ndarray) -> np.ndarray:
    """A number for each row of cells."""
    number = np.zeros(len(cells), np.int64)
    for column in cells.T:
        number = number * 1_000_003 + column.astype(np.int64)
    return number


def _probes(projected: np.ndarray, shift: np.ndarray, cosine: float, reach: float) -> list[tuple[int, ...]]:
    """Buckets in falling order of the chance that they hold a neighbour, until ``reach`` is covered."""
    spread = sqrt(max(1 - cosine**2, 1e-6)) * sqrt(2)
    choices = []
    for value, offset in zip(projected, shift):
        low = int(np.floor((cosine * value - 4 * spread + offset) / CELL))
        high = int(np.floor((cosine * value + 4 * spread + offset) / CELL))
        edges = [erf((c * CELL - offset - cosine * value) / spread) / 2 for c in range(low, high + 2)]
        choices.append(sorted(((b - a, low + i) for i, (a, b) in enumerate(zip(edges, edges[1:]))), reverse=True))
    chance = lambda at: float(np.prod([c[i][0] for c, i in zip(choices, at)]))
    start = (0,) * len(choices)
    queue, seen, covered, found = [(-chance(start), start)], {start}, 0.0, []
    while queue and covered < reach:
        negative, at = heapq.heappop(queue)
        covered -= negative
        found.append(tuple(c[i][1] for c, i in zip(choices, at)))
        for n in range(len(at)):
            after = at[:n] + (at[n] + 1,) + at[n + 1 :]
            if after[n] < len(choices[n]) and after not in seen:
                seen.add(after)
                heapq.heappush(queue, (-chance(after), after))
    return found


def _expected_cosine(vectors: DataFrame, k: int) -> float:
    """The cosine that nine in ten vectors of a bounded sample reach with their k-th neighbour."""
    rows = vectors.select("vector").orderBy(F.xxhash64(F.lit(4), "vec_id")).limit(SAMPLE).toPandas()
    if len(rows) < 2:
        return 0.0
    units = matrix(rows["vector"])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosines = np.sort(units[:SAMPLE_QUERIES] @ units.T, axis=1)
    return float(np.clip(np.quantile(cosines[:, -min(k + 1, len(units))], 0.1), 0, 0.999))


def nearest(vectors: DataFrame, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query of ``vectors`` (vec_id, embedding, ...)."""
    usable = vectors.where(complete(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    content = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    usable = saved(usable.select("vec_id", F.col("embedding").alias("vector"), content.alias("content")))
    # of equal vectors, only the k + 1 smallest ids can be among anyone's k nearest
    order = Window.partitionBy("content").orderBy("vec_id")
    first = usable.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = saved(first.groupBy("content").agg(F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"), F.collect_list("vec_id").alias("members")))
    count = distinct.count()
    width = len(distinct.select("vector").first()["vector"]) if count else 1
    cosine = _expected_cosine(distinct, k)
    directions = max(1, round(np.log(max(count / BUCKET, 1)) / np.log(4)))
    tables = [_directions(t, width, directions) for t in range(TABLES)]

    def hashed(batches: Iterator[pd.DataFrame], probe: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            units = matrix(batch["vector"])
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            for table, (axes, shift) in enumerate(tables):
                projected = units @ axes
                if not probe:
                    yield batch.assign(table=table, bucket=_bucket(np.floor((projected + shift) / CELL)))
                    continue
                found = [_probes(row, shift, cosine, REACH) for row, cosine in zip(projected, batch["cosine"])]
                repeated = batch.drop(columns="cosine").loc[batch.index.repeat([len(f) for f in found])]
                yield repeated.assign(table=table, bucket=_bucket(np.array([b for f in found for b in f])))

    asked = usable.where(is_query(F.col("vec_id")))
    queries = distinct.select("content", "vector").join(asked.select("content").distinct(), "content", "left_semi")
    queries = queries.select(F.col("content.a").alias("a"), F.col("content.b").alias("b"), "vector")
    index = distinct.select("vec_id", "members", "vector").mapInPandas(
        lambda x: hashed(x, False), "vec_id long, members array<long>, vector array<float>, table int, bucket long"
    )
    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        columns = ["a", "b", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame(columns=columns)
        own, others = matrix(asked["vector"]), matrix(held["vector"])
        lengths, most = np.linalg.norm(others, axis=1), min(k + 1, len(others))
        rows = []
        for first_row in range(0, len(own), 512):
            block = own[first_row : first_row + 512]
            near_all = block @ others.T / lengths
            least = np.partition(near_all, -most, axis=1)[:, -most] - 1e-9 * np.linalg.norm(block, axis=1)  # ties differ by rounding here
            for a, b, query, reached in zip(asked["a"][first_row:], asked["b"][first_row:], block, near_all >= least[:, None]):
                places = np.flatnonzero(reached)
                near = others[places]
                cosines = (near * query).sum(axis=1) / (np.sqrt((near * near).sum(axis=1)) * np.sqrt((query * query).sum()))
                found = [(-c, int(i)) for c, place in zip(cosines.tolist(), places) for i in held["members"].iat[place]]
                rows += [(a, b, i, -c) for c, i in heapq.nsmallest(k + 1, found)]
        return pd.DataFrame(rows, columns=columns)

    def compared(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
        found = left.select("a", "b", "vector", *key).groupBy(key).cogroup(right.select("vec_id", "members", "vector", *key).groupBy(key))
        return found.applyInPandas(compare, "a long, b long, vec_id long, score double")

    def visited(queries: DataFrame) -> DataFrame:
        """What the buckets hold that each of ``queries`` (a, b, vector, cosine) visits."""
        probes = queries.mapInPandas(lambda x: hashed(x, True), "a long, b long, vector array<float>, table int, bucket long")
        key = ["table", "bucket"]
        sizes = index.groupBy(key).agg(F.ceil(F.count("*") / PART).alias("parts")).join(probes.groupBy(key).agg(F.ceil(F.count("*") / PART).alias("query_parts")), key)
        left = probes.join(sizes, key).withColumn("query_part", part("a", F.col("query_parts"))).withColumn("part", every(F.col("parts")))
        right = index.join(sizes, key).withColumn("part", part("vec_id", F.col("parts"))).withColumn("query_part", every(F.col("query_parts")))
        return compared(left, right, [*key, "part", "query_part"])

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("a", "b").orderBy(F.desc("score"), "vec_id")
        return saved(found.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n"))

    def with_last(found: DataFrame) -> DataFrame:
        """The queries with the cosine of their k-th neighbour, null where fewer are found; each query finds itself, too."""
        last = found.groupBy("a", "b").agg(F.when(F.count("*") > k, F.min("score")).alias("last"))
        return queries.join(last, ["a", "b"], "left")

    found = best(visited(queries.withColumn("cosine", F.lit(cosine))))
    far = with_last(found).where(F.col("last").isNull() | (F.col("last") < cosine))
    far = saved(far.select("a", "b", "vector", F.greatest(F.lit(0.0), F.coalesce("last", F.lit(0.0))).alias("cosine")))
    if not far.isEmpty():
        found = best(found.unionAll(visited(far)))
        few = saved(with_last(found).where("last is null").select("a", "b", "vector"))
        lacking = few.count()
        if lacking:
            parts, query_parts = -(-count // PART), -(-lacking // PART)
            left = few.withColumn("query_part", part("a", query_parts)).withColumn("part", every(parts))
            right = distinct.withColumn("part", part("vec_id", parts)).withColumn("query_part", every(query_parts))
            found = best(found.unionAll(compared(left, right, ["part", "query_part"])))
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("content.a").alias("a"), F.col("content.b").alias("b"))
    return ranked(asked.join(found, ["a", "b"]).where("query_id <> vec_id"), "score", k)
