"""Hard negatives for contrastive training, found by filtering vectors on segment summaries.

For an anchor, its nearest rows of the same label are positives; a hard negative of a
positive is a row of another label whose score lies in a stated band below the
positive's.  Scores are inner products of whole numbers.

Each vector is cut into segments, and for each segment its mean and its deviation
(the length of what is left after taking the mean away) are stored.  The inner
product of two segments is the product of their means, times the segment's length, plus
or minus at most the product of their deviations.  Summed over the segments this
bounds a score from both sides.  A search starts with few long segments, drops every row
whose upper bound misses the band or the k-th best lower bound, cuts the rest into
shorter segments, and scores exactly only what is left, so the result is exact.

Rows meet the anchors in blocks of bounded size.  Rows with a null id or label, or a
vector that is null, empty or holds a null or non-finite component, take no part; of
rows with the same id the smallest (label, vector) counts; vectors of different lengths
are never compared.  A score beyond the range of a long counts as the end of that range.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.common import saved
from llm.vectors import as_longs, complete, every, matrix, part, whole_numbers

#: Segments of a vector, one level after the other.
LEVELS = (1, 4, 16)
#: Vectors, and anchors, of a block.
BLOCK, ANCHOR_BLOCK = 8192, 32_768


class SegmentIndex:
    """Vectors with the means and deviations of their segments."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.summaries = [self.summary(values, level) for level in LEVELS] if values.dtype != object else []

    @staticmethod
    def summary(values: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Means times the root of the segments' lengths, and deviations: (rows, segments) each."""
        cuts = np.unique(np.arange(segments) * values.shape[1] // segments)
        lengths = np.diff([*cuts, values.shape[1]])
        sums = np.add.reduceat(values, cuts, axis=1) / np.sqrt(lengths)
        squares = np.add.reduceat(values * values, cuts, axis=1)
        return sums, np.sqrt(np.maximum(squares - sums * sums, 0))

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return as_longs(self.values[rows] @ anchor)

    def best(self, anchor: np.ndarray, rows: np.ndarray, bands: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that hold the ``k`` highest scores within each band (lowest, highest), and maybe others, with their scores."""
        if self.values.dtype == object or anchor.dtype == object:
            return rows, self.scores(rows, anchor.astype(object))
        for (means, deviations), level in zip(self.summaries, LEVELS):
            mean, deviation = (x[0] for x in self.summary(anchor[None, :], level))
            middle, spread = means[rows] @ mean, deviations[rows] @ deviation
            spread += 1e-9 * (np.abs(middle) + spread) + 1e-3  # what rounding may take
            low, high = middle - spread, middle + spread
            kept = np.zeros(len(rows), bool)
            for lowest, highest in bands:
                within = low[(high <= highest) & (low >= lowest)]
                if len(within) >= k:
                    lowest = max(lowest, np.partition(within, -k)[-k])
                kept |= (high >= lowest) & (low <= highest)
            rows = rows[kept]
        return rows, self.scores(rows, anchor)


def _in_blocks(usable: DataFrame, anchors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables keyed so that every block of rows meets every block of anchors of the same length."""
    rows, asked = usable.count(), anchors.count()
    blocks, anchor_blocks = max(1, -(-rows // BLOCK)), max(1, -(-asked // ANCHOR_BLOCK))
    held = usable.withColumn("block", part("vec_id", blocks)).withColumn("anchor_block", every(anchor_blocks))
    wanted = anchors.withColumn("anchor_block", part("vec_id", anchor_blocks)).withColumn("block", every(blocks))
    return wanted, held


def _search(anchors: DataFrame, usable: DataFrame, find: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """What ``find(index, ids, labels, anchor row, anchor vector)`` yields for every anchor and block."""
    wanted, held = _in_blocks(usable, anchors)

    def search(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(wanted) and len(held):
            index = SegmentIndex(whole_numbers(matrix(held["embedding"])))
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            asked = whole_numbers(matrix(wanted["embedding"]))
            for anchor, vector in zip(wanted.drop(columns="embedding").itertuples(), asked):
                found.extend(find(index, ids, labels, anchor, vector))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    key = ["size", "block", "anchor_block"]
    return wanted.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(search, schema)


def hard_negatives(
    vectors: DataFrame,
    anchor_step: int = 100,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, embedding, label).

    Anchors are the rows whose id ``anchor_step`` divides.  Each has its ``positives``
    best rows of the same label, and each of these the ``negatives`` best rows of other
    labels that score between ``least_percent`` and ``most_percent`` of it.  Ties go to
    the smaller id.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & complete(F.col("embedding")))
    doubles = F.col("embedding").cast("array<double>")
    single = valid.groupBy("vec_id").agg(F.min(F.struct("label", doubles.alias("embedding"))).alias("row"))
    usable = saved(single.select("vec_id", "row.*", F.size("row.embedding").alias("size")))
    anchors = usable.where(F.col("vec_id") % anchor_step == 0)

    def same_label(index: SegmentIndex, ids: np.ndarray, labels: np.ndarray, anchor, vector: np.ndarray) -> Iterator[tuple]:
        rows = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
        rows, scores = index.best(vector, rows, [(-np.inf, np.inf)], positives)
        for i in np.lexsort((ids[rows], ~scores))[:positives]:
            yield anchor.vec_id, ids[rows[i]], scores[i]

    near = _search(anchors, usable, same_label, "anchor_id long, positive_id long, positive_score long")
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= positives)
    pairs = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs"))
    paired = saved(anchors.join(pairs, "vec_id").select("*", F.col("pairs.positive_id"), F.col("pairs.positive_score")).drop("pairs"))

    def other_label(index: SegmentIndex, ids: np.ndarray, labels: np.ndarray, anchor, vector: np.ndarray) -> Iterator[tuple]:
        scored = [(int(i), int(s)) for i, s in zip(anchor.positive_id, anchor.positive_score)]
        bands = [(-(-least_percent * s // 100), most_percent * s // 100) for _, s in scored]
        rows, scores = index.best(vector, np.flatnonzero(labels != anchor.label), bands, negatives)
        order = np.lexsort((ids[rows], ~scores))
        rows, scores = rows[order], scores[order]
        for (positive_id, positive_score), (lowest, highest) in zip(scored, bands):
            for i in np.flatnonzero((scores >= lowest) & (scores <= highest))[:negatives]:
                yield anchor.vec_id, positive_id, ids[rows[i]], positive_score, scores[i]

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hardest_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = saved(_search(paired, usable, other_label, schema))  # as a caller may need no column, such as for a count
    ranked = found.withColumn("rank", F.row_number().over(hardest_first))
    return ranked.where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
