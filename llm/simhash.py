"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A document's fingerprint has a bit for each bit of its shingles' 64-bit hashes,
set where more than half of the hashes have it.  Documents whose fingerprints
differ in few bits are near duplicates, and so are documents linked by a chain
of such pairs.

Only distinct fingerprints are searched.  Fingerprints within ``max_bits`` bits
of each other agree in at least one of ``max_bits + 1`` equal parts of the
word, so each fingerprint is sent to one group for each part, and groups are
spread over the tasks.  Inside a group the fingerprints are sorted by Gray
rank, in which neighbours differ in few bits; runs of neighbours form the
nodes of a tree, and each node holds the bits on which all fingerprints below
it agree.  A search goes down from the top, adds up the differences to these
shared bits, each counted once, and leaves a node with everything below it as
soon as the sum exceeds ``max_bits``.  Each task returns a spanning forest of
the links, never all pairs, so a group of many copies yields few rows.

Texts without words, and null texts, have the fingerprint zero and are linked
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.common import ROW_KEY, saved, with_row_key
from llm.components import connected_components

#: Fingerprints or nodes below one node of the tree.
FAN_OUT = 16
#: Fingerprints that are searched for at a time.
BATCH = 2048
#: A group with more fingerprints is divided by a second part of their bits.
LARGE_GROUP = 20_000


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()  # on bytes, both concern ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends + 1 - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of ``text`` as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return simhash(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over distinct fingerprints in Gray order.

    ``levels`` runs from the leaves (single fingerprints) to the top.  Each
    level has, for every node, the bits in which all its fingerprints agree
    and its parent's do not (``mask``), and their values (``value``).
    """

    def __init__(self, values: np.ndarray) -> None:
        self.values = values[np.argsort(gray_rank(values))]
        every = np.uint64(0xFFFFFFFFFFFFFFFF)
        shared = [(np.full(len(values), every), self.values)]
        while len(shared[-1][0]) > FAN_OUT:
            mask, value = shared[-1]
            first = np.arange(0, len(mask), FAN_OUT)
            ones = np.bitwise_and.reduceat(value & mask, first)
            zeros = np.bitwise_and.reduceat(~value & mask, first)
            shared.append((ones | zeros, ones))
        self.levels = []
        for (mask, value), above in zip(shared, [*shared[1:], None]):
            new = mask if above is None else mask & ~np.repeat(above[0], FAN_OUT)[: len(mask)]
            self.levels.append((new, value & new))

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``queries``, place in ``self.values``) at most ``max_bits`` bits apart."""
        top = len(self.levels[-1][0])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        apart = np.zeros(len(query), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            mask, value = self.levels[depth]
            apart = apart + np.bitwise_count((queries[query] & mask[node]) ^ value[node])
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
            if depth:
                below = len(self.levels[depth - 1][0])
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                there = node < below
                query, node, apart = query[there], node[there], apart[there]
        return query, node


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (the smallest known member of each place's set) after joining the sets of ``a`` and ``b``."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        open_ = low < high
        if not open_.any():
            return parent
        np.minimum.at(parent, high[open_], low[open_])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within one group, as pairs of fingerprints."""
    index = GrayIndex(values)
    parent = np.arange(len(values))
    for first in range(0, len(values), BATCH):
        query, place = index.search(index.values[first : first + BATCH], max_bits)
        later = place > query + first
        parent = _roots(parent, query[later] + first, place[later])
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return index.values[linked], index.values[parent[linked]]


def _part(part: int, parts: int) -> tuple[int, int]:
    """First bit and width of one of ``parts`` near-equal parts of 64 bits."""
    first = 64 * part // parts
    return first, 64 * (part + 1) // parts - first


def _bits(value: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1))


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has one column, fingerprint, without repeats.  A group that
    is large, as one part of the word is common to very many, is divided by a
    second part in the same way: the rest of the bits differ in ``max_bits`` at
    most, too, so no link is lost.
    """
    parts = max_bits + 1
    value = F.col("fingerprint")
    keyed = fingerprints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(p).alias("part"), _bits(value, *_part(p, parts)).alias("bits")) for p in range(parts)])).alias("key"),
    ).select("fingerprint", "key.part", "key.bits")
    sizes = keyed.groupBy("part", "bits").count().where("count > 1")
    keyed = keyed.join(sizes, ["part", "bits"])

    def finer(part: int) -> Column:
        """Groups within the groups of ``part``: by ``parts`` parts of the bits outside it."""
        first, width = _part(part, parts)
        low = value.bitwiseAND(F.lit((1 << first) - 1))
        rest = low.bitwiseOR(F.shiftleft(F.shiftrightunsigned(value, first + width), first)) if first + width < 64 else low
        left = 64 - width
        cuts = [left * i // parts for i in range(parts + 1)]
        return F.array(*[F.struct(F.lit(i).alias("sub"), _bits(rest, a, b - a).alias("sub_bits")) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])

    whole = F.array(F.struct(F.lit(-1).alias("sub"), F.lit(0).cast("long").alias("sub_bits")))
    by_part = whole
    for p in range(parts):
        by_part = F.when(F.col("part") == p, finer(p)).otherwise(by_part)
    keyed = keyed.withColumn("sub", F.explode(F.when(F.col("count") > LARGE_GROUP, by_part).otherwise(whole)))
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # stated, so that few bytes still mean many tasks
    spread = keyed.select("part", "bits", "sub.*", "fingerprint").repartition(tasks, "part", "bits", "sub", "sub_bits")
    spread = spread.sortWithinPartitions("part", "bits", "sub", "sub_bits")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for values in _groups(batches):
            if len(values) > 1:
                a, b = _links(values, max_bits)
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return spread.mapInPandas(search, "a long, b long")


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The fingerprints of each group of a partition sorted by group."""
    key, held = None, []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[["part", "bits", "sub", "sub_bits"]].to_numpy()
        values = batch["fingerprint"].to_numpy().view(np.uint64)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and tuple(keys[a]) != key:
                yield np.concatenate(held)
                held = []
            key = tuple(keys[a])
            held.append(values[a:b])
    if held:
        yield np.concatenate(held)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text, ...).

    component_id is the smallest doc_id that a chain of links reaches, the
    document's own included; fingerprint is written as 16 hex digits.
    """
    marked = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    groups = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    member = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = member.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    linked = member.join(smallest, "component").select("fingerprint", "smallest_id")
    labels = groups.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id"))
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id, or of several such that with the smallest text hash.

    Ids may be null or repeated: rows are told apart by a key of their own, and
    those without an id are taken only where no other is in the group.
    """
    columns = docs.columns
    docs = with_row_key(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), ROW_KEY)
    marked = docs.select(fingerprint(F.col("text"), shingle_words).alias("fingerprint"), rank.alias("rank"))
    groups = saved(marked.groupBy("fingerprint").agg(F.min("rank").alias("first")))
    found = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    member = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    kept = member.groupBy(F.coalesce("component", "fingerprint").alias("group")).agg(F.min("first").alias("first"))
    return docs.join(kept.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").select(*columns)
