"""Documents whose sets of word n-grams overlap: an exact similarity join on prefix trees.

Two documents link when their sets' intersection is at least ``least_percent`` of their
union; a group is everything that a chain of links reaches.  Each of two such sets misses
at most a tenth (for 90 percent) of its own n-grams in the other, and three steps use that:

1.  A set with more n-grams than that which no other set holds has no partner.  A fixed
    quarter of all n-grams is enough to show it for nearly every ordinary text.
2.  Of the rest, every set's n-grams are put in one global order, the rarest first.  Two
    linked sets share one among their first tenth, so sets without a common one there, or
    of too different a size, are never compared.
3.  Sets that are still connected meet in one task, in a tree in which those that begin
    alike, now the most common n-gram first, share a path.  A search goes down from the top and adds up
    the overlap of each node once for all sets below it.  It leaves a node as soon as the
    n-grams that remain cannot make up the overlap needed.

Very many connected sets are divided into blocks that meet in pairs.  Within a task a set is
searched for only while it may belong to another group, so that thousands of near copies take few
searches.  Equal sets are compared once, whatever the number of their documents.

N-grams are 64-bit hashes, and sets are told apart by 64-bit hashes of these.  Documents
without words, and null texts, link with nothing.  A null doc_id is never a group's name
while the group has another.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.common import saved
from llm.components import connected_components

#: One of so many n-grams, chosen by hash, is used to find sets that can have no partner.
SHOWN = 4
#: Connected sets that meet in one task; more are divided into blocks of this size.
BLOCK = 4096
#: Levels of the tree over many sets.
LEVELS = 16
#: Texts whose n-grams are held at a time.
ROWS = 256
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """The 64-bit hash of each word, kept for words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 17:
            self.clear()
        value = xxhash.xxh64_intdigest(word)
        if len(word) < 64:
            self[word] = value
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    """Each value scattered over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * FACTOR
    return values ^ (values >> np.uint64(29))


def word_ngrams(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of ``text``; of fewer words, that of the whole sequence."""
    words = (text or "").encode().lower().split()  # on bytes, both concern ASCII only
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = joined * FACTOR + single[i : len(words) - size + i + 1]
    return np.unique(_mixed(joined))


def _with_ngrams(texts: DataFrame, size: int, every: int | None) -> DataFrame:
    """``texts`` with (n, set_id, grams) in place of text: the size and hash of its set, and the n-grams that ``every`` divides, or none."""
    others = [c for c in texts.columns if c != "text"]

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                rows = batch.slice(first, ROWS)
                sizes, ids, shown = [], [], []
                for text in rows["text"]:
                    grams = word_ngrams(text.as_py(), size, hashes)
                    sizes.append(len(grams))
                    ids.append(xxhash.xxh64_intdigest(grams.tobytes()))
                    shown.append(grams[grams % np.uint64(every) == 0] if every else grams[:0])
                ends = np.cumsum([0, *map(len, shown)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(shown).view(np.int64)))
                made = [pa.array(sizes, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), *made], [*others, "n", "set_id", "grams"])

    kept = "".join(f"{name} {kind}, " for name, kind in texts.select(others).dtypes)
    return texts.mapInArrow(ngrams, kept + "n long, set_id long, grams array<long>")


class PrefixTree:
    """Sets in a tree of ``levels`` levels: a node holds what its sets have of one range of the global order."""

    def __init__(self, sets: list[np.ndarray], levels: int) -> None:
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        grams, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # the most common first, so that near copies share long paths
        rank = np.empty(len(grams), np.int64)
        rank[order] = np.arange(len(grams))
        rank = rank[place]
        by_set = np.lexsort((rank, owner))
        self.ranks, self.first = rank[by_set], np.cumsum(self.sizes) - self.sizes
        held = np.cumsum(counts[order])
        ends = np.searchsorted(held, held[-1] * np.arange(1, levels + 1) / levels) + 1
        self.width = len(grams)
        mixed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(self.ranks.astype(np.uint64) + np.uint64(1)))])
        placed = owner * self.width + self.ranks
        node = np.zeros(len(sets), np.int64)
        start = self.first.copy()
        self.levels = []
        self.left = []  # for each level, how many n-grams of each set come after it
        for end in ends:
            stop = np.searchsorted(placed, np.arange(len(sets)) * self.width + end)
            content = np.stack([node.astype(np.uint64), mixed[stop] - mixed[start], (stop - start).astype(np.uint64)], axis=1)
            _, example, child = np.unique(content, axis=0, return_index=True, return_inverse=True)
            child = child.ravel()
            left = self.first + self.sizes - stop
            most_left, smallest = np.zeros(len(example), np.int64), np.full(len(example), self.sizes.max())
            np.maximum.at(most_left, child, left)
            np.minimum.at(smallest, child, self.sizes)
            self.levels.append((node[example], start[example], stop[example], most_left, smallest))
            self.left.append(left)
            node, start = child, stop
        self.leaf = node

    def search(self, query: int, least_percent: int) -> np.ndarray:
        """The sets that link with set number ``query``, itself included."""
        size = self.sizes[query]
        asked = np.zeros(self.width, bool)
        asked[self.ranks[self.first[query] : self.first[query] + size]] = True
        above = np.zeros(1, np.int64)  # the overlap down to each node of the level above; -1: left
        for (parent, start, stop, most_left, smallest), left in zip(self.levels, self.left):
            overlap = np.full(len(parent), -1)
            alive = np.flatnonzero(above[parent] >= 0)
            length = stop[alive] - start[alive]
            before = np.cumsum(length) - length
            hits = np.concatenate([[0], np.cumsum(asked[self.ranks[np.repeat(start[alive] - before, length) + np.arange(length.sum())]])])
            shared = above[parent[alive]] + hits[before + length] - hits[before]
            reachable = shared + np.minimum(left[query], most_left[alive])
            possible = 100 * reachable >= least_percent * (size + smallest[alive] - reachable)
            overlap[alive[possible]] = shared[possible]
            above = overlap
        shared = above[self.leaf]
        return np.flatnonzero((shared >= 0) & (100 * shared >= least_percent * (size + self.sizes - shared)))


def linked_groups(sets: list[np.ndarray], least_percent: int) -> np.ndarray:
    """A number for each of ``sets``, equal where a chain of links joins them.

    A set is searched for only while it is outside the largest group: two sets that are never
    searched for then belong to that group both.
    """
    group = np.arange(len(sets))
    if len(sets) > 1:
        tree = PrefixTree(sets, min(LEVELS, 1 + len(sets).bit_length()))
        waiting = np.ones(len(sets), bool)
        while len(outside := np.flatnonzero(waiting & (group != np.bincount(group).argmax()))):
            waiting[outside[0]] = False
            joined = np.unique(group[tree.search(outside[0], least_percent)])
            group[np.isin(group, joined)] = joined[0]
    return group


def _in_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each group of a partition that is sorted by ``key``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for _, rows in batch.groupby(key, sort=False):
            if held and (held[-1][key].iloc[-1] != rows[key].iloc[0]).any():
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def _candidates(sets: DataFrame, least_percent: int) -> DataFrame:
    """(node, component): sets that share a rare n-gram with a set of like size, directly or through others.

    In the global order the shown n-grams come before all others, so the others count only for sets with few shown ones.
    """
    missing = F.floor(F.col("n") * (100 - least_percent) / 100).cast("int")
    shown = F.filter("grams", lambda gram: gram % SHOWN == 0)
    grams = sets.select("set_id", "n", F.explode(F.when(F.size(shown) > missing, shown).otherwise(F.col("grams"))).alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("holders"))
    rank = F.struct((F.col("gram") % SHOWN != 0).alias("later"), "holders", "gram")
    rarest = grams.join(shared, "gram").groupBy("set_id", "n").agg(F.array_sort(F.collect_list(rank)).alias("grams"))
    rarest = rarest.select("set_id", "n", F.explode(F.slice("grams", F.lit(1), missing + 1)).alias("rare")).where("rare.holders > 1")
    # the sizes of linked sets lie in the same band or in neighbouring ones
    band = F.floor(F.log(F.col("n").cast("double")) / log(100 / (least_percent - 1))).cast("long")
    places = F.array(*[F.xxhash64("rare.gram", b) for b in (band, band + 1)])
    meeting = saved(rarest.select("set_id", F.explode(places).alias("place")))
    least = meeting.groupBy("place").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    return connected_components(meeting.join(least, "place").select(F.col("set_id").alias("a"), F.col("least").alias("b")))


def _links(sets: DataFrame, candidates: DataFrame, least_percent: int) -> DataFrame:
    """Links (a, b) that connect all sets of each group."""
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    pair = F.explode(F.transform(others, lambda b: F.struct(F.least(b, own).alias("low"), F.greatest(b, own).alias("high"))))
    met = sets.join(candidates.withColumnRenamed("node", "set_id"), "set_id").join(sizes, "component")
    key = ["component", "low", "high"]
    dealt = met.withColumn("pair", pair).select("component", "pair.*", "set_id", "grams").repartition(*key).sortWithinPartitions(*key)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _in_groups(batches, key):
            group, ids = linked_groups(rows["grams"].tolist(), least_percent), rows["set_id"].to_numpy()
            yield pd.DataFrame({"a": ids, "b": ids[group]})[ids != ids[group]]

    return dealt.mapInPandas(search, "a long, b long")


def similar_documents(docs: DataFrame, ngram_words: int = 3, least_percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    component_id is the smallest doc_id that a chain of links reaches, the document's own included.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text", "doc_id").alias("key"))
    marked = saved(_with_ngrams(texts, ngram_words, None).drop("grams"))
    shown = _with_ngrams(texts.select("text"), ngram_words, SHOWN).select("set_id", F.explode("grams").alias("gram"))
    holders = shown.groupBy("gram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    alone = holders.where("set_id = last").groupBy("set_id").agg(F.count("*").alias("alone"))
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = saved(marked.where("n > 0").groupBy("set_id", "n").agg(F.min(named).alias("first")))
    open_ = distinct.join(alone, "set_id", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - least_percent) * F.col("n"))
    wanted = texts.select("key", "text").dropDuplicates(["key"]).join(open_.select("first.key"), "key", "left_semi")
    sets = saved(_with_ngrams(wanted.select("text"), ngram_words, 1))
    found = connected_components(_links(sets, _candidates(sets, least_percent), least_percent)).withColumnRenamed("node", "set_id")
    member = distinct.join(found, "set_id").select("set_id", "component", "first.doc_id")
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    linked = member.join(smallest, "component").select("set_id", "smallest")
    groups = distinct.join(linked, "set_id", "left").select("set_id", F.coalesce("smallest", "first.doc_id").alias("component_id"))
    joined = marked.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set_id")).alias("set_id")).join(groups, "set_id", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
