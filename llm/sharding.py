"""Placing documents in shards by a weighted hash tree of regions, racks and shards.

A document goes down the tree.  At each node every child draws a number from a
hash of the document's id and the child's name, scaled by the child's weight,
and the smallest draw wins: a child wins in proportion to its weight.  A child's
draw depends on nothing but itself, so a change of weights moves documents only
into subtrees that gained weight or out of those that lost some.  A shard that is
added with a region of its own takes documents from everywhere and sends none
anywhere else.

The id and the tree alone decide, so the text may be null or of any length and
repeated ids meet in the same shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.prefix import random_key, sum_before

#: Regions, their racks, and the weights of the racks' shards; shards are numbered from 0 in this order.
Tree = Sequence[Sequence[Sequence[float]]]
#: 24 equal shards: three regions of two racks of four.
TREE: Tree = (((1, 1, 1, 1), (1, 1, 1, 1)),) * 3
SLOT_SEED = 8


def _winner(key: str, children: list[tuple[str, int, float]]) -> Column:
    """The number of the child (name, number, weight) that ``key`` draws."""

    def draw(name: str, number: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(number).alias("number"))

    children = [c for c in children if c[2] > 0]
    if len(children) == 1:
        return F.lit(children[0][1])
    return F.array_min(F.array(*[draw(*c) for c in children]))["number"]


def _by_case(value: Column, cases: dict[int, Column]) -> Column:
    found = F.lit(None).cast("int")
    for number, column in cases.items():
        found = F.when(value == number, column).otherwise(found)
    return found


def with_shard(df: DataFrame, key: str, tree: Tree, out: str) -> DataFrame:
    """Add ``out``: the shard of ``tree`` that each row's ``key`` draws."""
    regions, racks, shards = [], {}, {}
    first_rack = first_shard = 0
    for r, region in enumerate(tree):
        below = []
        for rack in region:
            shards[first_rack] = [(f"shard {first_shard + i}", first_shard + i, w) for i, w in enumerate(rack)]
            below.append((f"rack {first_rack}", first_rack, sum(rack)))
            first_rack += 1
            first_shard += len(rack)
        racks[r] = below
        regions.append((f"region {r}", r, sum(w for _, _, w in below)))
    full = lambda children: any(w > 0 for _, _, w in children)
    return (
        df.withColumn("_region", _winner(key, regions))
        .withColumn("_rack", _by_case(F.col("_region"), {r: _winner(key, c) for r, c in racks.items() if full(c)}))
        .withColumn(out, _by_case(F.col("_rack"), {r: _winner(key, c) for r, c in shards.items() if full(c)}))
        .drop("_region", "_rack")
    )


def place_documents(docs: DataFrame, tree: Tree = TREE) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) with its shard, its slot there, and its shard if one more were added.

    size is the text's length in UTF-8 bytes and 8 more for the id; slots count
    from 0 in each shard, in a hash-random order.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = with_shard(rows, "doc_id", tree, "shard")
    rows = with_shard(rows, "doc_id", [*tree, [[1]]], "grown_shard")
    rows = rows.withColumn("_key", random_key(SLOT_SEED, "doc_id")).withColumn("_one", F.lit(1).cast("long"))
    return sum_before(rows, ["shard"], "_key", ["doc_id", "text_crc32"], "_one", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
