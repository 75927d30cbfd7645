"""Mixing sources to target weights, measured in words.

Every source gets a share of the words of the whole corpus in proportion to its
weight, but never more than ``MAX_EPOCHS`` times what it holds; what a small source
cannot take is shared out again among the others.  Within a source the documents
stand in a hash-random order, and prefix sums of their sizes tell where the
source's budget ends.  A budget larger than the source takes all documents once
or twice over and then the first ones again.  The document at the cut is taken in
part, so that each source yields its budget to the word.

A null source is a source of its own, after all others.  Null texts and texts
without words have size 0 and are taken 0 words.  Running it again, or on other
partitions, gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from llm.common import ROW_KEY, WORD_PATTERN, saved, with_row_key
from llm.prefix import random_key, sum_before

#: Times that a document may be taken.
MAX_EPOCHS = 3
#: The sources' weights in order of their names, repeating.
WEIGHTS = (1, 2, 3)
SEED = 20


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows: one row for each source.

    With the sources in order of the level (words for each unit of weight) at which
    they are full, the level that shares out all words follows from running sums:
    a source is full if the words left to it and all later ones would lift it
    above its own level.  The sort holds one short row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    totals = totals.withColumn("weight", F.element_at(cycle, (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int")))
    totals = totals.withColumn("most", F.col("source_size") * max_epochs).withColumn("full_at", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    totals = totals.withColumn("level", left / weight_left).withColumn("place", F.row_number().over(by_level))
    # the first source that is not full fixes the level of all that follow
    open_level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("place", "level"))).over(everything)["level"]
    target = F.when(open_level.isNull(), F.col("most").cast("double")).otherwise(F.least(F.col("most").cast("double"), F.col("weight") * open_level))
    return totals.select("source", "source_size", target.alias("target"))


def _taken(docs: DataFrame, weights: tuple[int, ...], max_epochs: int, keys: list[str]) -> DataFrame:
    """(``keys``, size, source_size, target, taken) for every row of ``docs``; doc_id is among the keys."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = docs.select(*keys, "source", size.alias("size"), F.xxhash64("text").alias("_text"))
    # texts without an id are told apart by their words, or all of them would stand at one place
    sizes = sizes.withColumn("_unnamed", F.when(F.col("doc_id").isNull(), F.col("_text")))
    sizes = saved(sizes.withColumn("_key", random_key(SEED, "doc_id", "_unnamed")).drop("_unnamed"))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source")
    placed = sum_before(sizes, ["source"], "_key", ["doc_id", "size", "_text", *keys], "size", "_before")
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - rounds * F.col("source_size") - F.col("_before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        *keys, "size", "source_size", "target", taken.alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source, ...)."""
    return _taken(docs, weights, max_epochs, ["doc_id"])


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, the last time in part where the budget ends.

    Rows are told apart by a key of their own, as ids may be null or repeated.
    """
    columns = docs.columns
    docs = with_row_key(docs)
    taken = _taken(docs, weights, max_epochs, ["doc_id", ROW_KEY]).where("taken > 0").select(ROW_KEY, F.col("size").alias("_size"), "taken")
    repeated = (
        docs.join(taken, ROW_KEY)
        .withColumn("_round", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("_size")).cast("int"))))
        .withColumn("_words", F.least(F.col("_size"), F.col("taken") - (F.col("_round") - 1) * F.col("_size")))
    )
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0))
    part = F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), "")
    return repeated.withColumn("text", F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(part)).select(*columns)
