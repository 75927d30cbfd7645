"""Collocations: word sequences that occur together far more often than their parts suggest.

Mining is relational and goes length by length.  The occurrences of all phrases of one
length are a stored relation, sorted by place, in which pieces of text are set apart
by a gap.  Counting groups it by phrase; a semi-join keeps the occurrences of frequent
phrases; and a merge-join of neighbouring places gives the next length, as a phrase of
three words is two overlapping phrases of two.  So nothing is extended that is not
frequent itself.

The relation is stored in portions of a few megabytes of text, a row each: the phrase
at every place as a number, and the distinct phrases with their counts.  A portion
sends one row for each of its distinct phrases to be counted, never one for each
occurrence, so a very common phrase costs a row for each portion.

Everything is counted for each language apart; a null language counts as ``und``.  Null
and empty texts hold no words.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.ranking import top_k_per_group
from cardrisk.session import checkpoint_dir
from llm.common import saved

#: Bytes of text in a portion, and those split into words at a time.
PORTION, SPLIT = 8 << 20, 1 << 20
#: Every character that ends a piece becomes a full stop, tabs become spaces, A-Z become a-z.
PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ").lower()
#: The number at a place that holds no phrase.
GAP = -1


def _words(text: bytes) -> Iterator[pa.Array]:
    """The words of ``text``, and a full stop where a piece ends."""
    plain = text.translate(PLAIN).replace(b".", b" . ")
    first = 0
    while first < len(plain):
        last = plain.find(b" ", first + SPLIT)
        last = len(plain) if last < 0 else last
        yield pa.array(plain[first:last].split(), pa.binary())
        first = last


def _portion(lang: str, words: list[pa.Array]) -> pa.RecordBatch:
    encoded = pa.concat_arrays(words).dictionary_encode()
    codes, distinct = encoded.indices.to_numpy(), encoded.dictionary
    gap = distinct.index(b".").as_py()
    codes = np.where(codes == gap, GAP, codes).astype("<i4")
    counts = np.bincount(codes[codes != GAP], minlength=len(distinct)).astype(np.int32)
    entries = pa.StructArray.from_arrays([distinct, pa.array(counts)], ["word", "n"])
    row = [pa.array([lang]), pa.array([codes.tobytes()], pa.binary()), pa.ListArray.from_arrays([0, len(entries)], entries)]
    return pa.record_batch(row, ["lang", "codes", "entries"])


def _word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, codes, entries) for all texts of a partition."""
    held: dict[str, list[pa.Array]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held[lang.as_py()] += [*_words(text.as_py()), pa.array([b"."])]
            size += len(text.as_buffer())
            if size >= PORTION:
                yield from (_portion(*item) for item in held.items())
                held.clear()
                size = 0
    yield from (_portion(*item) for item in held.items())


def _longer(held: pa.Table, frequent: pa.Table) -> pa.Table:
    """The occurrences of phrases one word longer, from a portion's (chunk, codes) and its frequent phrases (index, id)."""
    codes = np.frombuffer(held["codes"][0].as_py(), "<i4") if len(held) else np.zeros(0, np.int32)
    index = frequent["index"].to_numpy()
    ids = np.full(max(codes.max(initial=0), index.max(initial=0)) + 2, GAP, np.int64)  # the last one answers for gaps
    ids[index] = frequent["id"].to_numpy()
    kept = ids[codes] != GAP
    place = np.flatnonzero(kept[:-1] & kept[1:])
    pair = codes[place].astype(np.int64) * len(ids) + codes[place + 1]
    distinct, number, counts = np.unique(pair, return_inverse=True, return_counts=True)
    longer = np.full(len(codes), GAP, "<i4")
    longer[place] = number
    first, second = np.divmod(distinct, len(ids))
    entries = pa.StructArray.from_arrays([pa.array(ids[first]), pa.array(ids[second]), pa.array(counts.astype(np.int32))], ["first", "second", "n"])
    rows = len(held)
    lists = pa.ListArray.from_arrays([0, len(entries)], entries) if rows else pa.array([], pa.list_(entries.type))
    return pa.table({"chunk": held["chunk"], "codes": pa.array([longer.tobytes()] * rows, pa.binary()), "entries": lists})


def _frequent(occurrences: DataFrame, phrase: list[str], least: int) -> DataFrame:
    """(chunk, index, id, total, *phrase): the phrases of each portion that the whole table holds ``least`` times or more.

    ``id`` tells phrases apart.  Only one row of each spells it out; in the others total is null.
    """
    columns = [c for c in phrase if c == "lang"]
    entries = occurrences.select("chunk", *columns, F.posexplode("entries").alias("index", "entry")).where("entry.n > 0")
    dealt = entries.select("chunk", *columns, "index", "entry.*").repartition(*phrase).withColumn("row", F.monotonically_increasing_id())
    same = Window.partitionBy(*phrase)
    counted = dealt.withColumn("sum", F.sum("n").over(same)).withColumn("id", F.min("row").over(same)).where(F.col("sum") >= least)
    once = [F.when(F.col("id") == F.col("row"), F.col(c)).alias(name) for c, name in [("sum", "total"), *zip(phrase, phrase)]]
    return counted.select("chunk", "index", "id", *once)


def _weakest_cut(length: int) -> Column:
    """The lowest (score, words before the cut, l, r) over all cuts of a phrase of ``length`` words."""
    cuts = []
    for k in range(1, length):
        before, after = f"starts[{k - 1}]", f"ends[{length - k - 1}]"
        whole = "cast({} as decimal(13, 0))".format
        score = F.expr(f"(1000000BD * {whole('a')} * {whole('a')}) div ({whole(before)} * {whole(after)})")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.expr(before).alias("l"), F.expr(after).alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, max_words: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of 2 to ``max_words`` words in ``docs`` (text, lang, ...).

    A phrase that occurs a times, of which n are words in its language, is cut in two
    parts that occur l and r times; its score is floor(1,000,000 a a / (l r)) at the
    cut where that is lowest.  A phrase is left out if a longer one that contains it
    occurs at least ``covered_percent`` as often.  Ties go to the more frequent phrase, then
    to the first in byte order.  Arithmetic is exact for counts of up to 13 digits.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/phrases-{uuid4()}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}", compression="zstd")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = texts.mapInArrow(_word_occurrences, "lang string, codes binary, entries array<struct<word: binary, n: int>>")
    occurrences = stored(words.withColumn("chunk", F.monotonically_increasing_id()), "words")
    sizes = occurrences.groupBy("lang").agg(F.sum(F.expr("aggregate(entries, 0L, (s, e) -> s + e.n)")).alias("n"))
    frequent = stored(_frequent(occurrences, ["lang", "word"], least), "frequent-words")
    total = F.col("total")
    phrases = [frequent.where("total is not null").select("id", "lang", F.col("word").cast("string").alias("phrase"), F.array(total).alias("starts"), F.array(total).alias("ends"))]
    schema = "chunk long, codes binary, entries array<struct<first: long, second: long, n: int>>"
    for length in range(2, max_words + 1):
        known = frequent.select("chunk", "index", "id").groupBy("chunk")
        longer = occurrences.select("chunk", "codes").groupBy("chunk").cogroup(known).applyInArrow(_longer, schema)
        occurrences = stored(longer, f"phrases-of-{length}")
        frequent = stored(_frequent(occurrences, ["first", "second"], least), f"frequent-phrases-of-{length}")
        first, second = (phrases[-1].select(*[F.col(c).alias(f"{side}_{c}") for c in phrases[-1].columns if c not in ("first", "second", "a")]) for side in ("x", "y"))
        named = frequent.where("total is not null").join(first, F.col("first") == F.col("x_id")).join(second, F.col("second") == F.col("y_id"))
        phrases.append(
            saved(
                named.select(
                    "id",
                    F.col("x_lang").alias("lang"),
                    F.concat_ws(" ", F.substring_index("x_phrase", " ", 1), "y_phrase").alias("phrase"),
                    F.concat("x_starts", F.array(total)).alias("starts"),
                    F.concat("y_ends", F.array(total)).alias("ends"),
                    "first",
                    "second",
                    total.alias("a"),
                )
            )
        )
    found = None
    for length, known in enumerate(phrases[1:], 2):
        if length < max_words:
            around = phrases[length].select(F.explode(F.array("first", "second")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("around"))
            known = known.join(around, "id", "left").where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
        scored = known.withColumn("cut", _weakest_cut(length)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        found = scored if found is None else found.unionAll(scored)
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    best = top_k_per_group(found, ["lang"], order, top, ["phrase"], salts=int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
