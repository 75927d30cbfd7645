"""Language-model scoring with a weighted backoff automaton over words.

The automaton has a state for each pair of neighbouring words of the corpus, one for
each word, and a root.  An arc reads a word and carries its smoothed probability after the
words of the state; it exists where the corpus has those words in a row.  Where it has
not, the failure arc, weighted with the mass kept for unseen successors, leads on to
the state without the oldest word; the root reads every word.  Scoring a text is one
walk from left to right that carries the state and adds up the weights.

    P(c | a b) = (1 - u3) * count(a b c) / count(a b) + u3 * P(c | b)
    P(c | b)   = (1 - u2) * count(b c) / count(b) + u2 * P(c)
    P(c)       = (count(c) + 0.5) / (N + 0.5 * (V + 1))

u2 and u3 are the shares of pairs and triples in the corpus that occur only once, an estimate of
how often the next one is new.  The end of a text precedes its first word.

No task needs the whole model.  Texts are packed in blocks of bounded size.  Each
block lists its distinct words, pairs and triples as hashes; the lists are dealt out by
hash, so that each slice of the hashes is counted in one place, and each block gets back the
counts of what it listed.  From these it builds the part of the automaton that its
texts can reach.  A word that fills a third of the corpus is one entry of each block.
Blocks are taken from Arrow batches one by one, so that memory depends on the size of a block, not of a partition.

Words have hashes of 64 bits.  Those of pairs and triples are cut to a length that grows with
the logarithm of the corpus, so that fewer than one in SPARE unseen ones is taken for a seen one.

Null texts count as empty: their only token is the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.common import fold, saved

#: Bytes of text in a block, unless one text is longer.
BLOCK_BYTES = 8 << 20
#: Tokens whose weights are worked out together, unless one text has more.
PORTION = 1 << 16
#: Stands for the end of a text, and before its first word; no word contains white space.
END = b" "
#: Possible hashes of pairs and triples for each byte of the corpus.
SPARE = 1 << 12
_ODD = np.uint64(0x9E3779B97F4A7C15)
# The last two bits of a hash tell words (odd), pairs and triples apart.
_WORD, _TRIPLE, _KIND = np.uint64(1), np.uint64(2), np.uint64(3)


def _pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Numbers in compressed form, their bytes sorted by place, which keeps the small ones short."""
    parts = []
    for values in arrays.values():
        parts.append(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes())
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def _unpack(packed: bytes, count: int, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    """The arrays of ``count`` numbers each; the last may be shorter."""
    raw, out, first = zstandard.ZstdDecompressor().decompress(packed), {}, 0
    for name, kind in kinds.items():
        width = np.dtype(kind).itemsize
        count = min(count, (len(raw) - first) // width)
        planes = np.frombuffer(raw, np.uint8, count * width, first).reshape(width, count)
        out[name] = np.ascontiguousarray(planes.T).view(kind).ravel()
        first += count * width
    return out


def _pack_list(hashes: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """Hashes in order with their counts: the steps between their first ``bits`` bits, and what words have beyond those."""
    rest = hashes & _beyond(bits)
    steps = np.diff(hashes - rest, prepend=np.uint64(0))
    return _pack({"steps": steps, "counts": counts, "kinds": (hashes & _KIND).astype(np.uint8), "rest": rest[(hashes & _WORD) > 0]})


def _unpack_list(packed: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and counts that ``_pack_list`` packed."""
    parts = _unpack(packed, count, {"steps": np.uint64, "counts": np.uint32, "kinds": np.uint8, "rest": np.uint64})
    hashes = np.cumsum(parts["steps"], dtype=np.uint64) | parts["kinds"]
    hashes[(parts["kinds"] & 1) > 0] |= parts["rest"]
    return hashes, parts["counts"]


def _beyond(bits: int) -> np.uint64:
    """The bits that only words have in their hashes, with those that tell the kinds apart."""
    return np.uint64((1 << 64 - bits) - 1) | _KIND


def _blocks(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, learn, text) packed into blocks of compressed texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            texts = [text for _, _, text in held]
            return pa.RecordBatch.from_pydict(
                {
                    "block": [number],
                    "ids": [np.array([i for i, _, _ in held], np.int64).tobytes()],
                    "learn": [np.array([learn for _, learn, _ in held], bool).tobytes()],
                    "lengths": [np.array(list(map(len, texts)), np.int64).tobytes()],
                    "texts": [zstandard.ZstdCompressor(level=3).compress(b"".join(texts))],
                }
            )

        for batch in batches:
            for doc_id, learn, text in zip(*batch.columns):
                held.append((doc_id.as_py(), learn.as_py(), (text.as_py() or b"").lower()))  # on bytes, this concerns ASCII only
                size += len(held[-1][2])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    rows = docs.select("doc_id", "learn", F.col("text").cast("binary"))
    return saved(rows.mapInArrow(pack, "block long, ids binary, learn binary, lengths binary, texts binary"))


def _followed(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash for each n-gram and the word after it."""
    mixed = (before * _ODD) ^ (words >> np.uint64(29)) ^ (words << np.uint64(35))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return mixed ^ (mixed >> np.uint64(29))


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones in order, and the place of each among them, in less memory than NumPy's own function takes."""
    order = np.argsort(hashes).astype(np.int32)
    ordered = hashes[order]
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    places = np.empty(len(ordered), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], places


class _Tokens:
    """The tokens of a block, and the distinct words, pairs and triples that end with them.

    ``hashes`` are all distinct ones in order, ``times`` how often training texts have each;
    ``words``, ``pairs`` and ``triples`` are each token's places among them.  The first
    token of a text ends no triple.
    """

    def __init__(self, learn: bytes, lengths: bytes, texts: bytes, bits: int) -> None:
        raw = zstandard.ZstdDecompressor().decompress(texts)
        known: dict[bytes, int] = {}
        counts, places = [], []
        first = 0
        for size in np.frombuffer(lengths, np.int64).tolist():
            words = raw[first : first + size].split()
            words.append(END)
            counts.append(len(words))
            places.append(np.fromiter([known.setdefault(w, len(known)) for w in words], np.int32, len(words)))
            first += size
        self.counts = np.array(counts)
        self.first = np.cumsum(self.counts) - self.counts
        del raw
        own = np.concatenate(places)
        learnt = np.repeat(np.frombuffer(learn, bool), self.counts)
        n = len(known)
        every = np.empty(n + 2 * len(own), np.uint64)
        hashes, pairs, triples = every[:n], every[n : n + len(own)], every[n + len(own) :]
        hashes[:] = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, n) | _WORD
        end = hashes[known[END]]
        del known, places
        words = hashes[own]
        before = np.roll(words, 1)
        before[self.first] = end
        pairs[:] = _followed(before, words)
        triples[:] = _followed(np.roll(pairs, 1), words)
        del words, before
        kept = ~_beyond(bits)
        pairs &= kept
        triples &= kept
        triples |= _TRIPLE
        triples[self.first] = pairs[self.first]
        self.hashes, place = _distinct(every)
        del every, hashes, pairs, triples
        self.words, self.pairs, self.triples = place[:n][own], place[n : n + len(own)], place[n + len(own) :]
        inner = learnt.copy()
        inner[self.first] = False
        self.times = np.zeros(len(self.hashes), np.uint32)
        for places, counted in ((self.words, learnt), (self.pairs, learnt), (self.triples, inner)):
            self.times += np.bincount(places[counted], minlength=len(self.hashes)).astype(np.uint32)


def _listed(blocks: DataFrame, slices: int, bits: int) -> DataFrame:
    """The distinct hashes of each block with their counts, cut into ``slices`` equal ranges."""

    def list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, learn, lengths, texts in zip(*batch.columns):
                tokens = _Tokens(learn.as_py(), lengths.as_py(), texts.as_buffer(), bits)
                hashes, counts = tokens.hashes, tokens.times
                del tokens
                own = ((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
                cuts = [*np.flatnonzero(np.diff(own.astype(np.int64), prepend=-1)).tolist(), len(hashes)]
                rows = {
                    "slice": pa.array(own[cuts[:-1]].astype(np.int32)),
                    "block": [block.as_py()] * (len(cuts) - 1),
                    "entries": np.diff(cuts),
                    "packed": [_pack_list(hashes[a:b], counts[a:b], bits) for a, b in zip(cuts, cuts[1:])],
                }
                del hashes, counts, own
                yield pa.RecordBatch.from_pydict(rows)

    return blocks.select("block", "learn", "lengths", "texts").mapInArrow(list_hashes, "slice int, block long, entries long, packed binary")


def _count_slice(lists: pd.DataFrame) -> pd.DataFrame:
    """Add up one slice of the hashes over all blocks; each block's entries keep their order."""
    ends = np.cumsum(lists["entries"].to_numpy())
    listed, counts = np.empty(ends[-1], np.uint64), np.empty(ends[-1], np.uint32)
    for b, n, packed in zip(ends, lists["entries"], lists["packed"]):
        listed[b - n : b], counts[b - n : b] = _unpack_list(packed, n)
    hashes, place = _distinct(listed)
    del listed
    totals = np.bincount(place, counts, len(hashes)).astype(np.int64)
    word, triple = (hashes & _WORD).astype(bool), (hashes & _KIND) == _TRIPLE
    single = (totals == 1) & ~word
    out = pd.DataFrame({"slice": lists["slice"], "block": lists["block"], "entries": lists["entries"]})
    out["packed"] = [_pack({"totals": totals[place[b - n : b]]}) for b, n in zip(ends, lists["entries"])]
    sums = {
        "tokens": totals[word].sum(),
        "words": (totals[word] > 0).sum(),
        "pairs_once": (single & ~triple).sum(),
        "triples": totals[triple].sum(),
        "triples_once": (single & triple).sum(),
    }
    for name, value in sums.items():
        out[name] = 0
        out.loc[out.index[0], name] = int(value)
    return out


def _walk(longest: list[int], arcs: list[float], failures: tuple[float, ...], order: int) -> float:
    """The log-probability of a text: one walk through the automaton, from a state of ``order`` words.

    For each token, ``longest`` is the length of the longest n-gram of the corpus that ends with it (0 for an
    unseen word), and ``arcs`` the weight of the arc that reads it after the n-gram's other words.
    """
    total = 0.0
    for length, weight in zip(longest, arcs):
        while order and order >= length:  # no arc reads the token here
            total += failures[order]
            order -= 1
        total += weight
        order = length if length < 3 else 2
    return total


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, learn, text) with a model of the rows where learn is true.

    Returns doc_id, learn, n_tokens, n_known (tokens that the training texts have),
    train_tokens (N), base_score (by word counts alone) and score, both log10 probabilities.
    """
    blocks = _blocks(docs)
    number = blocks.count()
    slices = max(8, number)  # so a slice holds about as much as a block
    bits = min(62, (max(1, number) * BLOCK_BYTES * SPARE).bit_length())
    sums = ("tokens", "words", "pairs_once", "triples", "triples_once")
    counted = saved(
        _listed(blocks, slices, bits)
        .groupBy("slice")
        .applyInPandas(_count_slice, "slice int, block long, entries long, packed binary, " + ", ".join(f"{name} long" for name in sums))
    )
    found = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).first()
    total, kinds = found["tokens"], found["words"]
    new_pair, new_triple = (
        min(0.99, max(0.01, once / n)) if n else 1.0 for once, n in ((found["pairs_once"], total), (found["triples_once"], found["triples"]))
    )

    def score(own: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        row = own.iloc[0]
        tokens = _Tokens(row["learn"], row["lengths"], row["texts"], bits)
        lists = lists.sort_values("slice")
        counts = np.concatenate([_unpack(p, n, {"totals": np.int64})["totals"] for p, n in zip(lists["packed"], lists["entries"])])
        end_count = counts[tokens.words[tokens.counts[0] - 1]]
        begins = int(end_count > 0)
        failures = (0.0, float(np.log10(new_pair)), float(np.log10(new_triple)))
        portions = np.flatnonzero(np.diff(tokens.first // PORTION, prepend=-1)).tolist()
        known, bases, scores = [], [], []
        for i, j in zip(portions, [*portions[1:], len(tokens.first)]):
            start, stop = tokens.first[i], tokens.first[j - 1] + tokens.counts[j - 1]
            first = tokens.first[i:j] - start
            word_count, pair_count, triple_count = (counts[places[start:stop]] for places in (tokens.words, tokens.pairs, tokens.triples))
            triple_count[first] = 0
            word_before, pair_before = np.roll(word_count, 1), np.roll(pair_count, 1)
            word_before[first], pair_before[first] = end_count, 0
            common = (word_count + 0.5) / (total + 0.5 * (kinds + 1))
            after_word = (1 - new_pair) * pair_count / np.maximum(word_before, 1) + new_pair * common
            after_pair = (1 - new_triple) * triple_count / np.maximum(pair_before, 1) + new_triple * after_word
            # by a rare clash of hashes a triple can seem known without its pairs
            longest = np.where(pair_count > 0, np.where((triple_count > 0) & (pair_before > 0), 3, 2), word_count > 0)
            arcs = np.log10(np.choose(longest, [common, common, after_word, after_pair]))
            ends = first + tokens.counts[i:j]
            scores += [_walk(longest[a:b].tolist(), arcs[a:b].tolist(), failures, begins) for a, b in zip(first, ends)]
            known.append(np.add.reduceat((word_count > 0).astype(np.int64), first))
            bases.append(np.add.reduceat(np.log10(common), first))
        return pd.DataFrame(
            {
                "doc_id": np.frombuffer(row["ids"], np.int64),
                "learn": np.frombuffer(row["learn"], bool),
                "n_tokens": tokens.counts,
                "n_known": np.concatenate(known),
                "train_tokens": total,
                "base_score": np.concatenate(bases),
                "score": scores,
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(counted.select("slice", "block", "entries", "packed").groupBy("block"))
        .applyInPandas(score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all ``docs`` (doc_id, text, ...), one fifth of which is held out from training."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score_texts(docs.select("doc_id", (~held_out).alias("learn"), "text"))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
