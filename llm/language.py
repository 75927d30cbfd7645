"""Language identification with a small convolutional network over bytes.

The network reads a window of ``WINDOW`` bytes: byte embeddings, filters of several widths,
the largest answer of each filter, and a softmax over the languages.  It is
trained here in numpy on windows of labelled texts.  A text of any length is cut
into windows, all of which are read in batches, and their probabilities are averaged by length.

Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.ranking import top_k_per_group
from llm.common import fold

WINDOW = 256
WIDTHS = (2, 3, 4)
WIDEST = max(WIDTHS)
FILTERS = 12
EMBEDDING = 6
#: Labelled windows of each language from which the network learns.
SAMPLE = 1500
STEPS = 700
BATCH = 64
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Windows that go through the network at a time; they stay in the processor's cache.
AT_A_TIME = 32


@dataclass(frozen=True)
class ByteNetwork:
    """Trained weights and the languages of the outputs."""

    languages: tuple[str, ...]
    weights: dict[str, np.ndarray]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of probabilities for each row of bytes."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for first in range(0, len(windows), AT_A_TIME):
            part = windows[first : first + AT_A_TIME]
            pooled, _, _ = _pool(self.weights, part)
            out[first : first + len(part)] = _softmax(pooled @ self.weights["out"] + self.weights["out_bias"])
        return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _pool(weights: dict[str, np.ndarray], windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """The largest answer of each filter in each window and, for training, where it was.

    All filters are laid out as wide as the widest, so that one product answers for every width.
    """
    count, length = windows.shape
    spots = length - WIDEST + 1
    embedded = weights["bytes"][windows].reshape(count, -1)
    spans = np.lib.stride_tricks.sliding_window_view(embedded, WIDEST * EMBEDDING, axis=1)[:, ::EMBEDDING]
    answers = (spans.reshape(-1, WIDEST * EMBEDDING) @ weights["filters"]).reshape(count, spots, -1)
    return np.maximum(answers.max(axis=1) + weights["bias"], 0), answers.argmax(axis=1) if places else None, embedded


def train(windows: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], seed: int = 9) -> ByteNetwork:
    """Fit the network by Adam on rows of bytes and the numbers of their languages."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.standard_normal(shape).astype(np.float32)
    filters = FILTERS * len(WIDTHS)
    inside = (np.arange(WIDEST * EMBEDDING)[:, None] < np.repeat(WIDTHS, FILTERS) * EMBEDDING).astype(np.float32)
    weights = {
        "bytes": normal(256, EMBEDDING) * 0.5,
        "filters": normal(WIDEST * EMBEDDING, filters) * inside / np.sqrt(inside.sum(axis=0)),
        "bias": np.zeros(filters, np.float32),
        "out": normal(filters, len(languages)) * 0.1,
        "out_bias": np.zeros(len(languages), np.float32),
    }
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, STEPS + 1):
        rows = rng.integers(0, len(windows), BATCH)
        batch = windows[rows]
        pooled, places, embedded = _pool(weights, batch, places=True)
        error = _softmax(pooled @ weights["out"] + weights["out_bias"])
        error[np.arange(BATCH), labels[rows]] -= 1
        error /= BATCH
        back = (error @ weights["out"].T) * (pooled > 0)
        spans = np.take_along_axis(embedded[:, None, :], places[:, :, None] * EMBEDDING + np.arange(WIDEST * EMBEDDING), axis=2)
        read = np.take_along_axis(batch[:, None, :], places[:, :, None] + np.arange(WIDEST), axis=2)
        to_bytes = (back[:, :, None] * weights["filters"].T).reshape(-1, EMBEDDING)
        sums = [np.bincount(read.ravel(), to_bytes[:, i], 256) for i in range(EMBEDDING)]
        grads = {
            "bytes": np.stack(sums, axis=1),
            "filters": np.einsum("bfs,bf->sf", spans, back) * inside,
            "bias": back.sum(axis=0),
            "out": pooled.T @ error,
            "out_bias": error.sum(axis=0),
        }
        rate = 0.01 * min(1.0, 2 * (1 - step / (STEPS + 1)))
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            weights[k] = (weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return ByteNetwork(languages, weights)


def _windows(text: bytes) -> np.ndarray:
    """``text`` as rows of WINDOW bytes, the last one filled up with spaces."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


def fit(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork | None:
    """Learn from rows (text, lang): at most ``sample`` texts of each language, one window of each; none: None.

    The texts are those with the smallest hashes, and the window begins at a
    random place, so long texts are not known by their beginnings.
    """
    hashed = F.xxhash64("text", F.lit(9))
    start = F.pmod(hashed, F.greatest(F.length("text") - WINDOW + 1, F.lit(1))).cast("int") + 1
    known = docs.where("text is not null and lang is not null and text <> ''").select(
        "lang", hashed.alias("hash"), F.substring("text", start, F.lit(WINDOW)).alias("part")
    )
    rows = top_k_per_group(known, ["lang"], [F.col("hash"), F.col("part")], sample, ["hash"]).select("lang", "part").collect()
    if not rows:
        return None
    languages = tuple(sorted({r.lang for r in rows}))
    windows = np.concatenate([_windows(r.part.encode())[:1] for r in rows])
    order = np.lexsort((*windows.T[:8], [languages.index(r.lang) for r in rows]))  # whatever order the rows came in
    labels = np.array([languages.index(r.lang) for r in rows])
    return train(windows[order], labels[order], languages)


def language(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of the likeliest language of ``text`` and its probability."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for text in texts:
                if network is None or text is None or not LETTER.search(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                raw = text.encode()
                total, size = 0, 0
                for first in range(0, len(raw), WINDOW * 4096):
                    part = raw[first : first + WINDOW * 4096]
                    weight = np.full(-(-len(part) // WINDOW), WINDOW)
                    weight[-1] = len(part) - WINDOW * (len(weight) - 1)
                    total = total + weight @ network.probabilities(_windows(part))
                    size += len(part)
                mean = total / size
                names.append(network.languages[int(mean.argmax())])
                scores.append(float(min(1.0, mean.max())))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return identify(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the accuracy."""
    return fold(doc_id, 4) == 2


def identify_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang, ...)."""
    network = fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), network).alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")
