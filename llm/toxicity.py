"""Toxicity scoring with a subsequence string kernel and a support vector machine.

Two words are alike if they share subsequences of ``LENGTH`` letters; a subsequence
counts less the more letters it is spread over, at most ``SPAN``.  An insult with
letters left out, put in or changed at its end thus stays close to the plain one.
Characters that are no letters are skipped inside a word, and letters that stand
alone one after the other count as one word.

The machine is trained on labelled texts.  In a toxic text only some words are to
blame; which ones follows from how much more often they stand in toxic than in
harmless texts, and from what else could explain the labels of their texts.  The Nyström method maps each word to its kernel values
with landmark words, in which a linear machine is fitted.  Because the kernel's
features can be listed, the fitted machine folds into one weight for each
subsequence, and scoring a text is a sum of weights along its words.  A text is
judged by its worst word, and by whether other words in it are bad as well.

A long run of letters, as in text without spaces or words joined by hyphens or
slashes, is read through windows of the lengths that insults have, each judged like a
word of its own.

Null and empty texts, and texts without a word of ``LENGTH`` letters, get the
score of harmless words.  Texts of any length are read whole, in pieces.
"""

from __future__ import annotations

import re
import unicodedata
import warnings
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.common import fold

LENGTH = 4
SPAN = 6
DECAY = 0.5
#: Labelled texts of each class from which the machine learns, and the length up to which they are used.
SAMPLE = 1200
SAMPLE_CHARACTERS = 20_000
#: Letters from which a run is read through windows, and the windows' lengths.
LONG_RUN = 13
WINDOWS = (5, 7, 10)
#: A longer run in a labelled text is cut at its hyphens and the like, then into at most so many windows.
LONGEST_WORD = 40
WINDOWS_PER_RUN = 2000
#: The words whose margins a text is judged by: the worst one and the one in this place.
FURTHER_WORD = 3
#: Texts for which a word must be to blame to count as an insult.
LEAST_BLAME = 2.5
#: The least log-odds between toxic and harmless texts of a word that can be an insult.
LEAST_ODDS = 1.0
#: The least share of the texts with a word for which it must be to blame.
LEAST_CHANCE = 0.4
#: Insults that become landmarks, the most frequent first, with as many harmless words.
TYPICAL = 300
#: Harmless words most often taken for insults, which become landmarks as well.
CONFUSED = 200
#: A score from which a text counts as toxic.
THRESHOLD = 0.3
#: Characters read at a time, and how far a piece reaches back into the one before.
PIECE, OVERLAP = 1 << 15, 64
_SKIPPED = 255


def _letter_codes() -> np.ndarray:
    """A number for each character: 0 for white space, 1 to 31 for letters, else skipped.

    a to z are 1 to 26, with or without marks; the accented vowels have 27 to 31.
    Letters of other scripts share the numbers.
    """
    codes = np.full(0x10001, _SKIPPED, np.uint8)
    for point in range(0x10000):
        char = chr(point)
        if char.isspace():
            codes[point] = 0
        elif char.isalpha():
            plain = unicodedata.normalize("NFD", char.lower())
            if "a" <= plain[0] <= "z":
                accented = len(plain) > 1 and plain[0] in "aeiou"
                codes[point] = 27 + "aeiou".index(plain[0]) if accented else ord(plain[0]) - 96
            else:
                codes[point] = 1 + point % 26
    return codes


_CODES: list[np.ndarray] = []


def _letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters of ``text`` as numbers, and the word that each belongs to."""
    if not _CODES:
        _CODES.append(_letter_codes())
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _CODES[0][np.minimum(points, 0x10000)]
    codes = codes[codes != _SKIPPED]
    word = np.cumsum(codes == 0, dtype=np.int32)
    kept = codes > 0
    letters, word = codes[kept].astype(np.int32), word[kept]
    if not len(letters):
        return letters, word
    first = np.flatnonzero(np.diff(word, prepend=-1))
    alone = np.diff(first, append=len(word)) == 1
    joined = np.concatenate([[False], alone[1:] & alone[:-1]])
    return letters, np.repeat(np.cumsum(~joined, dtype=np.int32) - 1, np.diff(first, append=len(word)))


def _subsequences(letters: np.ndarray, word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each way to spread LENGTH letters: its span, the subsequences' numbers, and which lie within one word."""
    within = {reach: word[:-reach] == word[reach:] for reach in range(LENGTH - 1, SPAN)}
    for between in combinations(range(1, SPAN), LENGTH - 1):
        reach = between[-1]
        count = len(letters) - reach
        if count <= 0:
            continue
        number = letters[:count]
        for step in between:
            number = number << 5 | letters[step : step + count]
        yield reach + 1, number, within[reach]


def _norms() -> np.ndarray:
    """The length of a word's feature vector by its number of letters, if no subsequence repeats."""
    letters = np.arange(512)
    squares = sum(np.maximum(letters - between[-1], 0) * DECAY ** (2 * between[-1] + 2) for between in combinations(range(1, SPAN), LENGTH - 1))
    return np.sqrt(np.maximum(squares, DECAY ** (2 * LENGTH))).astype(np.float32)


_NORMS = _norms()


def _word_margins(text: str, weights: np.ndarray) -> np.ndarray:
    """The sum of weights along each word of ``text``, for words of unit length in the kernel's space.

    For a long run of letters it is the largest sum of any window.
    """
    letters, word = _letters(text)
    if not len(letters):
        return np.zeros(0, np.float32)
    by_span = np.zeros((SPAN - LENGTH + 1, len(letters)), np.float32)
    for span, number, within in _subsequences(letters, word):
        found = weights.take(number)
        found *= within
        found *= DECAY**span
        by_span[span - LENGTH, : len(number)] += found
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sizes = np.diff(first, append=len(word))
    margins = np.add.reduceat(by_span.sum(axis=0), first) / _NORMS[np.minimum(sizes, 511)]
    long = sizes >= LONG_RUN
    if long.any():
        margins[long] = _window_margins(by_span, np.repeat(long, sizes), word, sizes[long])
    return margins


def _window_margins(by_span: np.ndarray, long: np.ndarray, word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The largest sum of any window in each run of the letters marked ``long``; ``sizes`` are the runs' lengths."""
    own = word[long]
    before = np.pad(np.cumsum(by_span[:, long], axis=1, dtype=np.float64), ((0, 0), (1, 0)))
    best = np.full(len(own), -np.inf)
    for width in WINDOWS:
        count = len(own) - width + 1
        total = np.zeros(count)
        for span in range(LENGTH, min(SPAN, width) + 1):
            starts = width - span + 1  # places in the window where a subsequence of this span fits
            total += before[span - LENGTH, starts : starts + count] - before[span - LENGTH, :count]
        whole = own[:count] == own[width - 1 :]
        np.maximum(best[:count], np.where(whole, total / _NORMS[width], -np.inf), out=best[:count])
    return np.maximum.reduceat(best, np.cumsum(sizes) - sizes)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each subsequence, and how a text's largest sums become a probability."""

    weights: np.ndarray
    slopes: tuple[float, float] = (1.0, 0.0)
    offset: float = 0.0

    def evidence(self, text: str | None) -> tuple[float, float]:
        """The largest sum of weights of any word, and that of the word in place FURTHER_WORD; 0 without such words."""
        most = np.zeros(FURTHER_WORD)
        for first in range(0, len(text or ""), PIECE):
            margins = _word_margins(text[max(0, first - OVERLAP) : first + PIECE], self.weights)
            # the same word again is no further evidence; equal words have equal sums up to rounding
            most = np.unique(np.round(np.concatenate([most, np.zeros(FURTHER_WORD), margins[margins > 0]]), 3))[::-1]
            most = np.pad(most, (0, FURTHER_WORD))[:FURTHER_WORD]
        return float(most[0]), float(most[-1])

    def margin(self, text: str | None) -> float:
        """The largest sum of weights of any word; 0 without words."""
        return self.evidence(text)[0]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.slopes, self.evidence(text)) + self.offset, -30, 30))))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kernel's features of ``words``: word, subsequence, value."""
    letters, word = _letters("\n".join(f"{w}  " for w in words))
    rows, numbers, values = [], [], []
    for span, number, within in _subsequences(letters, word):
        rows.append(word[: len(number)][within])
        numbers.append(number[within])
        values.append(np.full(int(within.sum()), DECAY**span, np.float32))
    return np.concatenate(rows), np.concatenate(numbers), np.concatenate(values)


def landmark_features(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences that the landmarks have, and each landmark's values for them, of unit length."""
    row, number, value = _features(landmarks)
    known, place = np.unique(number, return_inverse=True)
    basis = np.zeros((len(landmarks), len(known)), np.float32)
    np.add.at(basis, (row, place), value)
    return known, basis / np.maximum(np.sqrt((basis**2).sum(axis=1, keepdims=True)), 1e-9)


def _plain_words(text: str) -> set[str]:
    """The words of ``text`` with their letters only, if they are long enough to have features.

    Of longer runs it takes the parts between other characters, and of longer parts the windows.
    """
    words = set()
    for run in text.lower().split():
        word = "".join(filter(str.isalpha, run))
        parts = [word] if len(word) <= LONGEST_WORD else re.split(r"[\W\d_]+", run)
        for part in parts:
            if len(part) <= LONGEST_WORD:
                words.add(part)
            else:
                words.update(part[i : i + WINDOWS[0]] for i in range(min(WINDOWS_PER_RUN, len(part) - WINDOWS[0] + 1)))
    return {w for w in words if len(w) >= LENGTH}


def _shares(words: list[set[str]]) -> np.ndarray:
    """How much each text counts: one over the number of texts that are nearly equal to it."""
    marks = np.zeros((len(words), 4096), np.float32)
    for row, own in zip(marks, words):
        row[[zlib.crc32(word.encode()) % 4096 for word in own]] = 1
    sizes = np.maximum(marks.sum(axis=1), 1)
    common = marks @ marks.T
    return 1 / np.maximum((common >= 0.7 * (sizes[:, None] + sizes - common)).sum(axis=1), 1)


def _blame(toxic: list[set[str]], harmless: list[set[str]]) -> dict[str, float]:
    """The words to blame for toxic texts, and in how many texts each is to blame.

    At first a word's chance to make a text toxic follows from how often it stands in
    toxic and in harmless texts.  Then each toxic text shares its blame among its
    words by their chances, and the chances follow from the blame, over and over: a
    rare word beside a known insult loses its blame, one that alone explains its texts
    keeps it.  Some texts are toxic for no word, or by a wrong label.
    """
    names = {word: i for i, word in enumerate(sorted(set().union(*toxic)))}
    flat = np.array([names[w] for own in toxic for w in sorted(own)], np.int64)
    text = np.repeat(np.arange(len(toxic)), [len(own) for own in toxic])
    share = _shares(toxic)
    inside = np.bincount(flat, share[text], len(names))
    outside = np.zeros(len(names))
    shares = _shares(harmless)
    for own, part in zip(harmless, shares):
        outside[[names[w] for w in own if w in names]] += part
    seen = inside + outside + 1
    odds = np.log((inside + 0.5) / (share.sum() + 1)) - np.log((outside + 0.5) / (shares.sum() + 1))
    chance = np.clip(inside / seen, 0, 0.99) * (odds > LEAST_ODDS)
    other = 0.05
    for _ in range(20):
        safe = (1 - other) * np.exp(np.bincount(text, np.log1p(-chance)[flat], len(toxic)))
        toll = share / (1 - safe)
        blamed = chance * np.bincount(flat, toll[text], len(names))
        other = float(np.clip(other * toll.sum() / (2 * share.sum()), 0.001, 0.5))
        chance = np.clip(blamed / seen, 0, 0.99)
    return {word: float(blamed[i]) for word, i in names.items() if chance[i] >= LEAST_CHANCE and blamed[i] >= LEAST_BLAME}


def _machine(kernel: np.ndarray, between: np.ndarray, labels: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of the landmarks: a squared-hinge machine in the Nyström features.

    ``times`` says how often each example counts.
    """
    values, vectors = np.linalg.eigh(between)
    good = values > values.max() * 1e-6
    to_features = vectors[:, good] / np.sqrt(values[good])
    x = np.hstack([kernel @ to_features, np.ones((len(kernel), 1))])
    cost = times * (2500 / times[labels > 0].sum())
    w = np.zeros(x.shape[1])
    for _ in range(30):
        wrong = labels * (x @ w) < 1
        c = cost[wrong, None] * x[wrong]
        new = np.linalg.solve(c.T @ x[wrong] + np.eye(len(w)), c.T @ labels[wrong])
        if np.allclose(new, w, atol=1e-9):
            break
        w = (w + new) / 2 if _ > 15 else new
    return to_features @ w[:-1]


def train(texts: list[str], toxic: list[bool], seed: int = 7) -> ToxicityModel | None:
    """Learn from labelled texts; None if a class is missing or toxic texts have nothing in common."""
    rng = np.random.default_rng(seed)
    words = [_plain_words(t) for t in texts]
    bad, good = [w for w, t in zip(words, toxic) if t], [w for w, t in zip(words, toxic) if not t]
    texts_with = _blame(bad, good) if bad and good else {}
    if not texts_with:
        if bad and good:
            warnings.warn("the toxic texts have no words in common that harmless texts lack: no text will count as toxic", stacklevel=2)
        return None
    typical = sorted(sorted(texts_with, key=lambda w: (-texts_with[w], w))[:TYPICAL])
    # the same with a letter put in, so that this alone does not hide an insult
    for word in typical:
        for place in range(1, len(word)):
            longer = word[:place] + chr(97 + int(rng.integers(26))) + word[place:]
            texts_with[longer] = texts_with.get(longer, 0) + max(1, texts_with[word] / len(word))
    insults = sorted(texts_with)
    texts_without = Counter(word for own in good for word in own if word not in texts_with)
    clean = sorted(texts_without)
    examples = [clean[i] for i in rng.permutation(len(clean))[:12_000]]
    pick = lambda items, n: [items[i] for i in rng.permutation(len(items))[:n]]
    weights = np.zeros(1 << 5 * LENGTH, np.float32)
    confused: list[str] = []
    often = np.array([texts_without[word] for word in clean])
    for _ in range(3):
        landmarks = sorted({*typical, *confused, *pick(examples, len(typical))})
        known, basis = landmark_features(landmarks)
        compact = np.full(1 << 5 * LENGTH, -1, np.int32)
        compact[known] = np.arange(len(known))
        everything = insults + examples
        kernel = []
        for first in range(0, len(everything), 1000):
            part = everything[first : first + 1000]
            row, number, value = _features(part)
            place = compact[number]
            dense = np.bincount(row[place >= 0] * len(known) + place[place >= 0], value[place >= 0], len(part) * len(known))
            kernel.append(dense.reshape(len(part), -1).astype(np.float32) @ basis.T)
        labels = np.where(np.arange(len(everything)) < len(insults), 1.0, -1.0)
        times = np.array([texts_with.get(w) or texts_without[w] for w in everything], float)
        weights[:] = 0
        kernel = np.concatenate(kernel) / _NORMS[[min(len(w), 511) for w in everything], None]
        weights[known] = _machine(kernel, basis @ basis.T, labels, times) @ basis
        margins = _word_margins("\n".join(f"{w}  " for w in clean), weights)
        worst = np.argsort(-margins)[:1500]
        confused = [clean[i] for i in np.argsort(-np.maximum(margins + 1, 0) * often)[:CONFUSED]]
        examples = sorted({*examples, *confused, *(clean[i] for i in worst)})
    model = ToxicityModel(weights)
    # toxic texts without any evidence say nothing about how large a sum is telling
    known = [(t, label) for t, label, own in zip(texts, toxic, words) if not label or not own.isdisjoint(texts_with)]
    evidence = np.array([model.evidence(t) for t, _ in known])
    return ToxicityModel(weights, *_calibrate(evidence, np.array([label for _, label in known], float)))


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, float], float]:
    """Slopes and offset of a logistic curve through the labels, slightly smoothed."""
    n_bad, n_good = labels.sum(), (1 - labels).sum()
    aim = np.where(labels > 0, (n_bad + 1) / (n_bad + 2), 1 / (n_good + 2))
    x = np.column_stack([evidence, np.ones(len(evidence))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T * np.maximum(p * (1 - p), 1e-6)
        w = w + np.clip(np.linalg.solve(slope @ x + 1e-6 * np.eye(3), x.T @ (aim - p)), -5, 5)
    return (float(w[0]), float(w[1])), float(w[2])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Learn from ``docs`` (doc_id, text) whose ``labels`` (doc_id, toxic) are known.

    At most ``sample`` texts of each class are used: of those up to
    SAMPLE_CHARACTERS long, the ones with the smallest hashes of their ids.
    """
    order = F.xxhash64(F.lit(7), "doc_id")
    chosen = [labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(order, "doc_id").limit(sample) for value in (0, 1)]
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
    rows = marked.where(F.length("text") <= SAMPLE_CHARACTERS).select("text", "toxic").distinct().collect()
    rows.sort(key=lambda r: (r.toxic, r.text))
    return train([r.text for r in rows], [r.toxic == 1 for r in rows])


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """The probability that ``text`` is toxic; 0 without a model."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([0.0 if model is None else model.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the accuracy."""
    return fold(doc_id, 4) == 2


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text, ...)."""
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
