"""Collocations against brute force, over texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, total string, word int"


def brute_force(rows, top, longest=3):
    """The same table from counts of every phrase, in Python's whole numbers."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    kept = {p: a for p, a in counts.items() if a >= 10 and len(p) > 2}
    around = Counter()
    for (lang, *words), a in kept.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                around[part] = max(around[part], a)
    found = {}
    for phrase, a in kept.items():
        if 100 * around[phrase] >= 50 * a:
            continue
        lang, *words = phrase
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, p.decode(), -a, l, r, sizes[lang], -score)
        for lang, best in found.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)
    )


def texts(count=400):
    rng = random.Random(11)
    common = "new York city of the a b c é ñandú \x1cx don't İstanbul".split(" ")
    rows = []
    for _ in range(count):
        words = [rng.choice(common) + rng.choice(["", "", "", ",", ".", "!\n"]) for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice([" ", "\t", "  "]).join(words), rng.choice(["en", "en", "fr", None])))
    odd = [(None, "en"), ("", "fr"), (" .,;\n", None), ("one two " * 40_000, "en"), ("x" * 200_000, "en")]
    return rows + odd + [("in the long run", "de")] * 9 + [("at long last", "sv")] * 10


@pytest.mark.parametrize("portion, longest", [(500, 3), (8 << 20, 4)])
def test_collocations_equal_brute_force(spark, monkeypatch, portion, longest):
    monkeypatch.setattr(phrases, "PORTION", portion)
    monkeypatch.setattr(phrases, "SPLIT", 1000)
    rows = texts()
    table = spark.createDataFrame([(i, *r, 1, "x", 2) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    found = phrases.collocations(table, max_words=longest, top=40)
    wanted = brute_force(rows, 40, longest)
    assert len(wanted) > 100 and sorted(map(tuple, found.collect())) == wanted
    assert [t for _, t in found.dtypes] == ["string", "bigint", "string"] + ["bigint"] * 5


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
