"""The similarity join against brute force, over texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from llm import jaccard

SCHEMA = "doc_id long, text string, lang string, n long, component_id string, set_id int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def near_copies():
    """Texts of many lengths with copies that differ in few or in too many words, some with a passage in common."""
    rng = random.Random(9)
    passage = [rng.choice("klmno") * rng.randint(1, 9) for _ in range(40)]
    texts = []
    for size in [3, 4, 9, 10, 11, 12, 20, 21, 30, 31, 32, 60, 100, 300, 300]:
        base = [rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(size)] + passage * rng.randint(0, 1)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + size // 25)):
                copy[rng.randrange(len(copy))] = rng.choice("xyz") * rng.randint(1, 5)
            texts.append(" ".join(copy[: rng.choice([None, None, -1, -2])]))
    odd = [None, "", " \n", None, "a", "A", "a b", "b a", "a  B", "a b c", "one two " * 20_000, "one two " * 20_001, "x" * 90_000, "É b c", "é b c", "a\x1cb c d", *texts[:3]]
    texts += odd
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("block", [7, 4096])
def test_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    texts = near_copies()
    wanted = brute_force(texts)
    table = spark.createDataFrame([(i, t, None, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(map(tuple, jaccard.similar_documents(table).collect())) == wanted
    assert 20 < len({g for *_, g in wanted}) < len(texts) - 60


def test_no_rows_and_missing_or_repeated_ids(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "the quick brown fox jumps"
    rows = [(None, text, None, 1, "x", 2), (5, text, None, 1, "x", 2), (5, "another one of these", None, 1, "x", 2), (None, "alone here", None, 1, "x", 2)]
    found = jaccard.similar_documents(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == sorted([(0, 3, 5), (5, 3, 5), (5, 2, 5), (0, 1, 0)] * 2)


def test_tree_finds_every_link():
    rng = np.random.default_rng(2)
    base = rng.choice(10_000, (5, 200), replace=False)
    sets = [np.unique(np.where(rng.random(200) < rng.choice([0.01, 0.05, 0.1]), rng.integers(0, 10_000, 200), base[i % 5])) for i in range(150)]
    tree = jaccard.PrefixTree(sets, 9)
    links = 0
    for i, a in enumerate(sets):
        wanted = [j for j, b in enumerate(sets) if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b))]
        assert tree.search(i, 90).tolist() == wanted
        links += len(wanted) - 1
    assert links > 100
