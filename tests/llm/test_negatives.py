"""Hard negatives against brute force, over vectors made up for the tests."""

from __future__ import annotations

from math import floor

import numpy as np
import pytest

from llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, size string"


def brute_force(rows):
    """The same answer from all pairs, in Python's whole numbers."""
    whole = {i: [floor(256 * x) for x in v] for i, v, _ in rows}
    label = {i: m for i, _, m in rows}
    found = []
    for anchor in (i for i in whole if i % 100 == 0):
        score = {i: sum(a * b for a, b in zip(whole[anchor], v)) for i, v in whole.items() if i != anchor}
        best = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in best if label[i] == label[anchor]][:5]:
            top = score[positive]
            hard = [i for i in best if label[i] != label[anchor] and 30 * top <= 100 * score[i] <= 90 * top]
            found += [(anchor, positive, n, i, top, score[i]) for n, i in enumerate(hard[:10], 1)]
    return sorted(found)


def mined(spark, rows):
    return sorted(map(tuple, negatives.hard_negatives(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).collect()))


@pytest.mark.parametrize("block", [100, 8192])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 3)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((8, 20)) + 0.3
    values = np.round(centres[rng.integers(0, 8, 900)] + rng.standard_normal((900, 20)) * 0.7, 1) / 5
    values[300:420] = values[300]  # ties, an anchor among them
    rows = [(i, v.tolist(), int(i % 5 if i % 3 else 0)) for i, v in enumerate(values)]
    odd = [(1000, None, 1), (1001, [], 1), (1002, [None] + [1.0] * 19, 1), (1100, [float("nan")] * 20, 1), (1003, [float("inf")] * 20, 2), (1200, values[0].tolist(), None), (None, values[0].tolist(), 1)]
    wanted = brute_force(rows)
    assert wanted and mined(spark, rows + odd + rows[:50]) == wanted
    assert mined(spark, []) == []
    assert negatives.hard_negatives(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)).count() == len(wanted)


def test_large_components_and_other_lengths(spark):
    rows = [(i, [(i * 7 % 11 + 1) * 3e5 + 0.3, -0.001 * i], i // 20 % 2) for i in range(0, 400, 20)]
    wanted = brute_force(rows)
    assert wanted and max(r[4] for r in wanted) > 2**56
    assert mined(spark, rows + [(500, [1.0], 0), (501, [1.0], 1)]) == wanted
    huge = [(i, [v[0] * 1e200, v[1]], label) for i, v, label in rows]
    assert all(r[4] == 2**63 - 1 for r in mined(spark, huge))


def test_bounds_hold_and_drop_rows():
    rng = np.random.default_rng(1)
    values = (rng.standard_normal((500, 64)) * 40 + np.repeat(rng.standard_normal((500, 4)) * 60, 16, axis=1)).astype(np.int64)
    index = negatives.SegmentIndex(values)
    rows, scores = index.best(values[0], np.arange(1, 500), [(-np.inf, np.inf)], 5)
    exact = values[1:] @ values[0]
    assert sorted(scores)[-5:] == sorted(exact)[-5:] and len(rows) < 250
