"""Hard negatives against plain loops over all rows (all vectors are made up)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from monsoon.llm import hard_negatives
from monsoon.llm.hard_negatives import exact_scores, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, a string, r int, place int"


def expected(rows: list, every: int) -> set:
    usable = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        usable[vec_id] = min(usable.get(vec_id, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = set()
    for anchor in usable:
        if anchor % every:
            continue
        ranked = sorted((v for v in usable if v != anchor), key=lambda v: (-score(anchor, v), v))
        for p in [v for v in ranked if usable[v][0] == usable[anchor][0]][:5]:
            limit = score(anchor, p)
            inside = [v for v in ranked if usable[v][0] != usable[anchor][0] and 30 * limit <= 100 * score(anchor, v) <= 90 * limit]
            out |= {(anchor, p, n, v, limit, score(anchor, v)) for n, v in enumerate(inside[:10], 1)}
    return out


def sample_rows(n: int) -> list:
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, i % 4, [c + rng.gauss(0, 0.8) for c in centres[rng.randrange(4)]]) for i in range(n)]
    rows[20:60] = [(i, i % 3, [0.5] * 8) for i in range(20, 60)]
    odd = [(None, 1, [1.0] * 8), (n, None, [1.0] * 8), (n + 1, 2, None), (n + 2, 2, [1.0, None]), (n + 3, 2, [math.nan] * 8), (n + 4, 2, [math.inf]), (n + 5, 1, []), (n + 6, 1, [2.0, 2.0])]
    return rows + odd + [rows[0], (7, 9, [3.0] * 8)]


@pytest.mark.parametrize("block", [8_192, 90])
def test_negatives_equal_plain_loops(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "STRIP", 7)
    rows = sample_rows(300)
    found = mine_hard_negatives(spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], SCHEMA), every=10).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected(rows, 10)


def test_no_rows_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("width,size", [(1, 2**30), (64, 1000), (5000, 2**20), (3, 2)])
def test_scores_are_exact(width, size):
    rng = np.random.default_rng(width)
    left, right = rng.integers(-size, size + 1, (7, width)), rng.integers(-size, size + 1, (9, width))
    left[0], right[0] = size, -size
    assert (exact_scores(left, right, width * size * size) == left @ right.T).all()
