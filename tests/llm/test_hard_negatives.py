"""Hard negatives against comparing every row with every other."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import hard_negatives
from pricelens.llm.hard_negatives import CandidateBlock, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score long, anchor_id string"


def _table(spark, rows):
    return spark.createDataFrame([(k, label, vector, 1, "extra") for k, label, vector in rows], SCHEMA)


def _expected(rows, is_anchor) -> list[tuple]:
    usable = lambda v: v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)
    kept = [(k, label, [math.floor(256 * float(np.float32(x))) for x in v]) for k, label, v in rows if k is not None and label is not None and usable(v)]
    out = []
    for anchor, own, vector in kept:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, label) for k, label, v in kept)
        for high, positive, _ in [s for s in scored if s[2] == own and s[1] != anchor][:5]:
            inside = [(k, -s) for s, k, label in scored if label != own and -80 * high <= -100 * s <= -100 * high]
            out += [(anchor, positive, rank, k, -high, s) for rank, (k, s) in enumerate(inside[:5], 1)]
    return sorted(out)


def _rows(count: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = [(k, int(rng.integers(3)), rng.normal(size=4).round(1).tolist()) for k in range(count)]
    rows += [(count, None, [1.0] * 4), (count + 1, 1, None), (count + 2, 1, [1.0, None, 1.0, 1.0]), (count + 3, 1, [float("nan")] * 4)]
    rows += [(count + 4, 1, [float("inf")] * 4), (count + 5, 0, [0.0] * 4), (count + 6, 1, [0.0] * 4), (count + 7, 7, [1.0] * 4), (count + 8, 1, [])]
    return rows + [(None, 1, [1.0] * 4), (count + 9, 1, [1.0, 2.0])]


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_equals_full_comparison(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    rows = _rows(400, 6)
    mined = mine_hard_negatives(_table(spark, rows + rows[:30]), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, mined.collect())) == _expected(rows, lambda k: k % 5 == 0)


def test_empty_table_and_lone_rows(spark):
    assert mine_hard_negatives(_table(spark, []), F.lit(True)).collect() == []
    assert mine_hard_negatives(_table(spark, [(1, 1, [1.0]), (2, 2, [1.0])]), F.lit(True)).collect() == []


def test_search_stops_early_and_keeps_ties():
    rng = np.random.default_rng(2)
    vectors = np.zeros((5000, 8), dtype=np.int64)
    vectors[np.arange(5000), rng.integers(8, size=5000)] = rng.integers(-50, 50, size=5000)
    block = CandidateBlock(rng.permutation(5000), np.zeros(5000), vectors)
    anchor = np.array([3.0, -2, 0, 0, 1, 0, 0, 0])
    low, high = np.array([-np.inf, 60.0, 200.0]), np.array([np.inf, 100.0, 300.0])
    scores = vectors @ anchor
    block.vectors = _Counting(block.vectors)
    for (rows, got), lo, hi in zip(block.search(anchor, np.ones(5000, bool), low, high, 7), low, high, strict=True):
        inside = np.flatnonzero((scores >= lo) & (scores <= hi))
        best = inside[np.lexsort((block.ids[inside], -scores[inside]))][:7]
        assert rows.tolist() == best.tolist() and got.tolist() == scores[best].tolist()
    assert block.vectors.read < 4000


class _Counting:
    """Counts the rows that a search scores."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.dtype, self.read = vectors, vectors.dtype, 0

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        self.read += len(rows)
        return self.vectors[rows]
