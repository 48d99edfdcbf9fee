"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pricelens.llm.neighbours import nearest_neighbours


def brute_force(rows: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(rows))
    matrix = np.array([rows[i] for i in ids], dtype=np.float64)
    out = {}
    for q in queries:
        scores = (matrix * np.array(rows[q], dtype=np.float64)).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q]
        out[q] = [(int(ids[k]), float(scores[k])) for k in order[:k]]
    return out


def test_recall_on_stored_embeddings(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    rows = {r.vec_id: r.embedding for r in stored if r.embedding}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).collect()
    expected = brute_force(rows, [k for k in rows if k % 20 == 0], 20)
    hits = sum((r.vec_id, r.score) in expected[r.query_id] for r in found)
    assert hits >= 0.9 * 20 * len(expected) and len(found) == 20 * len(expected)


def test_odd_vectors_ties_and_lengths(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [1.0]), (7, [None, 1.0]), (8, [-1.0, 0.5]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")
    found = sorted(nearest_neighbours(frame, frame.where("vec_id in (0, 3, 8)"), 3).collect())
    assert [tuple(r) for r in found] == [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 8, 0.0), (8, 1, 0, 0.0), (8, 2, 1, 0.0), (8, 3, 2, -2.5)]
    assert nearest_neighbours(frame.limit(0), frame).count() == 0


def test_many_equal_vectors_tie_to_the_smallest_ids(spark):
    frame = spark.range(5000).selectExpr("id as vec_id", "array(0.1f, 0.7f, 0.3f) as embedding")
    found = nearest_neighbours(frame, frame.where("vec_id = 4000")).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == list(range(20))


@pytest.mark.parametrize("spread", ["equal", "one long", "mixed"])
def test_recall_on_large_tables_of_any_lengths(spark, spread):
    rng, n = np.random.default_rng(5), 70_000
    vectors = rng.normal(size=(n, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if spread == "one long":
        vectors[7] *= 25
    elif spread == "mixed":
        vectors *= rng.lognormal(sigma=0.5, size=(n, 1))
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": pa.array(list(vectors))}))
    found = nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).toArrow().to_pandas()
    products = vectors[::100] @ vectors.T
    products[np.arange(len(products)), np.arange(0, n, 100)] = -np.inf
    best = np.argpartition(-products, 20, axis=1)[:, :20]
    expected = {(100 * q, k) for q, row in enumerate(best.tolist()) for k in row}
    assert len(found) == len(expected)
    assert len(expected & set(zip(found["query_id"], found["vec_id"], strict=True))) >= 0.9 * len(expected)


def test_repeated_rows_leave_room_for_other_neighbours(spark):
    rows = [(k, [1.0, k / 100]) for k in range(60)]
    copies = [(70, [1.0, 5.0])] * 30 + [(71, [1.0, 4 + k / 100]) for k in range(30)]
    frame = spark.createDataFrame(rows * 2 + copies, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id = 0 or vec_id = 59")).where("query_id = 59").orderBy("rank").collect()
    assert [r.vec_id for r in found] == [70, 71, *range(58, 40, -1)]
