"""The distributed ranker against a brute force, with a hot group and any partition count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pricelens.operators.ranking import page_of, rank_rows


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        group = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", None, "d"])
        value = rng.choice([None, rng.randint(0, 50)])
        rows.append((i, group, value))
    return rows


def _expected(rows):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    for members in groups.values():
        nulls = sorted((r for r in members if r[2] is None), key=lambda r: r[0])
        rest = sorted((r for r in members if r[2] is not None), key=lambda r: (r[2], r[0]))
        for pos, r in enumerate(rest + nulls, 1):
            out[r[0]] = pos
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_rank_within_groups(spark, partitions):
    rows = _rows(partitions)
    df = spark.createDataFrame(rows, "id long, grp string, v int")
    ranked = rank_rows(df, [F.col("v").asc_nulls_last(), F.col("id").asc()], group=["grp"], partitions=partitions)
    got = {r.id: r.position for r in ranked.collect()}
    assert got == _expected(rows)


def test_global_rank_and_pages(spark):
    rows = [(i, None, (i * 7919) % 101) for i in range(2500)]
    df = spark.createDataFrame(rows, "id long, grp string, v int")
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    ranked = {r.id: r.position for r in rank_rows(df, order, partitions=5).collect()}
    expected = [r[0] for r in sorted(rows, key=lambda r: (-r[2], r[0]))]
    assert [ranked[i] for i in expected] == list(range(1, 2501))
    pages = [sorted(r.position for r in page_of(df, order, p, 100).collect()) for p in (1, 12, 25)]
    assert pages == [list(range(1, 101)), list(range(1101, 1201)), list(range(2401, 2501))]
    assert page_of(df, order, 26, 100).count() == 0 and page_of(df, order, 0, 100).count() == 0


def test_ranked_rows_are_stored_by_column(spark):
    ranked = rank_rows(spark.range(100).withColumn("text", F.lit("the same text")), [F.col("id").asc()])
    assert ranked.inputFiles() and all(path.endswith(".parquet") for path in ranked.inputFiles())
