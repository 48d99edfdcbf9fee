"""Streams equal their batch results, also when stopped and restarted half way."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.plans import listing_report as lr
from pricelens.plans import load_jobs as lj
from pricelens.schemas import HISTORY, OFFER_FILE
from pricelens.sources import offer_json
from pricelens.sources.tables import read_history, read_table
from pricelens.streaming import ingest, price_stats
from tests.helpers import _close, normalized


def land(df, order_col, landing, lo, hi, chunks):
    """Land rows with ``lo <= rank < hi`` (by ``order_col``) as ``chunks`` files, in order."""
    bounds = [lo + (hi - lo) * i // chunks for i in range(chunks + 1)]
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(order_col))).checkpoint()
    for a, b in zip(bounds, bounds[1:]):
        ranked.where((F.col("_r") > a) & (F.col("_r") <= b)).drop("_r").coalesce(1).write.mode("append").parquet(
            landing)


def same(a, b):
    got, want = normalized([tuple(r) for r in a.collect()]), normalized([tuple(r) for r in b.collect()])
    assert len(got) == len(want)
    assert all(_close(x, y) for x, y in zip(got, want))


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_price_stats_stream_restart(spark, tables, tmp_path):
    history = read_history(spark, tables)
    n = history.count()
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "stats"), str(tmp_path / "ckpt")
    land(history, "id", landing, 0, n // 2, 3)
    price_stats.start_price_stats(price_stats.read_history_stream(spark, landing), table, ckpt).awaitTermination()
    land(history, "id", landing, n // 2, n, 3)
    price_stats.start_price_stats(price_stats.read_history_stream(spark, landing), table, ckpt).awaitTermination()
    same(price_stats.read_price_stats(spark, table), lr.price_stats(spark, tables))


def test_price_stats_state_has_one_partition_a_core(spark, tmp_path):
    # Made-up offer.
    landing, ckpt = str(tmp_path / "in"), tmp_path / "ckpt"
    offer = (1, "p", Decimal(1), 1, "MTG", date(2024, 3, 1), None)
    spark.createDataFrame([offer], HISTORY).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        price_stats.start_price_stats(price_stats.read_history_stream(spark, landing), str(tmp_path / "stats"),
                                      str(ckpt)).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [p for p in (ckpt / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(partitions) == spark.sparkContext.defaultParallelism


def test_price_stats_batch_writes_changed_buckets_only(spark, tmp_path):
    # Made-up products; the last batch runs twice, as after a failure.
    table = str(tmp_path / "stats")
    state = "title string, source string, max_price decimal(18,2), min_price decimal(18,2), _cents decimal(38,0), _n long"
    row = lambda title, price: (title, "MTG", Decimal(price), Decimal(price), Decimal(price) * 100, 1)
    batches = [[row(f"p{k}", 1) for k in range(40)] + [row(None, 1)], [row("p3", 2), row(None, 5)], [row("p3", 3), row("new", 4)]]
    files = lambda: {str(p): p.stat().st_mtime_ns for p in (tmp_path / "stats").rglob("*.parquet")}
    for number, rows in enumerate(batches):
        before = files() if number else {}
        for _ in range(2):
            price_stats.update_buckets(spark, spark.createDataFrame(rows, state), number, table, buckets=8)
        buckets = {path.split("bucket=")[1][0] for path in before.items() ^ files().items() for path in path[:1]}
        assert number == 0 or len(buckets) <= len(rows)
    got = {r.title: int(r.avg_price) for r in price_stats.read_price_stats(spark, table).collect()}
    assert got == {f"p{k}": 1 for k in range(40)} | {"p3": 3, None: 5, "new": 4}


def test_ingest_stream_restart(spark, tables, tmp_path):
    files = read_table(spark, tables, "offer_files")
    n = files.count()
    base = read_history(spark, tables)
    landing, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    land(files, "landed_at", landing, 0, n // 2, 2)
    ingest.start_ingest(spark, ingest.read_offer_file_stream(spark, landing), base, store, ckpt).awaitTermination()
    land(files, "landed_at", landing, n // 2, n, 2)
    ingest.start_ingest(spark, ingest.read_offer_file_stream(spark, landing), base, store, ckpt).awaitTermination()
    out = ingest.ingested_history(spark, base, store)
    assert out.select("id").distinct().count() == out.count()
    new = out.join(base.select("id"), "id", "left_anti")
    assert new.agg(F.min("id")).first()[0] > base.agg(F.max("id")).first()[0]
    cols = ["title", "price", "availability", "source", "download", "comments"]
    same(new.select(*cols), lj.union_sources(spark, tables).select(*cols))


def test_offers_carry_columns_of_their_file(spark):
    # Landed files made up for this test.
    files = spark.createDataFrame([(1, "MTG", "l", "a.json", None, '[{"Title": "Oak"}, 3, {"Title": "Elm"}]'), (2, "MTG", "l", "b.json", None, "[")], OFFER_FILE)
    found = offer_json.scan_offers(files, keep=("path", "line")).select("file_id", "position", "title", "path", "line").collect()
    assert sorted(map(tuple, found)) == [(1, 1, "Oak", "a.json", "l"), (1, 3, "Elm", "a.json", "l")]


def test_path_landed_again_without_offers_leaves_no_rows(spark, tmp_path):
    # Landed files made up for this test.
    offer = '[{"Title": "Oak", "Price": 2.5, "Status": "3", "Source": "MTG", "Download": "2024-03-0%d"}]'
    at = lambda minute: datetime(2024, 3, 5, 2, minute)
    paths = [f"landing/MTG/l{n}/2024-03-01.json" for n in range(3)]
    landed = [[(n, "MTG", f"l{n}", path, at(n), offer % (n + 1)) for n, path in enumerate(paths)],
              [(3, "MTG", "l0", paths[0], at(10), "[]"), (4, "MTG", "l1", paths[1], at(11), '[{"Title": ')],
              [(5, "MTG", "l2", paths[2], at(12), offer % 9)]]
    base = read_history_rows(spark, 7)
    store = str(tmp_path / "store")
    for number, rows in enumerate(landed):
        for _ in range(2):  # a batch that runs again replaces its own output
            ingest.ingest_batch(spark, spark.createDataFrame(rows, OFFER_FILE), number, base, store)
    got = sorted((r.id, r.title, str(r.download)) for r in ingest.ingested_history(spark, base, store).collect())
    assert got == [(7, "Old", "2024-02-01"), (11, "Oak", "2024-03-09")]


def read_history_rows(spark, top_id):
    return spark.createDataFrame([(top_id, "Old", None, 1, "MTG", date(2024, 2, 1), "x")], HISTORY)
