"""Offers and snapshots keep odd texts exactly; broken bodies are set aside. All rows are made up."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pricelens.operators.extract import parse_comma_price
from pricelens.plans import load_jobs
from pricelens.schemas import HISTORY, OFFER_FILE
from pricelens.sources import offer_json, snapshot_csv
from pricelens.streaming import ingest


def test_only_whole_arrays_of_objects_parse(spark):
    offer = '{"Title": "a", "Price": 1.5, "Status": "3", "Source": "MTG", "Download": "2024-01-01"}'
    bodies = [f"[{offer}]", f"[{offer}] trailing", f"[{offer}, null]", f'[{offer}, "{{x"]', "[]", "", f"[{offer}], [{offer}]",
              json.dumps([offer, json.loads(offer)]), "[{'Title': 'quoted wrongly'}]", '[{"Title": "a", "Price": NaN}]',
              '[{"Title": "a", "Title": "b"}]', '["{}"]', None]
    moment = datetime.datetime(2024, 1, 1)
    files = spark.createDataFrame([(k, "MTG", "l", f"p{k}", moment, b) for k, b in enumerate(bodies)],
                                  "file_id long, source string, line string, path string, landed_at timestamp, body string")
    assert {r.file_id for r in offer_json.loadable_files(files).collect()} == {0, 4}
    assert {r.file_id for r in offer_json.unparseable_files(files).collect()} == {1, 2, 3, *range(5, 13)}
    assert sorted((r.file_id, r.position) for r in offer_json.scan_offers(files).collect()) == [(0, 1), (2, 1), (3, 1), (7, 2)]


def test_json_types_are_told_apart(spark):
    body = """ [{"Title": 5, "Price": "1.5", "Status": 2, "Source": null}, {"Price": true, "Download": "x"}, [{"Price": 1}],
                {"Price": 12.5, "price": 7, "Status": {"a": [1]}}, {"Price": -3e2}, {}, "{\\"Price\\": 1}", 7]"""
    files = spark.createDataFrame([(1, body)], "file_id long, body string")
    rows = [tuple(r)[1:] for r in offer_json.scan_offers(files).orderBy("position").collect()]
    assert rows == [
        (1, "5", None, "2", None, None), (2, None, None, None, None, "x"), (4, None, 12.5, '{"a":[1]}', None, None),
        (5, None, -300.0, None, None, None), (6, None, None, None, None, None),
    ]


def test_text_that_looks_like_an_offer_is_never_loaded(spark, scratch_dir):
    offer = {"Title": "a", "Price": 2, "Status": "3", "Source": "MTG", "Download": "2024-01-01"}
    moment = datetime.datetime(2024, 1, 1)
    bodies = [json.dumps([offer]), json.dumps([json.dumps(offer)])]
    files = spark.createDataFrame([(k, "MTG", "l", f"landing/mtg/{k}/2024-01-01.json", moment, b) for k, b in enumerate(bodies)], OFFER_FILE)
    loaded = load_jobs.run_daily_load(spark, files, f"{scratch_dir}/history", f"{scratch_dir}/snapshot", f"{scratch_dir}/quarantine")
    assert [r.title for r in loaded.collect()] == ["a"]
    assert [r.file_id for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()] == [1]
    assert {r.file_id: (r.parsed, r.offers) for r in offer_json.file_checks(files).collect()} == {0: (True, 1), 1: (False, None)}
    none = spark.createDataFrame([], HISTORY)
    ingest.ingest_batch(spark, files, 0, none, f"{scratch_dir}/store")
    assert [r.title for r in ingest.ingested_history(spark, none, f"{scratch_dir}/store").collect()] == ["a"]
    assert [r.file_id for r in ingest.quarantined(spark, f"{scratch_dir}/store").collect()] == [1]


def test_snapshot_keeps_outer_spaces(spark, scratch_dir):
    rows = [(datetime.date(2024, 1, 1), Decimal("1.50"), "MTG", " a, \"b\" ", 1, " c")]
    snapshot_csv.write_snapshot_csv(spark.createDataFrame(rows, snapshot_csv.SNAPSHOT_SCHEMA), f"{scratch_dir}/snapshot")
    assert [tuple(r) for r in snapshot_csv.read_snapshot_csv(spark, f"{scratch_dir}/snapshot").collect()] == rows


def test_price_with_a_line_break_is_rejected(spark):
    price, error = parse_comma_price(F.col("t"))
    texts = spark.createDataFrame([("80,50 zł",), ("80,50\n zł",)], "t string")
    assert [tuple(r) for r in texts.select(price, error).collect()] == [(80.5, None), (None, "bad price")]
