"""Offer files and loads: against DuckDB, by hand, and by round trip."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.plans import load_jobs as lj
from pricelens.sources import snapshot_csv
from tests.helpers import write_history, write_table

FILES_SCHEMA = "file_id long, source string, line string, path string, landed_at timestamp, body string"

EXACT = ["scan_offers_json", "flag_numeric_text", "status_suffix", "derive_availability", "derive_comments",
         "cast_offer_types", "normalize_offers", "union_sources", "validate_offer_files", "load_reconciliation",
         "create_history_table"]


def _files(spark, folder):
    at = dt.datetime(2024, 3, 2, 2, 0)
    # Made-up landed files: FGB and MTG status styles, a re-landing, a broken body.
    fgb = ('[{"Title": "Oak Tower", "Price": 90.0, "Status": "Availability: 7", "Source": "FGB", '
           '"Download": "2024-03-02"}, {"Title": "Cart, \\"big\\"", "Price": "12,50", '
           '"Status": "Availability: od 10:30", "Source": "FGB", "Download": "2024-03-02"}, '
           '{"Title": "Mill", "Price": 5, "Status": "brak", "Source": "FGB", "Download": "2024-3-02"}]')
    mtg_old = '[{"Title": "Gate", "Price": 1.0, "Status": "1", "Source": "MTG", "Download": "2024-03-02"}]'
    mtg_new = ('[{"Title": "Gate", "Price": 2.675, "Status": "1.5", "Source": "MTG", "Download": "2024-03-02"},'
               ' {"Title": "Żuraw", "Price": 10, "Status": "99999999999", "Source": "MTG", '
               '"Download": "2024-03-02"}, {"Title": null, "Price": 3, "Status": " -1 ", "Source": "MTG",'
               ' "Download": "2024-03-02"}]')
    rows = [
        (1, "FGB", "l1", "landing/fgb/l1/2024-03-02.json", at, fgb),
        (2, "MTG", "l1", "landing/mtg/l1/2024-03-02.json", at, mtg_old),
        (3, "MTG", "l1", "landing/mtg/l1/2024-03-02.json", at + dt.timedelta(hours=1), mtg_new),
        (4, "MTG", "l2", "landing/mtg/l2/2024-03-02.json", at, '[{"Title": "trunc'),
    ]
    return write_table(spark, folder, "offer_files", rows, FILES_SCHEMA)


def test_normalised_batch_by_hand(spark, tmp_path):
    folder = _files(spark, str(tmp_path))
    write_history(spark, folder)
    rows = {r.title: r for r in lj.union_sources(spark, folder).collect()}
    assert set(rows) == {"Oak Tower", 'Cart, "big"', "Mill", "Gate", "Żuraw", None}
    assert (rows["Oak Tower"].availability, rows["Oak Tower"].comments) == (7, "Dostępny")
    assert rows['Cart, "big"'].price is None and rows['Cart, "big"'].comments == "od 10"
    assert rows["Mill"].comments is None and rows["Mill"].download is None
    assert rows["Gate"].price == Decimal("2.68") and rows["Gate"].availability == 1
    assert (rows["Żuraw"].availability, rows["Żuraw"].comments) == (0, "99999999999")
    assert rows[None].availability == -1
    checks = {r.file_id: r for r in lj.validate_offer_files(spark, folder).collect()}
    assert checks[2].superseded and not checks[3].superseded
    assert checks[4].parsed is False and checks[4].offers is None
    assert (checks[1].offers, checks[1].bad_price, checks[1].date_mismatch) == (3, 1, 1)


def test_snapshot_round_trip(spark, tmp_path):
    folder = _files(spark, str(tmp_path / "in"))
    batch = lj.load_batch(spark.read.parquet(f"{folder}/offer_files.parquet"))
    location = str(tmp_path / "snap")
    snapshot_csv.write_snapshot_csv(batch, location)
    snapshot_csv.write_snapshot_csv(batch, location)
    back = snapshot_csv.read_snapshot_csv(spark, location).collect()
    want = batch.select(*snapshot_csv.SNAPSHOT_COLUMNS).collect()
    norm = lambda rows: sorted((tuple("" if v is None else v for v in r) for r in rows), key=repr)
    assert norm(back) == norm(want)


def test_backfill_resumes(spark, tmp_path):
    folder = _files(spark, str(tmp_path / "in"))
    files = spark.read.parquet(f"{folder}/offer_files.parquet")
    extra = files.where(F.col("file_id") == 1).withColumn("file_id", F.lit(9).cast("long")).withColumn(
        "path", F.lit("landing/fgb/l1/2024-03-01.json"))
    both = files.unionByName(extra)
    location = str(tmp_path / "bf")
    lj.run_backfill(spark, both.where(F.col("path").contains("03-01")), location)
    rows = lj.run_backfill(spark, both, location).collect()
    first_day = [r.id for r in rows if r.id <= 3]
    assert len(rows) == 9 and len(first_day) == 3
    assert lj.run_backfill(spark, both, location).count() == 9
