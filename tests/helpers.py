"""Test helpers: small hand-built tables and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from pricelens.schemas import HISTORY

TABLES = [
    "shops", "price_history", "crawl_pages", "offer_files", "metric_lines", "listing_requests", "detail_requests",
]


def write_table(spark, folder: str, name: str, rows, schema) -> str:
    """Store rows as ``<folder>/<name>.parquet`` and return the folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def history_rows():
    """Eleven observations over two days covering rounding, ties, nulls and zero prices."""
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    D = Decimal
    return [
        (1, "Oak Tower", D("100.00"), 2, "MTG", d1, "Dostępny"),
        (2, "Oak Tower", D("0.00"), 0, "FGB", d1, "2-3 Dni"),
        (3, "Old Mill", D("40.00"), 1, "MTG", d1, "Dostępny"),
        (4, "Żuraw, mały", D("10.00"), 1, "MTG", d1, "Dostępny"),
        (5, "Oak Tower", D("80.00"), 1, "MTG", d2, "Dostępny"),
        (6, "Oak Tower", D("90.00"), 3, "FGB", d2, "Dostępny"),
        (7, "River Barge", D("50.00"), 0, "FGB", d2, "2-3 Dni"),
        (8, "River Barge", D("70.00"), 1, "FGB", d2, "Dostępny"),
        (9, "Żuraw, mały", D("10.01"), 0, "MTG", d2, "Produkt niedostępny"),
        (10, None, D("5.00"), 1, "MTG", d2, "Dostępny"),
        (11, "Stone Gate", None, 0, "MTG", d2, None),
    ]


def write_history(spark, folder: str, rows=None) -> str:
    return write_table(spark, folder, "price_history", rows if rows is not None else history_rows(), HISTORY)


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: repr(_coarse(r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}/**' "
                        f"|| '', union_by_name=true)" if os.path.isdir(f"{tables_dir}/{name}") else
                        f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duckdb_rows(tables_dir, sql))
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
