"""Price-history analytics against DuckDB, plus accuracy laws for the estimates."""

from __future__ import annotations

import math
import os
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql import functions as F

from pricelens.functions.labels import detail_mean_label, dot_label
from pricelens.operators import analytics
from pricelens.plans import analytics_report as ar
from pricelens.plans import stated_sql
from tests.helpers import assert_same_rows, write_history

EXACT = ["daily_price_changes", "all_time_low_offers", "shop_daily_summary", "back_in_stock", "product_lifespans",
         "find_reloaded_days", "dedupe_history", "format_prices", "cross_shop_price_gap"]


@pytest.mark.parametrize("name", EXACT)
def test_against_sql(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    assert_same_rows(getattr(ar, name)(spark, tables), tables, stated_sql(name))


@pytest.mark.parametrize("name", ["dedupe_history", "find_reloaded_days", "daily_price_changes"])
def test_odd_rows_against_sql(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(getattr(ar, name)(spark, odd), odd, stated_sql(name))


def test_forecast_beats_naive(spark, data_root):
    for sf in ("sf0.001", "sf0.01"):
        f = ar.next_price_forecast(spark, f"{data_root}/{sf}").toPandas()
        assert len(f) > 0 and f.predicted.notna().all()

        def mape(col):
            return ((f[col].astype(float) - f.actual.astype(float)).abs()
                    / f.actual.astype(float).clip(lower=0.01)).mean()
        assert mape("predicted") <= mape("naive")


@pytest.mark.parametrize("k", [7, 28])
def test_recent_medians_of_many_rows_at_once(spark, k):
    def expected(prices, weighted):
        recent = sorted(prices[-k:])
        if not recent:
            return None
        if not weighted:
            return (recent[(len(recent) - 1) // 2] + recent[len(recent) // 2]) / 2
        run = list(accumulate(1 / max(p, 0.01) for p in recent))
        return next(p for p, r in zip(recent, run) if r >= run[-1] / 2)

    lists = [[], [0.0], [3.0, 1.0], [5.0, 5.0, 0.5], [float(n * 37 % 11) for n in range(28)], [float(n) for n in range(9)]]
    rows = spark.createDataFrame([(n, prices) for n, prices in enumerate(lists)], "n int, past array<double>")
    found = rows.select("n", *[analytics._recent_median(F.col("past"), k, weighted) for weighted in (False, True)]).collect()
    assert {n: tuple(medians) for n, *medians in found} == {n: (expected(p, False), expected(p, True)) for n, p in enumerate(lists)}


def test_approx_distinct_within_5_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {(r.month, r.source): r.approx_products for r in ar.approx_distinct_products(spark, tables).collect()}
    exact = duckdb.sql(
        f"SELECT date_trunc('month', download)::DATE, source, count(DISTINCT title) "
        f"FROM '{tables}/price_history.parquet' WHERE title IS NOT NULL AND download IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert set(got) == {(m, s) for m, s, _ in exact}
    good = sum(abs(got[(m, s)] - n) <= 0.05 * n for m, s, n in exact)
    assert good >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {(r.title, r.source): r for r in ar.approx_price_quantiles(spark, tables).collect()}
    rows = duckdb.sql(
        f"SELECT title, source, list(price ORDER BY price) FROM '{tables}/price_history.parquet' "
        f"WHERE price IS NOT NULL GROUP BY ALL").fetchall()
    assert len(got) == len(rows)
    for title, source, prices in rows:
        n = len(prices)
        r = got[(title, source)]
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_labels(spark):
    df = spark.createDataFrame([("155.00", 90.0), ("10.10", 25.35), ("0.05", 0.05), ("1234.56", 0.25)],
                               "p string, m double")
    rows = df.select(dot_label(F.col("p").cast("decimal(18,2)")).alias("l"), detail_mean_label(F.col("m")).alias(
        "d")).collect()
    assert [r.l for r in rows] == ["155.0 zł", "10.1 zł", "0.05 zł", "1234.56 zł"]
    assert [r.d for r in rows] == ["%.1f" % x for x in (90.0, 25.35, 0.05, 0.25)]


def test_reloads_on_small_history(spark, tmp_path):
    from tests.helpers import history_rows
    rows = history_rows()
    again = [(100 + r[0],) + r[1:] for r in rows if r[5].day == 1]
    folder = write_history(spark, str(tmp_path), rows + again)
    found = ar.find_reloaded_days(spark, folder).collect()
    assert [(r.source, r.rows, r.loads) for r in sorted(found, key=lambda r: r.source)] == [("FGB", 2, 2), ("MTG", 6, 2)]
    kept = sorted(r.id for r in ar.dedupe_history(spark, folder).collect())
    assert kept == list(range(1, 12))


def test_price_changes_shuffle_once(spark, tmp_path, capsys):
    ar.daily_price_changes(spark, write_history(spark, str(tmp_path))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(") == 1
