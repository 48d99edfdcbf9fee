"""Listing report on a small hand-built history and against DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pricelens.operators import stats
from pricelens.plans import listing_report as lr
from tests.helpers import write_history


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_history(spark, str(tmp_path_factory.mktemp("small")))


def ids(df):
    return [r["id"] for r in df.orderBy("position").collect()]


def test_default_listing(spark, small):
    rows = lr.market_listing(spark, small).orderBy("position").collect()
    assert [r.id for r in rows] == [9, 7, 5, 6, 11]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    first = rows[0]
    assert (first.min_price, first.max_price, first.avg_price, first.trend) == (
        Decimal("10.00"), Decimal("10.01"), Decimal("10.01"), "flat")
    assert rows[1].avg_price == Decimal("60.00") and rows[1].trend == "down"
    assert rows[3].avg_price == Decimal("45.00") and rows[3].trend == "up"
    assert rows[4].avg_price is None and rows[4].trend is None


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        (dict(search="Dostępny"), [8, 5, 6]),
        (dict(search="O_k"), [5, 6]),
        (dict(search="oak"), []),
        (dict(shop="FGB"), [7, 6]),
        (dict(shop="mtg"), []),
        (dict(sort="price_desc"), [11, 6, 5, 7, 9]),
        (dict(page=2, size=2), [5, 6]),
        (dict(page=0), []),
        (dict(page=9), []),
    ],
)
def test_listing_variations(spark, small, kwargs, expected):
    assert ids(lr.market_listing(spark, small, **kwargs)) == expected


def test_sort_listing_positions_cover_all(spark, small):
    rows = lr.sort_listing(spark, small, sort="title_asc").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    titles = [r.title for r in rows]
    assert titles == sorted(titles)


def test_page_summary(spark, small):
    row = lr.page_summary(spark, small, page=1, size=2).collect()[0]
    assert (row.total, row.pages, row.page, row.prev_page, row.next_page) == (5, 3, 1, None, 2)


def test_mean_of_the_largest_prices(spark):
    top = Decimal("9999999999999999.99")
    rows = spark.createDataFrame([("a", "MTG", top)] * 12 + [("b", "MTG", -top)] * 12, "title string, source string, price decimal(18,2)")
    got = {r.title: r for r in stats.price_stats(rows).collect()}
    assert got["a"].avg_price == got["a"].max_price == top and got["b"].avg_price == -top


def test_price_trend_does_not_sort_observations(spark, small, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lr.price_trend(spark, small).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort [" not in plan
