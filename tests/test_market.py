"""Market reports against SQL over the stored tables, and on small hand-made histories."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

import pytest

from pricelens.operators import analytics, market
from pricelens.schemas import HISTORY
from pricelens.sources.tables import read_history
from tests.helpers import write_history


def history(spark, *rows):
    """Rows of (title, price, availability, source, day of March 2024)."""
    full = [(k, t, None if p is None else Decimal(p), a, s, dt.date(2024, 3, d), None) for k, (t, p, a, s, d) in enumerate(rows)]
    return spark.createDataFrame(full, HISTORY)


def test_a_drop_of_exactly_the_share_counts(spark):
    rows = history(spark, ("A", "100.00", 1, "MTG", 1), ("A", "90.00", 1, "MTG", 5), ("A", "95.00", 1, "MTG", 5),
                   ("B", "100.00", 1, "MTG", 1), ("B", "90.01", 1, "MTG", 5), ("C", "0.00", 1, "MTG", 1), ("C", "0.00", 1, "MTG", 5))
    found = market.price_drop_alerts(rows).collect()
    assert [(r.title, r.id, r.price, r.prev_download.day, r.drop_share) for r in found] == [("A", 1, Decimal("90.00"), 1, 0.1)]


def test_new_products_leave_the_index(spark):
    rows = history(spark, ("A", "10.00", 1, "MTG", 1), ("A", "20.00", 1, "MTG", 2), ("B", "900.00", 1, "MTG", 2), ("B", "900.00", 1, "MTG", 3))
    found = sorted(market.shop_price_index(rows).collect(), key=lambda r: r.download)
    assert [(r.priced, r.compared, round(r.price_index, 9)) for r in found] == [(1, 0, 100.0), (2, 1, 200.0), (1, 1, 200.0)]


def test_outages_span_unlisted_days(spark):
    rows = history(spark, ("A", None, 0, "MTG", 1), ("A", None, -1, "MTG", 4), ("A", None, 2, "MTG", 5), ("A", None, 0, "MTG", 6), ("A", None, 0, "MTG", 6))
    found = sorted(market.stock_outage_runs(rows).collect(), key=lambda r: r.first_day)
    assert [(r.first_day.day, r.last_day.day, r.listed_days) for r in found] == [(1, 4, 2), (6, 6, 1)]


def test_titles_match_in_any_form(spark):
    rows = history(spark, ("Żuraw, Mały", "5.00", 1, "FGB", 1), ("mały  ŻURAW", "6.00", 1, "MTG", 1), ("Dom", "7.00", 1, "MTG", 1), ("...", None, 1, "MTG", 1))
    found = market.match_shop_products(rows).collect()
    assert [(r.mtg_title, round(r.similarity, 9), r.fgb_price, r.mtg_price) for r in found] == [("mały  ŻURAW", 1.0, Decimal("5.00"), Decimal("6.00"))]


def test_composed_and_decomposed_titles_match(spark):
    rows = history(spark, ("Mała łódź", "5.00", 1, "FGB", 1), (unicodedata.normalize("NFD", "Mała łódź"), "6.00", 1, "MTG", 1), ("Dom", None, 1, "MTG", 1))
    assert [(round(r.similarity, 9), r.mtg_price) for r in market.match_shop_products(rows).collect()] == [(1.0, Decimal("6.00"))]


def test_empty_history(spark):
    empty = spark.createDataFrame([], HISTORY)
    for report in (market.price_drop_alerts, market.shop_price_index, market.stock_outage_runs, market.match_shop_products):
        assert report(empty).count() == 0


def test_price_index_groups_days_after_the_shuffle(spark, tmp_path, capsys):
    market.shop_price_index(read_history(spark, write_history(spark, str(tmp_path)))).explain()
    # By product, by shop and day, and by shop.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(") == 3


def test_day_prices_take_more_tasks_for_more_observations(spark, tmp_path, monkeypatch):
    history = read_history(spark, write_history(spark, str(tmp_path)))
    monkeypatch.setattr(analytics, "TASK_OBSERVATIONS", 1)
    monkeypatch.setattr(analytics, "shuffle_partitions", lambda _: 1)
    assert analytics.day_prices(history).rdd.getNumPartitions() == history.count() + 1
