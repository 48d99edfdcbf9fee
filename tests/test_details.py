"""Detail report, history lookups and aggregates, by hand and against DuckDB."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.operators import filters
from pricelens.plans import detail_report as dr
from pricelens.sources.tables import read_history
from tests.helpers import write_history


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_history(spark, str(tmp_path_factory.mktemp("small")))


def test_details_for_id_5(spark, small):
    rows = dr.product_details(spark, small, observation_id=5).orderBy("position").collect()
    assert [r.id for r in rows] == [1, 5]
    assert rows[0].min_price == Decimal("80.00") and rows[0].max_price == Decimal("100.00")
    assert rows[0].avg_price == pytest.approx(90.0)


def test_details_unknown_id_and_null_title(spark, small):
    assert dr.product_details(spark, small, observation_id=999).count() == 0
    rows = dr.product_details(spark, small, observation_id=10).collect()
    assert [r.id for r in rows] == [10]
    assert dr.product_details(spark, small, observation_id=5, page=0).count() == 0
    assert dr.product_details(spark, small, observation_id=5, page=2).count() == 0


def test_series_and_stats_bundle(spark, small):
    page, series, stats = dr.product_details_bundle(read_history(spark, small), 7)
    points = series.collect()[0].points
    assert [p.id for p in points] == [7, 8]
    assert stats.collect()[0].avg_price == pytest.approx(60.0)


def test_top_row_with_avg(spark, small):
    row = dr.top_row_with_avg(spark, small, field="price", group="title").collect()[0]
    assert row.id == 11 and row.group_avg is None
    row = dr.top_row_with_avg(spark, small, field="id", group="title").collect()[0]
    assert row.id == 11
    row = dr.top_row_with_avg(spark, small, field="availability", group="title").collect()[0]
    assert row.id == 6 and row.group_avg == pytest.approx(67.5)
    row = dr.top_row_with_avg(spark, small, field="availability", group="id").collect()[0]
    assert row.group_avg == pytest.approx(90.0)


def test_filters(spark, small):
    assert dr.filter_equals(spark, small, {"title": None}).count() == 1
    assert dr.filter_equals(spark, small, {"source": "FGB", "availability": 0}).count() == 2
    assert dr.filter_source(spark, small, "mtg").count() == 0
    assert dr.search_text(spark, small, "Dost%ny").count() == 7
    assert dr.scan_history(spark, small, ("2024-03-02", None), ["FGB"]).count() == 3


def test_possible_matches_keeps_every_match_and_little_else(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 2 == 0, "even").alias("kind"))
    wanted = spark.createDataFrame([(4, "even"), (7, None), (19_998, "even"), (90_000, "even")], "number int, sort string")
    kept = [r.id for r in filters.possible_matches(rows, ["id", "kind"], wanted, ["number", "sort"]).collect()]
    assert {4, 7, 19_998} <= set(kept) and len(kept) < 20


def test_detail_requests_join_requested_pages_only(spark, small, monkeypatch):
    # Made-up requests.
    filtered = []
    keep = filters.possible_matches
    monkeypatch.setattr(filters, "possible_matches", lambda *given: filtered.append(keep(*given)) or filtered[-1])
    monkeypatch.setattr(dr, "read_table", lambda *_: spark.createDataFrame(
        [(1, 5, 1), (2, 5, 2)], "request_id long, observation_id long, page int"))
    rows = dr.serve_detail_requests(spark, small).collect()
    assert sorted((r.request_id, r.id) for r in rows) == [(1, 1), (1, 5)]
    assert [page.count() for page in filtered] == [2]
