"""Extraction from fetched pages: known cards rendered into pages come back out."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricelens.functions import html_cards
from pricelens.plans import crawl_jobs as cj
from pricelens.plans import stated_sql
from tests.helpers import assert_same_rows, write_history, write_table

PAGES_SCHEMA = ("page_id long, source string, download date, line string, kind string, page int, url string, "
                "status_code int, fetched_at timestamp, html string")
SHOPS_SCHEMA = ("shop_code string, shop_name string, layout string, home_url string, listing_url string, "
                "page_limit int, price_style string, status_style string")
NBSP = " "

# Made-up pages that follow the two shops' markup.
PAGED_LANDING = """<ul class="pagination__list">
  <li><a class="js-search-link"> 1 </a></li><li><a class="js-search-link">2</a></li>
  <li>…</li><li><a class="js-search-link">5</a></li><li><a class="next js-search-link">Dalej</a></li>
</ul><ul class="pagination__list"><li><a class="js-search-link">9</a></li></ul>"""


def paged_page(cards):
    body = []
    for title, price, stock in cards:
        parts = ['<div class="product-miniature__inner"><a class="thumbnail"><img src="x.png"></a>']
        if title is not None:
            parts.append(f'<h2 class="product-miniature__title"><a>{title}</a></h2>')
        if price is not None:
            parts.append(f'<div class="product-miniature__prices"><span class="regular-price">99,00{NBSP}zł</span>'
                         f'<span class="price">{price}</span></div>')
        if stock is not None:
            parts.append(f'<div class="product-quantities">{stock}</div>')
        parts.append("</div>")
        body.append("".join(parts))
    return f'<div id="js-product-list"><div class="products">{"".join(body)}</div></div>'


def single_page(cards):
    body = []
    for title, prices, stock in cards:
        parts = ['<div class="product-details"><div class="caption">']
        if title is not None:
            parts.append(f'<h4 class="name"><a>{title}</a></h4><img src="a.png">')
        if prices is not None:
            parts.append('<div class="price">' + " ".join(f"<span>{p}</span>" for p in prices) + "</div>")
        if stock is not None:
            parts.append(f'<div class="availability">{stock}</div>')
        parts.append("</div></div>")
        body.append("".join(parts))
    return f'<div class="main-products">{"".join(body)}</div>'


def test_fragments_by_hand():
    assert html_cards.pager_numbers(PAGED_LANDING) == [1, 2, 5]
    cards = html_cards.paged_layout_cards(paged_page([("Oak Tower", f"80,50{NBSP}zł", "W magazynie: 3")]))
    assert cards == [("Oak Tower", f"80,50{NBSP}zł", "W magazynie: 3", None)]
    fgb = html_cards.single_page_layout_cards(single_page([
        ("Cart &amp; Horse", ["60.00zł", "45.50zł"], "Availability: <b>2-3 Dni</b>"),
        ("Old Mill", [" 40.00zł "], "Availability: 1"),
        (None, ["1.00zł"], "x"), ("No Price", None, "x"), ("Blank", ["  "], "x")]))
    assert fgb[0] == ("Cart & Horse", ["60.00zł", "45.50zł"], "Availability: 2-3 Dni", None)
    assert fgb[1] == ("Old Mill", ["40.00zł"], "Availability: 1", None)
    assert [c[3] for c in fgb[2:]] == ["no title", "no price", "no price"]


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    shops = [("MTG", "A", "paged", "https://a.example/", "https://a.example/{line}", None, "comma_nbsp_zl",
              "after_colon"),
             ("FGB", "B", "single_page", "https://b.example/", "https://b.example/{line}?limit=200", 200,
              "dot_zl_lowest", "prefixed")]
    write_table(spark, folder, "shops", shops, SHOPS_SCHEMA)
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    t = dt.datetime(2024, 3, 1, 2, 0)
    mtg_p1 = paged_page([("Oak Tower", f"80,50{NBSP}zł", "W magazynie: 3"),
                         ("No Price", None, "W magazynie: 1"),
                         ("Thousands", f"1 234,00{NBSP}zł", "W magazynie: 1"),
                         ("Plain Space", "12,00 zł", "W magazynie: 1"),
                         ("Gone", f"5,00{NBSP}zł", "Produkt niedostępny"),
                         ("Odd Stock", f"5,00{NBSP}zł", "Ostatnie sztuki")])
    mtg_p2 = paged_page([("Mill &amp; Co", f"10,00{NBSP}zł", "W magazynie: ")])
    fgb_landing = single_page([("Cart", ["60.00zł", "45.50zł"], "Availability: 2-3 Dni"),
                               ("Comma", ["12,50zł"], "Availability: 1"),
                               (None, ["3.00zł"], "Availability: 1")])
    rows = []

    def add(source, day, kind, page, status, html, minutes):
        rows.append((len(rows) + 1, source, day, "l1", kind, page, f"u{len(rows)}", status,
                     t + dt.timedelta(minutes=minutes), html))

    for day in (d1, d2):
        add("MTG", day, "home", None, 200, "<html></html>", 0)
        add("MTG", day, "landing", None, 200, PAGED_LANDING, 1)
        add("MTG", day, "page", 1, 500, None, 2)
        add("MTG", day, "page", 1, 200, mtg_p1, 3)
        add("MTG", day, "page", 2, 200, mtg_p2, 4)
        add("MTG", day, "page", 2, 200, mtg_p2, 5)
        add("MTG", day, "page", 3, 200, mtg_p2, 6)
        add("FGB", day, "home", None, 503 if day == d1 else 200, None, 0)
        add("FGB", day, "landing", None, 200, fgb_landing, 1)
    write_table(spark, folder, "crawl_pages", rows, PAGES_SCHEMA)
    return folder


def test_daily_offers_and_rejects(spark, crawl):
    offers = cj.extract_daily_offers(spark, crawl).collect()
    assert {r.download for r in offers} == {"2024-03-02"}
    got = sorted((r.source, r.page, r.position, r.title, r.price, r.status) for r in offers)
    assert got == [
        ("FGB", None, 1, "Cart", 45.5, "Availability: 2-3 Dni"),
        ("MTG", 1, 1, "Oak Tower", 80.5, "3"),
        ("MTG", 1, 5, "Gone", 5.0, "Produkt niedostępny"),
        ("MTG", 2, 1, "Mill & Co", 10.0, ""),
    ]
    rejects = sorted((r.source, r.position, r.reason) for r in cj.card_rejects(spark, crawl).collect())
    assert rejects == [("FGB", 2, "bad price"), ("FGB", 3, "no title"), ("MTG", 2, "no price"),
                       ("MTG", 3, "bad price"), ("MTG", 4, "bad price"), ("MTG", 6, "no colon")]


def test_health_and_discovery(spark, crawl):
    health = {(r.download.day, r.source): r for r in cj.crawl_health_daily(spark, crawl).collect()}
    assert not health[(1, "MTG")].complete and health[(1, "MTG")].cards == 0
    mtg = health[(2, "MTG")]
    assert (mtg.fetches, mtg.failed, mtg.pages_shown, mtg.pages_ok, mtg.cards, mtg.rejected) == (7, 1, 3, 2, 3, 4)
    fgb = health[(2, "FGB")]
    assert (fgb.pages_shown, fgb.pages_ok, fgb.cards, fgb.rejected) == (1, 1, 1, 2)
    pages = sorted((r.download.day, r.link_order, r.page, r.url) for r in cj.discover_pages(spark, crawl).collect())
    assert pages[:3] == [(1, 1, 1, "https://a.example/l1?page=1"), (1, 2, 2, "https://a.example/l1?page=2"),
                         (1, 3, 5, "https://a.example/l1?page=5")]


def test_staged_json_round_trip(spark, crawl):
    staged = cj.sink_offers_json(spark, crawl).collect()
    want = cj.extract_daily_offers(spark, crawl).collect()
    key = lambda r: (r.source, r.title, r.price, r.status, r.download, r.line)
    assert sorted(map(key, staged)) == sorted(map(key, want))


def test_complete_crawls_against_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        assert_same_rows(cj.complete_crawls(spark, tables), tables, stated_sql("complete_crawls"))


def test_extraction_runs_on_stored_pages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    cards = cj.extract_offers_mtg(spark, tables)
    assert cards.count() > 0 and cards.where(F.col("title_text").isNull() & F.col("error").isNull()).count() == 0


def test_each_staged_file_is_one_array(spark, crawl, tmp_path):
    location = str(tmp_path / "run")
    for run_date in ("2024-03-02", "2024-03-02", "2024-03-01"):
        offers = cj.extract_daily_offers(spark, crawl, run_date, location).count()
        assert offers == (4 if run_date == "2024-03-02" else 0)
    files = list((tmp_path / "run" / "staging").rglob("part-*"))
    arrays = [json.loads(f.read_text(encoding="utf-8")) for f in files]
    assert sorted(len(a) for a in arrays) == [1, 3]
    mtg = next(a for a in arrays if len(a) == 3)
    assert mtg[0] == {"Title": "Oak Tower", "Price": 80.5, "Status": "3", "Source": "MTG", "Download": "2024-03-02"}
    assert [o["Title"] for o in mtg] == ["Oak Tower", "Gone", "Mill & Co"]
    assert "Produkt niedostępny" in "".join(f.read_text(encoding="utf-8") for f in files)


def test_html_is_parsed_before_any_shuffle(spark, crawl):
    pages, shops = cj._pages(spark, crawl)
    plan = cj.daily_offers(pages, shops)[0]._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("html" in line for line in windows)
    assert plan.count("MapInArrow") == 3  # pagers, paged cards, single-page cards


def test_discounts_beside_the_lowest_price_before(spark, crawl, tmp_path):
    for table in ("shops", "crawl_pages"):
        spark.read.parquet(f"{crawl}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    offered = dt.date(2024, 3, 2)
    stored = [("Oak Tower", "MTG", 1, "81.00"), ("Oak Tower", "MTG", 30, "80.60"), ("Oak Tower", "MTG", 31, "3.00"), ("Oak Tower", "MTG", 0, "2.00"),
              ("Oak Tower", "FGB", 3, "1.00"), ("Oak Tower", "MTG", 2, "0.00"), ("Oak Tower", "MTG", 2, None), ("Gone", "MTG", 30, "5.00"),
              ("Cart", "FGB", 31, "1.00"), ("mill & co", "MTG", 1, "1.00")]
    write_history(spark, str(tmp_path), [
        (k, title, None if price is None else Decimal(price), 1, source, offered - dt.timedelta(days=before), None)
        for k, (title, source, before, price) in enumerate(stored)])
    found = sorted((r.source, r.download, r.title, r.price, r.regular_price, r.lowest_30d, r.genuine) for r in cj.discount_audit(spark, str(tmp_path)).collect())
    d = Decimal
    assert found == [
        ("FGB", offered, "Cart", d("45.50"), d("60.00"), None, None),
        ("MTG", offered, "Gone", d("5.00"), d("99.00"), d("5.00"), False),
        ("MTG", offered, "Mill & Co", d("10.00"), d("99.00"), None, None),
        ("MTG", offered, "Oak Tower", d("80.50"), d("99.00"), d("80.60"), True),
    ]


def test_crawl_load_appends_each_run_once(spark, crawl, tmp_path):
    pages, shops = (spark.read.parquet(f"{crawl}/{table}.parquet") for table in ("crawl_pages", "shops"))
    load = lambda frame, day: cj.run_daily_crawl_load(spark, frame, shops, f"{tmp_path}/history", f"{tmp_path}/work", [day]).collect()
    first = load(pages, "2024-03-02")
    assert sorted(r.title for r in first) == ["Cart", "Gone", "Mill & Co", "Oak Tower"]
    # The next day's pages are made up from this day's; on the first attempt a shop's probe fails.
    later = pages.where("download = '2024-03-02'").withColumn("download", F.lit("2024-03-03").cast("date"))
    failed = later.withColumn("status_code", F.when(F.col("kind") == "home", 503).otherwise(F.col("status_code")))
    assert load(pages.unionByName(failed), "2024-03-03") == []
    second = load(pages.unionByName(later), "2024-03-03")
    assert len(second) == 4 and {r.download for r in second} == {dt.date(2024, 3, 3)}
    again = load(pages, "2024-03-02")
    history = spark.read.parquet(f"{tmp_path}/history")
    ids = [min(r.id for r in rows) for rows in (first, second, again)]
    assert ids == sorted(ids) and history.count() == 12 == history.select("id").distinct().count()
    rejects = spark.read.parquet(f"{tmp_path}/work/rejects").groupBy("download").count().collect()
    assert {(str(r.download), r["count"]) for r in rejects} == {("2024-03-02", 6), ("2024-03-03", 6)}
