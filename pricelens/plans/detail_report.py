"""The product detail report, history lookups and whole-table aggregates as jobs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import filters, history as hist, ranking, stats
from pricelens.session import stored
from pricelens.sources.tables import read_history, read_table

DETAIL_COLUMNS = [
    "position", "id", "title", "price", "availability", "source", "download", "comments",
    "min_price", "max_price", "avg_price",
]
PAGE_SIZE = 10


def _product_rows(history: DataFrame, observation_id) -> DataFrame:
    """All rows of the product of one observation (an id or an id column expression), found
    with scalar subqueries so the product filter reaches the scan and no join is needed."""
    one = history.where(F.col("id") == observation_id)
    title = one.select(F.max("title")).scalar()
    source = one.select(F.max("source")).scalar()
    known = one.select(F.count(F.lit(1)) > 0).scalar()
    return history.where(known & F.col("title").eqNullSafe(title) & F.col("source").eqNullSafe(source))


def product_details_bundle(history: DataFrame, observation_id, page: int = 1,
                           size: int = PAGE_SIZE) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(page rows with statistics, full price series, statistics) for one observation's product."""
    rows = _product_rows(history, observation_id)
    product_stats = hist.product_price_stats(rows)
    paged = ranking.page_of(rows, hist.history_order(), page, size)
    page_rows = paged.join(
        product_stats.withColumnRenamed("title", "_t").withColumnRenamed("source", "_s"),
        hist.product_match("title", "source", "_t", "_s"),
        "inner",
    ).select(F.col("position").cast("int").alias("position"), *DETAIL_COLUMNS[1:])
    return page_rows, hist.price_series(rows), product_stats


def product_details(spark: SparkSession, tables_dir: str, observation_id: int | None = None,
                    page: int = 1) -> DataFrame:
    """One page of a product's history in date order, with its min, max and mean price.

    Without an id, the product of the table's lowest id is shown.
    """
    history = read_history(spark, tables_dir)
    if observation_id is None:
        observation_id = history.select(F.min("id")).scalar()
    return product_details_bundle(history, observation_id, page)[0]


def serve_detail_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every stored detail request in one job.

    Requests resolve their id to a product; the requested products' rows are
    ranked per product with ``rank_rows`` (a product holding a third of the
    table is still spread over many tasks); each row is tagged with its page
    number, so requests meet their rows in an equi-join on (product, page).
    """
    history = read_history(spark, tables_dir)
    requests = read_table(spark, tables_dir, "detail_requests").where(F.col("page") >= 1)
    # The requests are read three times below; their products are looked up once.
    wanted = stored(hist.products_of_ids(history, requests.select("request_id", "observation_id", "page")), "requests")
    products = wanted.select("_title", "_source").distinct()
    rows = history.join(products, hist.product_match("_title", "_source"), "left_semi")
    ranked = ranking.rank_rows(rows, hist.history_order(), group=["title", "source"])
    # Statistics come from the ranked rows, which the ranker has already materialised,
    # so the history is scanned once.
    product_stats = hist.product_price_stats(ranked).withColumnRenamed("title", "_st").withColumnRenamed(
        "source", "_ss")
    ranked = ranked.withColumn("_page", F.ceil(F.col("position") / F.lit(PAGE_SIZE)))
    ranked = filters.possible_matches(ranked, ["title", "source", "_page"], wanted, ["_title", "_source", "page"])
    answered = wanted.join(
        ranked,
        hist.product_match("_title", "_source") & (F.col("page") == F.col("_page")),
        "inner",
    )
    return answered.join(product_stats, hist.product_match("_st", "_ss"), "inner").select(
        "request_id", F.col("position").cast("int").alias("position"), *DETAIL_COLUMNS[1:]
    )


def history_for_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation of each requested observation's product."""
    return hist.history_for_ids(read_history(spark, tables_dir), read_table(spark, tables_dir, "detail_requests"))


def lookup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation each detail request names, carrying the request id."""
    return filters.lookup_by_id(read_history(spark, tables_dir), read_table(spark, tables_dir, "detail_requests"))


def sort_history(spark: SparkSession, tables_dir: str, field: str = "download", order: str = "asc",
                 filters_: Mapping[str, Any] | None = None) -> DataFrame:
    """Every history row passing the filters with its position in the detail order."""
    ranked = hist.sort_history(read_history(spark, tables_dir), field, order, filters_)
    return ranked.select("position", "id", "title", "price", "availability", "source", "download", "comments")


def price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's full series of points in detail order."""
    return hist.price_series(read_history(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str, filters_: Mapping[str, Any] | None = None) -> DataFrame:
    """History rows equal to every given (column, value) pair, null-safe."""
    return filters.filter_equals(read_history(spark, tables_dir), filters_)


def filter_source(spark: SparkSession, tables_dir: str, option: str = "All") -> DataFrame:
    """One shop's history rows, or all of them for 'All'."""
    return filters.filter_source(read_history(spark, tables_dir), option)


def search_text(spark: SparkSession, tables_dir: str, text: str = "") -> DataFrame:
    """History rows whose shop, comment or title contains the text under LIKE rules."""
    return filters.search_text(read_history(spark, tables_dir), text)


def scan_history(spark: SparkSession, tables_dir: str, date_range=None, shops=None) -> DataFrame:
    """History limited to a download range and a set of shops."""
    return filters.scan_history(read_history(spark, tables_dir), date_range, shops)


def max_price(spark: SparkSession, tables_dir: str, filters_: Mapping[str, Any] | None = None) -> DataFrame:
    return stats.max_price(read_history(spark, tables_dir), filters_)


def min_price(spark: SparkSession, tables_dir: str, filters_: Mapping[str, Any] | None = None) -> DataFrame:
    return stats.min_price(read_history(spark, tables_dir), filters_)


def avg_price(spark: SparkSession, tables_dir: str, filters_: Mapping[str, Any] | None = None) -> DataFrame:
    return stats.avg_price(read_history(spark, tables_dir), filters_)


def count_observations(spark: SparkSession, tables_dir: str,
                       filters_: Mapping[str, Any] | None = None) -> DataFrame:
    return stats.count_observations(read_history(spark, tables_dir), filters_)


def last_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.last_date(read_history(spark, tables_dir))


def top_row_with_avg(spark: SparkSession, tables_dir: str, field: str = "price", group: str = "title",
                     filters_: Mapping[str, Any] | None = None) -> DataFrame:
    """First row by the field descending with the mean price of its title group (or its own)."""
    return stats.top_row_with_avg(read_history(spark, tables_dir), field, group, filters_)
