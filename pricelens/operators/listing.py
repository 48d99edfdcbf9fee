"""Current-offer listing: latest-day offers beside their all-time statistics.

Plan shape: the latest day is a scalar subquery (a partition filter on a
history partitioned by download); shop and search predicates follow; one row
per product survives a partial-aggregated ``min(struct(id, ...))`` (no window,
so a product listed thousands of times a day is pre-reduced per task); the
all-time statistics are a partial aggregate over all history; both sides are
hash-partitioned on ``(title, source)``, so the join adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.filters import filter_source, latest_snapshot, search_condition
from pricelens.operators.stats import PRODUCT, price_stats

SORT_FIELDS = ("title", "price", "availability")
SORT_ORDERS = ("asc", "desc")
OFFER_FIELDS = ["id", "price", "availability", "download", "comments"]


def sort_key(field: str, order: str) -> list[Column]:
    """Listing order: the field with nulls last ascending / first descending, then id."""
    if order == "asc":
        first = F.col(field).asc_nulls_last()
    elif order == "desc":
        first = F.col(field).desc_nulls_first()
    else:
        raise ValueError(f"order must be 'asc' or 'desc', not {order!r}")
    return [first, F.col("id").asc()]


def parse_sort_option(option: str | None) -> tuple[str, str]:
    """``'<field>_<order>'`` as (field, order); ``None`` means price ascending."""
    if option is None:
        return "price", "asc"
    field, _, order = option.partition("_")
    if field not in SORT_FIELDS or order not in SORT_ORDERS:
        raise ValueError(f"unknown sort option {option!r}")
    return field, order


def distinct_offers(offers: DataFrame) -> DataFrame:
    """One whole row per (title, source), nulls equal: the row with the lowest id."""
    return (
        offers.groupBy(*PRODUCT)
        .agg(F.min(F.struct(*OFFER_FIELDS)).alias("_row"))
        .select("_row.id", "title", "_row.price", "_row.availability", "source", "_row.download", "_row.comments")
    )


def join_offer_stats(offers: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner join of offers to product statistics on exact title and source; nulls never match."""
    return offers.join(stats, PRODUCT, "inner").select(
        "id", "title", "price", "availability", "source", "download", "comments", "max_price", "min_price", "avg_price"
    )


def trend(price: Column, avg: Column) -> Column:
    """'flat' when the price equals the rounded mean, 'down' below it, 'up' above; null if either is null."""
    return F.when(price.isNull() | avg.isNull(), F.lit(None).cast("string")).when(price == avg, "flat").when(
        price < avg, "down"
    ).otherwise("up")


def listing_candidates(history: DataFrame, shop: str | None = "All", search: str | None = "") -> DataFrame:
    """Latest-day rows that pass the shop and search filters, with a usable product key."""
    rows = filter_source(latest_snapshot(history), shop)
    rows = rows.where(search_condition(F.lit(search or "")))
    return rows.where(F.col("title").isNotNull() & F.col("source").isNotNull())


def listing_rows(
    history: DataFrame,
    shop: str | None = "All",
    search: str | None = "",
    stats: DataFrame | None = None,
) -> DataFrame:
    """Every listing row, unsorted: one offer per product with statistics and trend.

    ``stats`` may be a maintained statistics table (for example the output of the
    streaming statistics job); by default they are computed from ``history``.
    """
    offers = distinct_offers(listing_candidates(history, shop, search))
    if stats is None:
        stats = price_stats(history.where(F.col("title").isNotNull() & F.col("source").isNotNull()))
    joined = join_offer_stats(offers, stats)
    return joined.withColumn("trend", trend(F.col("price"), F.col("avg_price")))


def with_page_stats(page: DataFrame, history: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Offers of one listing page beside their products' all-time statistics and trend.

    Only the page's products are aggregated. They are broadcast: ``page`` must be a page,
    whose row count the caller has set. An offer that a given ``stats`` table does not know
    yet keeps its place with null statistics.
    """
    if stats is None:
        stats = price_stats(history.join(F.broadcast(page.select(*PRODUCT).distinct()), PRODUCT, "left_semi"))
    return page.join(stats, PRODUCT, "left").withColumn("trend", trend(F.col("price"), F.col("avg_price")))
