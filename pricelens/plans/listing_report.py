"""The current-offers listing report and its building blocks as runnable jobs.

Every job takes a SparkSession and the folder that holds the tables, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import filters, listing, ranking, stats
from pricelens.sources.tables import read_history

LISTING_COLUMNS = [
    "position", "id", "title", "price", "availability", "source", "download", "comments",
    "max_price", "min_price", "avg_price", "trend",
]
SORTED_COLUMNS = ["position", "id", "title", "price", "availability", "source", "max_price", "min_price", "avg_price"]


def market_listing_page(
    history: DataFrame,
    shop: str | None = "All",
    search: str | None = "",
    sort: str | None = "price_asc",
    page: int = 1,
    size: int = 10,
    stats_table: DataFrame | None = None,
) -> DataFrame:
    """One page of the listing: latest-day offers, filtered, searched, one per product,
    with all-time min, max, rounded mean and trend, sorted and positioned."""
    field, order = listing.parse_sort_option(sort)
    offers = listing.distinct_offers(listing.listing_candidates(history, shop, search))
    paged = ranking.page_of(offers, listing.sort_key(field, order), page, size)
    return listing.with_page_stats(paged, history, stats_table).select(F.col("position").cast("int").alias("position"), *LISTING_COLUMNS[1:])


def market_listing(spark: SparkSession, tables_dir: str, shop: str = "All", search: str = "",
                   sort: str = "price_asc", page: int = 1, size: int = 10) -> DataFrame:
    """Flagship report: one page of the current-offers listing."""
    return market_listing_page(read_history(spark, tables_dir), shop, search, sort, page, size)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of the newest scrape day of the whole table."""
    return filters.latest_snapshot(read_history(spark, tables_dir))


def distinct_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One latest-day row per product."""
    return listing.distinct_offers(filters.latest_snapshot(read_history(spark, tables_dir)))


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time max, min and rounded mean price per product."""
    return stats.price_stats(read_history(spark, tables_dir))


def join_offer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every latest-day offer with its product's all-time statistics."""
    history = read_history(spark, tables_dir)
    keyed = F.col("title").isNotNull() & F.col("source").isNotNull()
    return listing.join_offer_stats(filters.latest_snapshot(history).where(keyed),
                                    stats.price_stats(history.where(keyed)))


def price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation against its product's rounded all-time mean.

    Products are compared null-safe, so the join keys are made null-safe too. A task keeps the
    means of its products and lets the observations pass: sorting them for the join would hold
    all rows of a large product at once.
    """
    history = read_history(spark, tables_dir)
    means = stats.price_stats(history).select(
        F.col("title").alias("_t"), F.col("source").alias("_s"), "avg_price"
    )
    cond = F.col("title").eqNullSafe(F.col("_t")) & F.col("source").eqNullSafe(F.col("_s"))
    return history.join(means.hint("shuffle_hash"), cond, "left").select(
        "id", "price", "avg_price", listing.trend(F.col("price"), F.col("avg_price")).alias("trend")
    )


def sorted_offers(history: DataFrame, sort: str = "price_asc") -> DataFrame:
    """Every latest-day offer with statistics, positioned by the listing order."""
    field, order = listing.parse_sort_option(sort)
    keyed = F.col("title").isNotNull() & F.col("source").isNotNull()
    joined = listing.join_offer_stats(filters.latest_snapshot(history).where(keyed),
                                      stats.price_stats(history.where(keyed)))
    return ranking.rank_rows(joined, listing.sort_key(field, order))


def sort_listing(spark: SparkSession, tables_dir: str, sort: str = "price_asc") -> DataFrame:
    """Every current offer with its statistics and its position in the chosen order."""
    ranked = sorted_offers(read_history(spark, tables_dir), sort)
    return ranked.select(F.col("position").cast("int").alias("position"), *SORTED_COLUMNS[1:])


def paginate(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10,
             sort: str = "price_asc") -> DataFrame:
    """One page of the sorted current offers."""
    field, order = listing.parse_sort_option(sort)
    history = read_history(spark, tables_dir)
    keyed = F.col("title").isNotNull() & F.col("source").isNotNull()
    paged = ranking.page_of(filters.latest_snapshot(history).where(keyed), listing.sort_key(field, order), page, size)
    return listing.with_page_stats(paged, history).select(F.col("position").cast("int").alias("position"), *SORTED_COLUMNS[1:])


def page_summary(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10,
                 shop: str = "All", search: str = "") -> DataFrame:
    """Total listing rows, page count, and previous and next page numbers for one page."""
    if size < 1:
        raise ValueError("size must be at least 1")
    # Every listed product has statistics, so counting the products needs none of them.
    rows = listing.listing_candidates(read_history(spark, tables_dir), shop, search)
    total = rows.select("title", "source").distinct().agg(F.count(F.lit(1)).alias("total"))
    pages = F.when(F.col("total") == 0, F.lit(0)).otherwise(F.ceil(F.col("total") / F.lit(size))).cast("int")
    return total.select(
        "total",
        pages.alias("pages"),
        F.lit(page).cast("int").alias("page"),
        F.when(F.lit(page) > 1, F.lit(page - 1)).cast("int").alias("prev_page"),
        F.when(F.lit(page) < pages, F.lit(page + 1)).cast("int").alias("next_page"),
    )
