"""Price-history analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.labels import comma_label, detail_mean_label, dot_label, two_place_comma_label
from pricelens.operators import analytics, filters, listing, stats
from pricelens.sources.tables import read_history


def daily_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's lowest day price from its previous priced day."""
    return analytics.daily_price_changes(read_history(spark, tables_dir))


def all_time_low_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day offers priced at their product's all-time low, for bargain alerts."""
    history = read_history(spark, tables_dir)
    keyed = F.col("title").isNotNull() & F.col("source").isNotNull()
    joined = listing.join_offer_stats(filters.latest_snapshot(history).where(keyed),
                                      stats.price_stats(history.where(keyed)))
    return joined.where(F.col("price").isNotNull() & (F.col("price") == F.col("min_price"))).select(
        "id", "title", "source", "price", "min_price", "max_price", "avg_price"
    )


def shop_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scrape day and shop: volumes, stock and price range."""
    return analytics.shop_daily_summary(read_history(spark, tables_dir))


def back_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days a product came back in stock after an out-of-stock listed day."""
    return analytics.back_in_stock(read_history(spark, tables_dir))


def product_lifespans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last listing day, days seen, first and last price per product."""
    return analytics.product_lifespans(read_history(spark, tables_dir))


def find_reloaded_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, shop) batches loaded more than once."""
    return analytics.find_reloaded_days(read_history(spark, tables_dir))


def dedupe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with whole extra loads of a (day, shop) batch removed."""
    return analytics.dedupe_history(read_history(spark, tables_dir))


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate catalogue size per shop and month."""
    return analytics.approx_distinct_products(read_history(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per product."""
    return analytics.approx_price_quantiles(read_history(spark, tables_dir))


def next_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each product's price on the latest day, chosen by backtest against naive."""
    return analytics.next_price_forecast(read_history(spark, tables_dir))


def format_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report labels for every listed product of the default listing."""
    history = read_history(spark, tables_dir)
    rows = listing.listing_rows(history)
    means = history.where(F.col("title").isNotNull() & F.col("source").isNotNull()).groupBy(
        F.col("title").alias("_t"), F.col("source").alias("_s")).agg(*stats.cents_sum_and_count()).select(
        "_t", "_s", stats.mean_from_parts().alias("_mean"))
    joined = rows.join(means, (F.col("title") == F.col("_t")) & (F.col("source") == F.col("_s")), "inner")
    return joined.select(
        "title", "source",
        dot_label(F.col("price")).alias("price_label"),
        comma_label(F.col("min_price")).alias("min_label"),
        comma_label(F.col("max_price")).alias("max_label"),
        two_place_comma_label(F.col("avg_price")).alias("avg_label"),
        detail_mean_label(F.col("_mean")).alias("detail_avg_label"),
    )


def cross_shop_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day price gap between shops listing the same title."""
    return analytics.cross_shop_price_gap(read_history(spark, tables_dir))
