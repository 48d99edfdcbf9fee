"""Jobs for price alerts, price levels, stock outages and matching the shops' catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import market
from pricelens.sources.tables import read_history


def price_drop_alerts(spark: SparkSession, tables_dir: str, min_drop: float = 0.1) -> DataFrame:
    """Latest-day prices that fell by at least a tenth, for notification mail."""
    return market.price_drop_alerts(read_history(spark, tables_dir), min_drop)


def shop_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price level of each shop, free of jumps from new and dropped products."""
    return market.shop_price_index(read_history(spark, tables_dir))


def stock_outage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a product was out of stock: first day, last day and listed days."""
    return market.stock_outage_runs(read_history(spark, tables_dir))


def restock_wait_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long products that ran out stay out of stock, outages that still last included."""
    return market.restock_wait_curve(read_history(spark, tables_dir))


def match_shop_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that both shops sell under different titles, with their last prices."""
    return market.match_shop_products(read_history(spark, tables_dir))
