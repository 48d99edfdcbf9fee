"""Price-history analytics: day-to-day changes, restocks, lifespans, reloads, sketches.

Per-day work first reduces a product's rows to one row per day with a
partial aggregate, so windows over a product's days hold at most one row per
scrape day no matter how often the product is listed in a day.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators.ranking import rank_rows, shuffle_partitions
from pricelens.operators.stats import cents_sum_and_count, mean_from_parts
from pricelens.schemas import PRICE
from pricelens.session import stored

PRODUCT = ["title", "source"]
CONTENT = ["title", "price", "availability", "comments"]
#: Observations that one task reduces to day prices; it holds a row per product and day in memory.
TASK_OBSERVATIONS = 1 << 19


def _titled(history: DataFrame) -> DataFrame:
    return history.where(F.col("title").isNotNull())


def day_prices(history: DataFrame) -> DataFrame:
    """A product's lowest non-null price per download (products with a title only).

    Rows are dealt out by product first. Most are their product's only one of a day, so grouping
    them where they were read would shrink little and hold a whole file's products and days in
    memory. What follows per product needs no other shuffle. The number of tasks grows with the
    history, so that a task's memory does not.
    """
    tasks = max(shuffle_partitions(history), history.count() // TASK_OBSERVATIONS + 1)
    return (
        _titled(history)
        .where(F.col("price").isNotNull())
        .repartition(tasks, *PRODUCT)
        .groupBy(*PRODUCT, "download")
        .agg(F.min("price").alias("day_price"))
    )


def daily_price_changes(history: DataFrame) -> DataFrame:
    """Every change of a product's day price from its previous priced day."""
    days = Window.partitionBy(*PRODUCT).orderBy("download")
    changes = day_prices(history).select(
        *PRODUCT,
        "download",
        F.lag("download").over(days).alias("prev_download"),
        F.lag("day_price").over(days).alias("prev_price"),
        F.col("day_price").alias("price"),
    )
    delta = (F.col("price") - F.col("prev_price")).cast(PRICE)
    return changes.where(F.col("prev_download").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        *PRODUCT, "download", "prev_download", "prev_price", "price",
        delta.alias("change"),
        F.when(F.col("prev_price") != 0, (delta / F.col("prev_price")).cast("double")).alias("change_pct"),
    )


def back_in_stock(history: DataFrame) -> DataFrame:
    """Days a product is in stock after being out of stock on its previous listed day."""
    stock = _titled(history).groupBy(*PRODUCT, "download").agg(F.max("availability").alias("stock"))
    days = Window.partitionBy(*PRODUCT).orderBy("download")
    marked = stock.select(
        *PRODUCT, "download", "stock",
        F.lag("download").over(days).alias("prev_download"),
        F.lag("stock").over(days).alias("prev_stock"),
    )
    return marked.where(
        (F.col("stock") > 0) & F.col("prev_download").isNotNull() & (F.col("prev_stock") <= 0)
    ).select(*PRODUCT, "download", "prev_download", F.col("stock").alias("availability"))


def product_lifespans(history: DataFrame) -> DataFrame:
    """First and last day listed, distinct days seen, and first and last price per product."""
    order_key = F.struct("download", "id")
    return _titled(history).groupBy(*PRODUCT).agg(
        F.min("download").alias("first_seen"),
        F.max("download").alias("last_seen"),
        F.count_distinct("download").cast("int").alias("days_seen"),
        F.min_by("price", order_key).alias("first_price"),
        F.max_by("price", order_key).alias("last_price"),
    )


def shop_daily_summary(history: DataFrame) -> DataFrame:
    """Per scrape day and shop: observations, products, in-stock rows and price range and mean."""
    return history.groupBy("download", "source").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("title").alias("products"),
        F.count_if(F.col("availability") > 0).alias("in_stock"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *cents_sum_and_count(),
    ).select("download", "source", "observations", "products", "in_stock", "min_price", "max_price",
             mean_from_parts().alias("mean_price"))


def _content_groups(history: DataFrame) -> DataFrame:
    return history.groupBy("download", "source", *CONTENT).agg(F.count(F.lit(1)).alias("_c"))


def reload_counts(history: DataFrame) -> DataFrame:
    """Per (download, source): row count and ``loads``, the smallest content-group size."""
    return _content_groups(history).groupBy("download", "source").agg(
        F.sum("_c").alias("rows"), F.min("_c").cast("int").alias("loads")
    )


def find_reloaded_days(history: DataFrame) -> DataFrame:
    """(day, shop) batches stored more than once."""
    return reload_counts(history).where(F.col("loads") >= 2).select("download", "source", "rows", "loads")


def with_extra_loads(history: DataFrame) -> DataFrame:
    """All rows, with ``_extra`` marking those of whole repeated loads: each content group of c rows
    in a batch loaded k times keeps its ceil(c / k) lowest-id rows.

    Only batches that were loaded again are ranked; there are no more of them than days and shops.
    """
    keys = ["download", "source", *CONTENT]
    batch = [F.col("download").alias("_d"), F.col("source").alias("_s")]
    same_batch = F.col("download").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s"))
    # A batch in which some row's hash stands once was loaded once; only the others' contents are
    # compared. Both lists are stored, so that the history is not shuffled to meet them.
    hashes = history.groupBy("download", "source", F.xxhash64(*CONTENT).alias("_hash")).agg(F.count(F.lit(1)).alias("_c"))
    likely = stored(hashes.groupBy(*batch).agg(F.min("_c").alias("_least")).where("_least > 1"), "likely-reloaded")
    reloaded = stored(find_reloaded_days(history.join(likely, same_batch, "left_semi")).select(*batch, "loads"), "reloaded")
    again = history.join(reloaded, same_batch, "inner").drop("_d", "_s")
    sizes = again.groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(F.count(F.lit(1)).alias("_c"))
    sized = again.join(sizes, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "inner")
    ranked = rank_rows(sized.select(*history.columns, "loads", "_c"), [F.col("id").asc()], group=keys, name="_rank")
    extra = F.col("_rank") > F.ceil(F.col("_c") / F.col("loads"))
    once = history.join(reloaded, same_batch, "left_anti")
    return once.withColumn("_extra", F.lit(False)).unionByName(ranked.select(*history.columns, extra.alias("_extra")))


def dedupe_history(history: DataFrame) -> DataFrame:
    """The history without the rows of whole repeated loads."""
    return with_extra_loads(history).where(~F.col("_extra")).drop("_extra")


def approx_distinct_products(history: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per shop and month."""
    rows = history.where(F.col("title").isNotNull() & F.col("download").isNotNull())
    return rows.groupBy(F.trunc("download", "month").alias("month"), "source").agg(
        F.approx_count_distinct("title", rsd).alias("approx_products")
    )


def approx_price_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per product (rank error 1/accuracy)."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return history.where(F.col("price").isNotNull()).groupBy(*PRODUCT).agg(q.alias("_q")).select(
        *PRODUCT, F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


# Forecasters compared in the backtest, each over strictly earlier priced days.
# The error measure |f - a| / max(a, 0.01) caps the cost of forecasting too
# low at 1 but not the cost of forecasting too high, and its minimiser over a
# sample of past prices is their median weighted by 1 / max(price, 0.01).
# So the candidates but the naive one are (weighted) medians of the last k
# days and the mean of all earlier days under the same weights, each capped at the
# last known price: (kind, k).
FORECASTERS = {
    "naive": ("last", 1),
    "capped_median_7": ("median", 7),
    "capped_wmedian_7": ("wmedian", 7),
    "capped_wmedian_28": ("wmedian", 28),
    "capped_wmean_all": ("wmean", None),
}
_LONGEST = max(k for _, k in FORECASTERS.values() if k)


def _recent_median(past: Column, k: int, weighted: bool) -> Column:
    """Median of the last ``k`` of each row's prices (at most ``_LONGEST``); null without any.

    If ``weighted``, it is the smallest price whose running weight 1 / max(price, 0.01)
    reaches half the total. A batch of rows is sorted and summed as one matrix.
    """
    @F.arrow_udf("double")
    def median(prices: pa.Array) -> pa.Array:
        sizes = prices.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        from_end = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(row))
        recent = np.full((len(sizes), k), np.nan)
        kept = from_end <= k
        recent[row[kept], k - from_end[kept]] = prices.flatten().to_numpy(zero_copy_only=False)[kept]
        recent.sort(axis=1)  # missing prices come last
        if weighted:
            run = np.cumsum(np.where(np.isnan(recent), 0.0, 1.0 / np.fmax(recent, 0.01)), axis=1)
            lower = upper = (run >= run[:, -1:] / 2).argmax(axis=1)
        else:
            held = np.clip(sizes, 1, k)
            lower, upper = (held - 1) // 2, held // 2
        each = np.arange(len(sizes))
        return pa.array((recent[each, lower] + recent[each, upper]) / 2, mask=sizes == 0)

    return median(past)


def _forecast_columns(past) -> list:
    """One column per forecaster, from the list of the last priced days' prices and the
    weighted mean ``_wmean`` of all earlier ones."""
    naive = F.try_element_at(past, F.lit(-1))
    out = []
    for name, (kind, k) in FORECASTERS.items():
        if kind == "last":
            out.append(naive.alias(name))
            continue
        if kind == "wmean":
            out.append(F.least(naive, F.col("_wmean")).alias(name))
            continue
        out.append(F.least(naive, _recent_median(past, k, kind == "wmedian")).alias(name))
    return out


def next_price_forecast(history: DataFrame) -> DataFrame:
    """Forecast each product's day price on the latest scrape day L from days before L.

    Each forecaster's mean absolute percentage error is measured on every scrape day
    before L (each forecast again using only earlier days); the one with the lowest
    error, naive on ties, forecasts L. Nothing from day L enters the choice or the features.
    """
    days = Window.partitionBy(*PRODUCT).orderBy("download")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    dp = day_prices(history).withColumn("_price", F.col("day_price").cast("double"))
    latest = history.select(F.max("download")).scalar()
    weight = F.lit(1.0) / F.greatest(F.col("_price"), F.lit(0.01))
    with_past = dp.select(
        *PRODUCT, "download", "day_price",
        F.collect_list("_price").over(days.rowsBetween(-_LONGEST, -1)).alias("_past"),
        (F.sum(F.col("_price") * weight).over(earlier) / F.sum(weight).over(earlier)).alias("_wmean"),
    )
    # Computed once for scoring and forecasting.
    feats = stored(with_past.select(*PRODUCT, "download", "day_price", *_forecast_columns(F.col("_past"))).where(
        F.col("naive").isNotNull()), "forecasts")

    def error(c):
        return F.abs(F.col(c).cast("double") - F.col("day_price").cast("double")) / F.greatest(
            F.col("day_price").cast("double"), F.lit(0.01))
    scores = feats.where(F.col("download") < latest).agg(
        *[F.avg(error(name)).alias(name) for name in FORECASTERS]
    )
    ranked = F.array_sort(F.array(*[
        F.struct(F.coalesce(F.col(name), F.lit(float("inf"))).alias("err"), F.lit(i).alias("tie"),
                 F.lit(name).alias("name"))
        for i, name in enumerate(FORECASTERS)
    ]))
    best = scores.select(ranked[0]["name"]).scalar()
    choice = F.lit(None).cast("double")
    for name in reversed(list(FORECASTERS)):
        choice = F.when(best == F.lit(name), F.col(name).cast("double")).otherwise(choice)
    return feats.where(F.col("download") == latest).select(
        *PRODUCT,
        F.coalesce(choice, F.col("naive").cast("double")).alias("predicted"),
        F.col("day_price").alias("actual"),
        F.col("naive").cast(PRICE).alias("naive"),
    )


def cross_shop_price_gap(history: DataFrame) -> DataFrame:
    """Titles listed by two or more shops on the latest scrape day: each shop's lowest price
    that day, the cheapest shop (lowest code on ties), and the gap to the dearest shop."""
    latest = history.where(F.col("download") == history.select(F.max("download")).scalar())
    per_shop = latest.where(F.col("title").isNotNull() & F.col("source").isNotNull() & F.col("price").isNotNull()) \
        .groupBy("title", "source", "download").agg(F.min("price").alias("shop_price"))
    return per_shop.groupBy("title", "download").agg(
        F.count(F.lit(1)).cast("int").alias("shops"),
        F.min_by("source", F.struct("shop_price", "source")).alias("cheapest_source"),
        F.min("shop_price").alias("lowest_price"),
        F.max("shop_price").alias("highest_price"),
    ).where(F.col("shops") >= 2).withColumn(
        "gap", (F.col("highest_price") - F.col("lowest_price")).cast(PRICE))
