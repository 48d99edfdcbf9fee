"""Reports on how offers move: price drops, price level, stock outages and titles shared by shops."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricelens.operators.analytics import PRODUCT, day_prices, product_lifespans
from pricelens.schemas import PRICE


def price_drop_alerts(history: DataFrame, min_drop: float = 0.1) -> DataFrame:
    """Products whose latest-day price fell by at least ``min_drop`` (a share) since their previous priced day.

    The test is exact: 100.00 to 90.00 is a drop of 0.1.
    """
    latest = history.select(F.max("download")).scalar()
    now = (
        history.where((F.col("download") == latest) & F.col("title").isNotNull() & F.col("price").isNotNull())
        .groupBy(*PRODUCT)
        .agg(F.min(F.struct("price", "id")).alias("now"))
        .select(*PRODUCT, "now.id", "now.price")
    )
    before = (
        day_prices(history.where(F.col("download") < latest))
        .groupBy(F.col("title").alias("_title"), F.col("source").alias("_source"))
        .agg(F.max("download").alias("prev_download"), F.max_by("day_price", "download").alias("prev_price"))
    )
    drop = F.col("prev_price") - F.col("price")
    return (
        now.join(before, (F.col("title") == F.col("_title")) & F.col("source").eqNullSafe(F.col("_source")))
        .where((drop > 0) & (drop >= F.col("prev_price") * F.lit(Decimal(str(min_drop)))))
        .select(
            *PRODUCT, "id", "price", "prev_download", "prev_price",
            F.try_divide(drop.cast("double"), F.col("prev_price").cast("double")).alias("drop_share"),
        )
    )


def shop_price_index(history: DataFrame) -> DataFrame:
    """Chained daily price level per shop, 100 on its first priced day.

    A day moves the index by the geometric mean of its products' price changes since
    their own last priced day, so new and dropped products do not move it.
    """
    days = Window.partitionBy(*PRODUCT).orderBy("download")
    price = F.col("day_price").cast("double")
    changes = day_prices(history.where((F.col("price") > 0) & F.col("download").isNotNull())).select(
        "source", "download", F.log(price / F.lag(price).over(days)).alias("change")
    )
    daily = changes.groupBy("source", "download").agg(
        F.count(F.lit(1)).alias("priced"), F.count("change").alias("compared"), F.avg("change").alias("change")
    )
    # One row per shop and day is left for the running sum.
    so_far = Window.partitionBy("source").orderBy("download")
    level = F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(so_far))
    return daily.select("source", "download", "priced", "compared", (100 * level).alias("price_index"))


def _outages(history: DataFrame) -> DataFrame:
    """Runs of successive listed days whose greatest stock is 0 or less, with the listed days around them."""
    days = history.where(F.col("title").isNotNull() & F.col("download").isNotNull()).groupBy(*PRODUCT, "download").agg(
        F.max("availability").alias("stock")
    )
    out = F.coalesce(F.col("stock") <= 0, F.lit(False))
    earlier = Window.partitionBy(*PRODUCT).orderBy("download")
    runs = days.select(
        *PRODUCT, "download", out.alias("out"), F.count_if(~out).over(earlier).alias("run"),
        F.lag("download").over(earlier).alias("before"), F.lead("download").over(earlier).alias("after"))
    return runs.where("out").groupBy(*PRODUCT, "run").agg(
        F.min("download").alias("first_day"), F.max("download").alias("last_day"), F.count(F.lit(1)).cast("int").alias("listed_days"),
        F.min_by("before", "download").alias("before"), F.max_by("after", "download").alias("after")
    ).drop("run")


def stock_outage_runs(history: DataFrame) -> DataFrame:
    """Per product, each run of successive listed days whose greatest stock is 0 or less."""
    return _outages(history).drop("before", "after")


def restock_wait_curve(history: DataFrame) -> DataFrame:
    """Per shop and length in days: outages at least that long, those that ended with it, and the
    estimated share of outages that last longer (product-limit estimate).

    Outages that still last count up to the day they were last seen; those that a product's
    history begins with are left out, as they may have begun earlier.
    """
    length = F.date_diff(F.coalesce("after", "last_day"), F.col("first_day")).alias("days")
    lengths = _outages(history).where(F.col("before").isNotNull()).groupBy("source", length).agg(
        F.count("*").alias("outages"), F.count("after").alias("restocked"))
    # At most one row per shop and number of days is left.
    longer = Window.partitionBy("source").orderBy(F.desc("days"))
    shorter = Window.partitionBy("source").orderBy("days")
    lengths = lengths.withColumn("at_risk", F.sum("outages").over(longer))
    share = F.product(1 - F.col("restocked") / F.col("at_risk")).over(shorter)
    return lengths.withColumn("still_out", share).where("restocked > 0").select("source", "days", "at_risk", "restocked", "still_out")


@F.pandas_udf(StringType())
def _composed(titles: pd.Series) -> pd.Series:
    return titles.map(lambda title: unicodedata.normalize("NFC", title), na_action="ignore")


def match_shop_products(history: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of FGB and MTG titles whose words are alike, with both products' last prices.

    Words weigh more the fewer titles hold them; similarity is the weight of the shared
    words over that of all words of either title. Titles meet only at their rarest words:
    a pair that is alike enough must share one before too little weight is left in either.
    """
    titles = product_lifespans(history.where(F.col("source").isin("FGB", "MTG"))).select("title", "source", "last_price")
    words = F.array_distinct(F.regexp_extract_all(F.lower(_composed("title")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    each = titles.select("title", "source", F.explode(words).alias("word"))
    total = titles.select(F.count(F.lit(1))).scalar()
    weights = each.groupBy("word").agg(F.log(total / F.count(F.lit(1))).alias("weight"))
    weighed = (
        each.join(weights, "word")
        .groupBy("title", "source")
        .agg(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words"), F.sum("weight").alias("whole"))
        .where("whole > 0")
        .join(titles, ["title", "source"])
    )
    rarest_first = Window.partitionBy("title", "source").orderBy(F.desc("item.weight"), F.desc("item.word"))
    left = F.sum("item.weight").over(rarest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    meeting = (
        weighed.select("title", "source", "whole", F.explode("words").alias("item"))
        .select("title", "source", "item.word", "whole", left.alias("left"))
        .where(F.col("left") >= least * F.col("whole") - 1e-9)
    )

    def shop(frame: DataFrame, code: str, *columns: str) -> DataFrame:
        return frame.where(F.col("source") == code).select(*(F.col(c).alias(f"{code.lower()}_{c}") for c in columns))

    pairs = (
        shop(meeting, "FGB", "title", "word").join(shop(meeting, "MTG", "title", "word"), F.col("fgb_word") == F.col("mtg_word"))
        .select("fgb_title", "mtg_title").distinct()
    )
    columns = ("title", "words", "whole", "last_price")
    shared = F.aggregate(F.array_intersect("fgb_words", "mtg_words"), F.lit(0.0), lambda s, item: s + item["weight"])
    return (
        pairs.join(shop(weighed, "FGB", *columns), "fgb_title").join(shop(weighed, "MTG", *columns), "mtg_title")
        .withColumn("shared", shared)
        .withColumn("similarity", F.col("shared") / (F.col("fgb_whole") + F.col("mtg_whole") - F.col("shared")))
        .where(F.col("similarity") >= least)
        .select("fgb_title", "mtg_title", "similarity", F.col("fgb_last_price").alias("fgb_price"), F.col("mtg_last_price").alias("mtg_price"))
    )


def lowest_before(history: DataFrame, asked: DataFrame, days: int) -> DataFrame:
    """``asked`` products and days (title, source, download), each once, with the product's
    lowest price above 0 of the ``days`` before that day as ``lowest``; null if there is none.

    A product has one row per day before any product is sorted, so one with millions of
    observations costs no more than others.
    """
    keys = ["title", "source", "download"]
    span = asked.agg(F.min("download").alias("first"), F.max("download").alias("last")).first()
    if span.first is None:
        return asked.select(*keys).distinct().withColumn("lowest", F.lit(None).cast(PRICE))
    lows = history.where((F.col("price") > 0) & F.col("download").between(F.date_sub(F.lit(span.first), days), F.lit(span.last)))
    lows = lows.groupBy(*keys).agg(F.min("price").alias("_low"), F.lit(False).alias("_asked"))
    marks = asked.select(*keys).distinct().select(*keys, F.lit(None).cast(PRICE).alias("_low"), F.lit(True).alias("_asked"))
    before = Window.partitionBy("title", "source").orderBy(F.unix_date("download")).rangeBetween(-days, -1)
    return lows.unionByName(marks).withColumn("lowest", F.min("_low").over(before)).where("_asked").select(*keys, "lowest")


def audit_discounts(discounted: DataFrame, history: DataFrame, days: int = 30) -> DataFrame:
    """Discounted offers with ``lowest_30d``, the product's lowest price of the ``days`` before, and
    whether the discount is ``genuine``, that is, the price below it. Reads ``discounted`` twice."""
    lowest = lowest_before(history, discounted, days).withColumnRenamed("lowest", "lowest_30d")
    return discounted.join(lowest, ["title", "source", "download"], "left").select(
        "source", "download", "line", "page", "position", "title", "price", "regular_price", "lowest_30d",
        (F.col("price") < F.col("lowest_30d")).alias("genuine"))
