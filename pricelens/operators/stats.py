"""Price statistics over the history.

Means are computed exactly: prices are summed as whole cents in a 38-digit
decimal, which no table can overflow, and the rounded mean is integer
arithmetic on (sum, count). Decimal ``avg`` would
first round the quotient to six places, and a mean just below a half cent
would then round the wrong way; a product with tens of thousands of
observations is enough for that.

Every aggregate here is algebraic, so Spark pre-aggregates on the map side
and a product holding a third of all rows still ships one partial row per
task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.filters import filter_equals
from pricelens.schemas import PRICE

PRODUCT = ["title", "source"]


def cents(price: Column) -> Column:
    """A DECIMAL(18,2) price as a whole number of cents."""
    return (price * F.lit(100)).cast("long")


def cents_sum_and_count(price: str = "price") -> list[Column]:
    """Partial-aggregatable pieces of an exact mean: ``_cents`` and ``_n``."""
    return [F.sum(cents(F.col(price)).cast("decimal(28,0)")).alias("_cents"), F.count(price).alias("_n")]


def rounded_mean_from_parts(cents_col: str = "_cents", n_col: str = "_n") -> Column:
    """Mean of n prices from their cent total, rounded half away from zero to two places;
    null when there is no price."""
    whole_cents = F.expr(
        f"CASE WHEN {n_col} > 0 THEN "
        f"(CASE WHEN {cents_col} < 0 THEN -1L ELSE 1L END) * ((2 * abs({cents_col}) + {n_col}) div (2 * {n_col})) END"
    )
    return (whole_cents.cast("decimal(20,0)") / F.lit(100)).cast(PRICE)


def mean_from_parts(cents_col: str = "_cents", n_col: str = "_n") -> Column:
    """Unrounded mean as a double; null when there is no price."""
    return F.when(F.col(n_col) > 0, F.col(cents_col).cast("double") / (F.col(n_col).cast("double") * F.lit(100)))


def price_stats(history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per product over all history: max_price, min_price and the rounded mean avg_price.

    Null titles form one group; every observation counts.
    """
    keys = keys or PRODUCT
    return (
        history.groupBy(*keys)
        .agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"), *cents_sum_and_count())
        .select(*keys, "max_price", "min_price", rounded_mean_from_parts().alias("avg_price"))
    )


def max_price(history: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Highest price among the rows passing the equality filters; one row."""
    return filter_equals(history, filters).agg(F.max("price").alias("max_price"))


def min_price(history: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Lowest price among the rows passing the equality filters; one row."""
    return filter_equals(history, filters).agg(F.min("price").alias("min_price"))


def avg_price(history: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Unrounded mean price of the rows passing the equality filters, as a double; one row."""
    return filter_equals(history, filters).agg(*cents_sum_and_count()).select(mean_from_parts().alias("avg_price"))


def count_observations(history: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Number of rows passing the equality filters; one row."""
    return filter_equals(history, filters).agg(F.count(F.lit(1)).alias("observations"))


def last_date(history: DataFrame) -> DataFrame:
    """The newest download of the whole table; one row."""
    return history.agg(F.max("download").alias("last_date"))


def top_row_with_avg(
    history: DataFrame,
    field: str,
    group: str = "title",
    filters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """First row by ``field`` descending (nulls first) with the mean price of its group.

    ``group='title'`` averages the kept rows sharing the row's title (null titles
    together); ``group='id'`` gives the row's own price. The first row is found
    with a distributed top-1 and the group mean with a null-safe semi-join, so no
    group is collected anywhere.
    """
    if group not in ("title", "id"):
        raise ValueError("group must be 'title' or 'id'")
    kept = filter_equals(history, filters)
    top = kept.orderBy(F.col(field).desc_nulls_first(), F.col("id")).limit(1)
    if group == "id":
        return top.select(*history.columns, F.col("price").cast("double").alias("group_avg"))
    means = (
        kept.join(top.select(F.col("title").alias("_t")), F.col("title").eqNullSafe(F.col("_t")), "left_semi")
        .agg(*cents_sum_and_count())
        .select(mean_from_parts().alias("group_avg"))
    )
    return top.select(*history.columns, means.scalar().alias("group_avg"))
