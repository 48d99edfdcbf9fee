"""Row filters over the price history.

All are plain predicates, so Catalyst pushes them into the Parquet scan and,
on a history partitioned by ``(download, source)``, prunes whole partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import like_pattern

ALL_SHOPS = "All"
#: Bits of the map of ``possible_matches``: 8 MB, however many keys there are.
MAP_BITS = 1 << 26


def equals_condition(filters: Mapping[str, Any] | None) -> Column:
    """AND of ``column <=> value`` terms; a ``None`` value asks for a null column."""
    terms = [F.col(name).eqNullSafe(F.lit(value)) for name, value in (filters or {}).items()]
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def filter_equals(history: DataFrame, filters: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows whose columns equal every given value (null matches null)."""
    if not filters:
        return history
    return history.where(equals_condition(filters))


def filter_source(history: DataFrame, option: str | None = ALL_SHOPS) -> DataFrame:
    """One shop's rows, compared exactly; ``'All'`` keeps every row."""
    if option == ALL_SHOPS:
        return history
    return history.where(F.col("source") == F.lit(option))


def last_date_value(history: DataFrame) -> Column:
    """The greatest download of the whole table as a scalar subquery."""
    return history.select(F.max("download")).scalar()


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the newest scrape day of the whole table, found before any other filter."""
    return history.where(F.col("download") == last_date_value(history))


def search_condition(search: Column) -> Column:
    """source, comments or title matches '%' + search + '%' under LIKE; case-sensitive."""
    pattern = like_pattern(search)
    return (
        F.coalesce(F.like(F.col("source"), pattern), F.lit(False))
        | F.coalesce(F.like(F.col("comments"), pattern), F.lit(False))
        | F.coalesce(F.like(F.col("title"), pattern), F.lit(False))
    )


def search_text(history: DataFrame, text: str | None = "") -> DataFrame:
    """Rows whose shop, comment or title contains the text, honouring LIKE wildcards."""
    return history.where(search_condition(F.lit(text if text is not None else "")))


def possible_matches(rows: DataFrame, keys: list[str], wanted: DataFrame, wanted_keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` no row of ``wanted`` has, so that a join shuffles few.

    The wanted keys are hashed into a map of bits that every task gets. A row whose bit is unset
    matches nothing; some others stay by chance, so the join itself has to follow.
    """
    def place(columns: list[str]) -> Column:
        # As text, a key has one hash in every integer type.
        return F.pmod(F.xxhash64(*[F.col(c).cast("string") for c in columns]), F.lit(MAP_BITS))

    bits = wanted.select(place(wanted_keys).alias("_place")).groupBy(
        F.bitmap_bucket_number("_place").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    bit = F.bitmap_bit_position("_place")
    byte = F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    return rows.withColumn("_place", place(keys)).join(
        F.broadcast(bits), F.bitmap_bucket_number("_place") == F.col("_part")).where(is_set).select(*rows.columns)


def lookup_by_id(history: DataFrame, requests: DataFrame, id_col: str = "observation_id") -> DataFrame:
    """For each request row, the history row whose id equals its ``id_col``; unknown ids add nothing."""
    asked = possible_matches(history, ["id"], requests, [id_col])
    return requests.select("request_id", F.col(id_col).alias("id")).join(asked, "id", "inner").select(
        "request_id", *history.columns
    )


def scan_history(
    history: DataFrame,
    date_range: tuple[dt.date | str | None, dt.date | str | None] | None = None,
    shops: Iterable[str] | None = None,
) -> DataFrame:
    """History limited to an inclusive download range and a set of shop codes."""
    out = history
    if date_range is not None:
        lo, hi = date_range
        if lo is not None:
            out = out.where(F.col("download") >= F.lit(lo).cast("date"))
        if hi is not None:
            out = out.where(F.col("download") <= F.lit(hi).cast("date"))
        if lo is None and hi is None:
            out = out.where(F.col("download").isNotNull())
    if shops is not None:
        out = out.where(F.col("source").isin(list(shops)))
    return out
