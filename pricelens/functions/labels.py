"""Price labels as the reports print them (currency: złoty)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY = " zł"


def shortest_price_text(price: Column) -> Column:
    """A two-place decimal as the shortest text that reads back as the same double,
    keeping at least one digit after the dot: 155.00 -> '155.0', 10.10 -> '10.1'."""
    trimmed = F.regexp_replace(price.cast("string"), r"(\.[0-9]*?)0+$", "$1")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def dot_label(price: Column) -> Column:
    """'155.0 zł'."""
    return F.concat(shortest_price_text(price), F.lit(CURRENCY))


def comma_label(price: Column) -> Column:
    """'155,0 zł'."""
    return F.concat(F.translate(shortest_price_text(price), ".", ","), F.lit(CURRENCY))


def two_place_comma_label(price: Column) -> Column:
    """'155,00 zł' for a two-place decimal."""
    return F.concat(F.translate(price.cast("string"), ".", ","), F.lit(CURRENCY))


def detail_mean_label(mean: Column) -> Column:
    """A double rounded to one decimal by its exact binary value, ties to even: '90.0'."""
    return F.call_function("format_number", mean, F.lit("0.0"))
