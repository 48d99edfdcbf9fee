"""Normalising raw offers into stored offers.

Shop rules: MTG's status is already the stock text; FGB's status is
'<label>: <stock text>', so its stock text is the piece after the first colon,
trimmed (null without a colon). A stock text that reads as an integer gives
that many units and the comment 'Dostępny' ("available"); any other text
gives 0 units and is kept as the comment. All expressions are built-ins, so
the rules run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import colon_piece, lenient_int, ustrip
from pricelens.schemas import PRICE

# Comment stored for offers whose stock text is a unit count ("available").
AVAILABLE_LABEL = "Dostępny"
# The shop whose status carries a label before a colon.
PREFIXED_STATUS_SHOP = "FGB"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def status_suffix(status: Column) -> Column:
    """The text between the first and second colon, trimmed; null without a colon."""
    return ustrip(colon_piece(status))


def stock_text(status: Column, source: Column) -> Column:
    """The status suffix for the prefixed-status shop, the status itself for any other."""
    return F.when(source == F.lit(PREFIXED_STATUS_SHOP), status_suffix(status)).otherwise(status)


def availability(stock: Column) -> Column:
    """Units in stock: the text as an integer (fraction cut off), else 0."""
    return F.coalesce(lenient_int(stock), F.lit(0))


def comments(stock: Column) -> Column:
    """'Dostępny' when the text reads as an integer, otherwise the text itself."""
    return F.when(lenient_int(stock).isNotNull(), F.lit(AVAILABLE_LABEL)).otherwise(stock)


def price_decimal(price: Column) -> Column:
    """A double price rounded half up to two places."""
    return price.try_cast(PRICE)


def download_date(text: Column) -> Column:
    """yyyy-MM-dd text as a date; null for any other text or an invalid day."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def cast_offer_types(raw: DataFrame) -> DataFrame:
    """Typed price and date; title, status and source unchanged."""
    keep = [c for c in raw.columns if c not in ("price", "download")]
    return raw.select(*keep, price_decimal(F.col("price")).alias("price"),
                      download_date(F.col("download")).alias("download"))


def normalize_offers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw offers (title, price, status, source, download) as stored offers
    (title, price, availability, source, download, comments), plus ``keep`` columns."""
    stock = stock_text(F.col("status"), F.col("source"))
    return raw.select(
        *keep,
        "title",
        price_decimal(F.col("price")).alias("price"),
        availability(stock).alias("availability"),
        "source",
        download_date(F.col("download")).alias("download"),
        comments(stock).alias("comments"),
    )
