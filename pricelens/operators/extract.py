"""Product cards and pager links from fetched listing pages, as Spark jobs.

Pages are filtered and pruned to ``(page_id, html)`` before the Python
step and parsed batch-wise in ``mapInArrow``; callers spread a page table
that arrives in few splits over the cores when reading it
(``session.spread_for_cpu``). Which layout a page has comes from
the ``shops`` table, not from shop codes in code. The parsed fields are then
checked with built-in expressions:

* paged layout prices look like '80,50' + no-break space + 'zł';
* single-page layout prices are one or more texts like '45.50zł', the lowest counts;
* paged layout stock texts are 'label: count' or the out-of-stock label.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import PLAIN_DECIMAL, colon_piece, ustrip

PAGED, SINGLE_PAGE = "paged", "single_page"
# Stock text the paged shop shows for a product that is out of stock.
OUT_OF_STOCK = "Produkt niedostępny"
# Price suffix of the paged shop: a no-break space and the currency.
PAGED_PRICE_SUFFIX = " zł"
CURRENCY = "zł"

PAGED_CARD_SCHEMA = ("page_id long, position int, title_text string, price_text string, stock_text string, "
                     "error string, regular_price_text string")
SINGLE_PAGE_CARD_SCHEMA = ("page_id long, position int, title_text string, price_texts array<string>, "
                           "stock_text string, error string")
PAGER_SCHEMA = "page_id long, link_order int, page int"


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    fields = [f.strip().split(" ", 1) for f in ddl.split(",")]
    return pa.schema([(name, types[kind]) for name, kind in fields])


def _paged_cards(batches):
    from pricelens.functions.html_cards import paged_layout_cards_with_regular_price

    schema = _arrow_schema(PAGED_CARD_SCHEMA)
    for batch in batches:
        rows = {name: [] for name in schema.names}
        for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            for position, card in enumerate(paged_layout_cards_with_regular_price(html), 1):
                for name, value in zip(schema.names, (page_id, position, *card)):
                    rows[name].append(value)
        yield pa.RecordBatch.from_pydict(rows, schema=schema)


def _single_page_cards(batches):
    from pricelens.functions.html_cards import single_page_layout_cards

    schema = _arrow_schema(SINGLE_PAGE_CARD_SCHEMA)
    for batch in batches:
        rows = {name: [] for name in schema.names}
        for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            for position, (title, prices, stock, error) in enumerate(single_page_layout_cards(html), 1):
                for name, value in zip(schema.names, (page_id, position, title, prices, stock, error)):
                    rows[name].append(value)
        yield pa.RecordBatch.from_pydict(rows, schema=schema)


def _pager_links(batches):
    from pricelens.functions.html_cards import pager_numbers

    schema = _arrow_schema(PAGER_SCHEMA)
    for batch in batches:
        rows = {name: [] for name in schema.names}
        for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            for order, number in enumerate(pager_numbers(html), 1):
                if number is not None and number >= 2**31:
                    continue  # no page has such a number; the column is an INT
                for name, value in zip(schema.names, (page_id, order, number)):
                    rows[name].append(value)
        yield pa.RecordBatch.from_pydict(rows, schema=schema)


def with_layout(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Pages with their shop's layout and listing URL template (shops is a small dimension)."""
    return pages.join(
        F.broadcast(shops.select(F.col("shop_code").alias("source"), "layout", "listing_url")), "source", "inner")


def fetched_ok(pages: DataFrame, layout: str, kind: str) -> DataFrame:
    """Successfully fetched pages of one layout and kind, pruned to (page_id, html)."""
    return pages.where(
        (F.col("layout") == layout) & (F.col("kind") == kind) & (F.col("status_code") == 200)
        & F.col("html").isNotNull()
    ).select("page_id", "html")


def paged_cards(pages: DataFrame) -> DataFrame:
    """One row per card of paged-layout listing pages ('page' rows)."""
    return fetched_ok(pages, PAGED, "page").mapInArrow(_paged_cards, PAGED_CARD_SCHEMA)


def single_page_cards(pages: DataFrame) -> DataFrame:
    """One row per card of single-page listings (their 'landing' rows)."""
    return fetched_ok(pages, SINGLE_PAGE, "landing").mapInArrow(_single_page_cards, SINGLE_PAGE_CARD_SCHEMA)


def pager_links(pages: DataFrame) -> DataFrame:
    """Numbered pager links of paged-layout landing pages: (page_id, link_order, page)."""
    return fetched_ok(pages, PAGED, "landing").mapInArrow(_pager_links, PAGER_SCHEMA)


def parse_comma_price(price_text: Column) -> tuple[Column, Column]:
    """(price, error): '80,50' + no-break space + 'zł' as 80.5; anything else is 'bad price'."""
    stripped = F.regexp_replace(price_text, PAGED_PRICE_SUFFIX + "$", "")
    decimal = F.translate(stripped, ",", ".")
    ok = decimal.rlike(PLAIN_DECIMAL)
    price = F.when(ok, decimal.cast("double"))
    error = F.when(price_text.isNull(), F.lit("no price")).when(~ok, F.lit("bad price"))
    return price, error


def _without_currency(price_texts: Column) -> Column:
    return F.transform(price_texts, lambda t: ustrip(F.regexp_replace(t, CURRENCY, "")))


def highest_listed_price(price_texts: Column) -> Column:
    """The highest price of a card whose lowest one can be read: its regular price if it is discounted."""
    prices = F.transform(_without_currency(price_texts), lambda t: t.try_cast("double"))
    return F.when(lowest_listed_price(price_texts)[1].isNull(), F.array_max(prices))


def lowest_listed_price(price_texts: Column) -> tuple[Column, Column]:
    """(price, error): the lowest of the texts without 'zł'; every text must be plain decimal."""
    cleaned = _without_currency(price_texts)
    empty = price_texts.isNull() | (F.size(price_texts) == 0)
    bad = F.exists(cleaned, lambda t: ~F.coalesce(t.rlike(PLAIN_DECIMAL), F.lit(False)))
    price = F.when(~empty & ~bad, F.array_min(F.transform(cleaned, lambda t: t.cast("double"))))
    error = F.when(empty, F.lit("no price")).when(bad, F.lit("bad price"))
    return price, error


def parse_stock_label(stock_text: Column) -> tuple[Column, Column]:
    """(status, error): the out-of-stock label as it is, else the text after the first colon
    (up to the next), stripped; no colon is 'no colon', no text 'no stock'."""
    piece = colon_piece(stock_text)
    status = F.when(stock_text == F.lit(OUT_OF_STOCK), stock_text).otherwise(ustrip(piece))
    error = F.when(stock_text.isNull(), F.lit("no stock")).when(
        (stock_text != F.lit(OUT_OF_STOCK)) & piece.isNull(), F.lit("no colon"))
    return F.when(error.isNull(), status), error
