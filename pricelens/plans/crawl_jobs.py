"""From fetched shop pages to raw offers, staged files and history rows.

A crawl run is one product line on one day, fetched for every shop. A run
counts only if, for every shop, the home page answered 200 and the first
listing request was not an HTTP error. Paged shops list their cards on
numbered pages, of which only those shown by the landing page's pager are
read; single-page shops list every card on the landing page. A page fetched
successfully more than once counts once, from its latest fetch. Cards that
break the layout or whose price or stock text does not parse are set aside
with a reason, and the good cards of the same page still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.operators import extract as ex
from pricelens.operators import market, normalize
from pricelens.session import checkpoint_root, new_work_dir, spread_for_cpu
from pricelens.sources import history_store, snapshot_csv
from pricelens.sources.tables import read_history, read_table

RUN = ["download", "line"]
PAGE_COLUMNS = ["page_id", "source", "download", "line", "kind", "page", "url", "status_code", "fetched_at"]
RAW_OFFER_COLUMNS = ["title", "price", "status", "source", "download", "line", "page", "position"]


def _pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = spread_for_cpu(read_table(spark, tables_dir, "crawl_pages"))
    shops = read_table(spark, tables_dir, "shops")
    return ex.with_layout(pages, shops), shops


# ---- run completeness and page discovery -----------------------------------------------------

def complete_runs(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """(download, line) of runs in which every shop's probe and first listing request passed."""
    per_shop = pages.groupBy(*RUN, "source").agg(
        F.bool_or((F.col("kind") == "home") & (F.col("status_code") == 200)).alias("_home"),
        F.bool_or((F.col("kind") == "landing") & (F.col("status_code") < 400)).alias("_landing"),
    )
    shop_count = shops.select(F.count_distinct("shop_code")).scalar()
    passing = per_shop.where(F.col("_home") & F.col("_landing")).join(
        F.broadcast(shops.select(F.col("shop_code").alias("source"))), "source", "left_semi")
    return passing.groupBy(*RUN).agg(F.count_distinct("source").alias("_n")).where(
        F.col("_n") == shop_count).select(*RUN)


def discovered_pages(pages: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Page requests read from the pagers of successful paged-layout landing pages (only of
    those also in ``among``, if given)."""
    landing = (pages if among is None else among).where(
        (F.col("layout") == ex.PAGED) & (F.col("kind") == "landing")).select("page_id", *RUN, "listing_url")
    links = ex.pager_links(pages)
    url = F.concat(F.replace(F.col("listing_url"), F.lit("{line}"), F.col("line")), F.lit("?page="),
                   F.col("page").cast("string"))
    return links.join(landing, "page_id", "inner").select(*RUN, "link_order", "page", url.alias("url"),
                                                          "page_id")


def _latest_success(pages: DataFrame) -> DataFrame:
    """Successful fetches, one per (run, shop, kind, page): the latest."""
    ok = pages.where(F.col("status_code") == 200)
    latest = Window.partitionBy(*RUN, "source", "kind", "page").orderBy(F.col("fetched_at").desc(),
                                                                       F.col("page_id").desc())
    return ok.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n")


def counted_pages(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Pages whose cards a run counts, without their html: shown numbered pages of paged shops
    and the landing page of single-page shops, in complete runs, latest successful fetch only.

    The html is only read where the pagers are parsed; choosing pages shuffles their metadata.
    """
    fetches = pages.drop("html")
    latest = _latest_success(fetches.join(complete_runs(fetches, shops), RUN, "left_semi"))
    shown = discovered_pages(pages, latest).select(*RUN, "page").distinct()
    paged = latest.where((F.col("layout") == ex.PAGED) & (F.col("kind") == "page")).join(
        shown, [*RUN, "page"], "left_semi")
    single = latest.where((F.col("layout") == ex.SINGLE_PAGE) & (F.col("kind") == "landing"))
    return paged.unionByName(single)


# ---- cards with their parse results ----------------------------------------------------------

def checked_cards(pages: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Every card of the given pages (only of those also in ``among``, if given) with its
    parsed price, regular price, status and first failure reason. Each page is parsed where it
    is scanned."""
    info = (pages if among is None else among).select("page_id", "source", "download", "line", "page")
    paged = ex.paged_cards(pages)
    price, price_error = ex.parse_comma_price(F.col("price_text"))
    status, status_error = ex.parse_stock_label(F.col("stock_text"))
    paged = paged.select(
        "page_id", "position", "title_text", price.alias("price"), status.alias("status"),
        F.coalesce(F.col("error"), price_error, status_error).alias("reason"),
        ex.parse_comma_price(F.col("regular_price_text"))[0].alias("regular_price"))
    single = ex.single_page_cards(pages)
    low, low_error = ex.lowest_listed_price(F.col("price_texts"))
    single = single.select(
        "page_id", "position", "title_text", low.alias("price"), F.col("stock_text").alias("status"),
        F.coalesce(F.col("error"), low_error).alias("reason"),
        ex.highest_listed_price(F.col("price_texts")).alias("regular_price"))
    return paged.unionByName(single).join(info, "page_id", "inner")


def raw_offers(cards: DataFrame) -> DataFrame:
    """Good cards as five-field raw offers, with their line, page and position."""
    good = cards.where(F.col("reason").isNull())
    return good.select(
        F.col("title_text").alias("title"), "price", "status", "source",
        F.date_format("download", "yyyy-MM-dd").alias("download"), "line", "page", "position")


def daily_offers(pages: DataFrame, shops: DataFrame, run_dates=None,
                 materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(offers, rejects) of the counted pages of complete runs on ``run_dates`` (default: all).

    With ``materialize`` the parsed cards are checkpointed once, so writing both
    outputs parses every page only once.
    """
    if run_dates is not None:
        pages = pages.where(F.col("download").isin([F.lit(d).cast("date") for d in run_dates]))
    cards = checked_cards(pages, counted_pages(pages, shops))
    if materialize:
        cards = cards.checkpoint(eager=True)
    offers = raw_offers(cards)
    rejects = cards.where(F.col("reason").isNotNull()).select(
        "page_id", "position", "source", "download", "line", "reason")
    return offers, rejects


# ---- staging ----------------------------------------------------------------------------------

STAGED_SCHEMA = "Title STRING, Price DOUBLE, Status STRING, Source STRING, Download STRING"


def stage_offers_json(offers: DataFrame, location: str) -> None:
    """Write one UTF-8 file holding a JSON array per (shop, line, day), one offer a line.

    A triple written again is replaced and the others stay (dynamic partition overwrite).
    The array is written line by line in card order, so no task holds a whole one.
    """
    triple, card = ["shop", "product_line", "day"], ["page", "position"]
    record = F.to_json(F.struct(
        F.col("title").alias("Title"), F.col("price").alias("Price"), F.col("status").alias("Status"),
        F.col("source").alias("Source"), F.col("download").alias("Download")), {"ignoreNullFields": "false"})
    lines = offers.select(
        F.col("source").alias("shop"), F.col("line").alias("product_line"), F.col("download").alias("day"), *card,
        record.alias("_record")).repartition(*triple)
    in_order = Window.partitionBy(*triple).orderBy(*card)
    opening = F.when(F.lag(F.lit(1)).over(in_order).isNull(), "[").otherwise("")
    closing = F.when(F.lead(F.lit(1)).over(in_order).isNull(), "]").otherwise(",")
    (lines.withColumn("value", F.concat(opening, "_record", closing))
     .sortWithinPartitions(*triple, *card).select("value", *triple)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*triple).text(location))


def read_staged_offers(spark: SparkSession, location: str, days: list[str] | None = None) -> DataFrame:
    """Staged offers read back with the declared offer schema and their line; of the given
    yyyy-MM-dd ``days`` only, if any, whose folders alone are then read."""
    staged = spark.read.schema(f"{STAGED_SCHEMA}, shop STRING, product_line STRING, day STRING").json(
        location, multiLine=True)
    if days is not None:
        staged = staged.where(F.col("day").isin(days))
    return staged.select(
        F.col("Title").alias("title"), F.col("Price").alias("price"), F.col("Status").alias("status"),
        F.col("Source").alias("source"), F.col("Download").alias("download"), F.col("product_line").alias("line"))


def stage_runs(pages: DataFrame, shops: DataFrame, location: str, run_dates=None) -> DataFrame:
    """Extract the complete runs of ``run_dates`` (default: all) and return their offers.

    Offers are staged under ``<location>/staging``, rejected cards are stored with their
    reason under ``<location>/rejects``, where they replace those of an earlier run of the
    same day. The cards are parsed once for both.
    """
    offers, rejects = daily_offers(pages, shops, run_dates, materialize=True)
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("download")
     .parquet(f"{location}/rejects"))
    stage_offers_json(offers, f"{location}/staging")
    return offers


# ---- jobs over the stored tables --------------------------------------------------------------

def complete_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl rows (without html) of runs complete for every shop."""
    pages, shops = _pages(spark, tables_dir)
    return read_table(spark, tables_dir, "crawl_pages").join(complete_runs(pages, shops), RUN, "left_semi").select(
        *PAGE_COLUMNS)


def discover_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page requests from every successful paged-layout landing page."""
    pages, _ = _pages(spark, tables_dir)
    ok = pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())
    return discovered_pages(ok).select(*RUN, "link_order", "page", "url")


def extract_offers_mtg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of every successfully fetched numbered page of the paged shop."""
    pages, _ = _pages(spark, tables_dir)
    return ex.paged_cards(pages).drop("regular_price_text")


def extract_offers_fgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of every successfully fetched landing page of the single-page shop."""
    pages, _ = _pages(spark, tables_dir)
    return ex.single_page_cards(pages)


def parse_comma_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged-shop price texts as numbers, or the reason they are rejected."""
    price, error = ex.parse_comma_price(F.col("price_text"))
    return extract_offers_mtg(spark, tables_dir).select("page_id", "position", "price_text", price.alias("price"),
                                                        error.alias("error"))


def lowest_listed_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest listed price of each single-page-shop card, or the reason it is rejected."""
    price, error = ex.lowest_listed_price(F.col("price_texts"))
    return extract_offers_fgb(spark, tables_dir).select("page_id", "position", price.alias("price"),
                                                        error.alias("error"))


def parse_stock_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paged-shop stock texts reduced to the stored status."""
    status, error = ex.parse_stock_label(F.col("stock_text"))
    return extract_offers_mtg(spark, tables_dir).select("page_id", "position", "stock_text", status.alias("status"),
                                                        error.alias("error"))


def stamp_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-field raw offers from every good card of every successfully fetched listing page."""
    pages, _ = _pages(spark, tables_dir)
    cards = checked_cards(pages).where(F.col("reason").isNull())
    return cards.select("page_id", "position", F.col("title_text").alias("title"), "price", "status", "source",
                        F.date_format("download", "yyyy-MM-dd").alias("download"))


def extract_daily_offers(spark: SparkSession, tables_dir: str, run_date=None, location: str | None = None) -> DataFrame:
    """Raw offers of the complete crawl runs of ``run_date`` (default: every day), also staged
    as JSON under ``location`` (default: a fresh work folder)."""
    pages, shops = _pages(spark, tables_dir)
    offers = stage_runs(pages, shops, location or new_work_dir(spark, "extracted"), None if run_date is None else [run_date])
    return offers.select(*RAW_OFFER_COLUMNS)


def discount_audit(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Every discount that the shops announce, beside the product's lowest stored price of the
    ``days`` before: it is genuine if the new price is below that."""
    pages, shops = _pages(spark, tables_dir)
    checkpoint_root(spark)
    cards = checked_cards(pages, counted_pages(pages, shops))
    discounted = cards.where(F.col("reason").isNull() & (F.col("regular_price") > F.col("price"))).select(
        "source", "download", "line", "page", "position", F.col("title_text").alias("title"),
        normalize.price_decimal(F.col("price")).alias("price"),
        normalize.price_decimal(F.col("regular_price")).alias("regular_price"))
    return market.audit_discounts(discounted.checkpoint(), read_history(spark, tables_dir), days)


def card_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of complete runs set aside, with the first failure reason."""
    pages, shops = _pages(spark, tables_dir)
    return daily_offers(pages, shops)[1]


def sink_offers_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the daily offers as JSON per shop, line and day (in a fresh folder) and read them back."""
    pages, shops = _pages(spark, tables_dir)
    location = new_work_dir(spark, "staging")
    stage_offers_json(daily_offers(pages, shops)[0], location)
    return read_staged_offers(spark, location)


def crawl_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl day, line and shop: fetch outcomes, completeness, pages shown and read, cards
    loaded and rejected."""
    pages, shops = _pages(spark, tables_dir)
    keys = [*RUN, "source"]
    fetches = pages.groupBy(*keys, "layout").agg(
        F.count(F.lit(1)).cast("int").alias("fetches"),
        F.count_if(F.col("status_code") >= 400).cast("int").alias("failed"),
        F.bool_or((F.col("kind") == "landing") & (F.col("status_code") == 200)).alias("_landing_ok"),
    )
    runs = complete_runs(pages, shops).withColumn("complete", F.lit(True))
    ok = pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())
    shown = discovered_pages(ok).join(pages.select("page_id", "source"), "page_id").select(
        *keys, "page").distinct()
    fetched = pages.where((F.col("kind") == "page") & (F.col("status_code") == 200)).select(*keys, "page").distinct()
    shown_counts = shown.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("_shown"))
    ok_counts = shown.join(fetched, [*keys, "page"], "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("_ok"))
    card_counts = checked_cards(pages, counted_pages(pages, shops)).groupBy(*keys).agg(
        F.count_if(F.col("reason").isNull()).cast("int").alias("_cards"),
        F.count_if(F.col("reason").isNotNull()).cast("int").alias("_rejected"))
    out = (fetches.join(runs, RUN, "left").join(shown_counts, keys, "left").join(ok_counts, keys, "left")
           .join(card_counts, keys, "left"))
    single = F.col("layout") == ex.SINGLE_PAGE
    landing = F.when(F.col("_landing_ok"), 1).otherwise(0)
    return out.select(
        *keys, "fetches", "failed",
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        F.when(single, landing).otherwise(F.coalesce(F.col("_shown"), F.lit(0))).cast("int").alias("pages_shown"),
        F.when(single, landing).otherwise(F.coalesce(F.col("_ok"), F.lit(0))).cast("int").alias("pages_ok"),
        F.coalesce(F.col("_cards"), F.lit(0)).alias("cards"),
        F.coalesce(F.col("_rejected"), F.lit(0)).alias("rejected"),
    )


# ---- the whole daily run ------------------------------------------------------------------------

def crawl_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run and shop, minutes from first to last fetch and the number of urls fetched again."""
    urls = read_table(spark, tables_dir, "crawl_pages").groupBy(*RUN, "source", "url").agg(
        F.count(F.lit(1)).alias("fetches"), F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    micros = F.unix_micros(F.max("last_at")) - F.unix_micros(F.min("first_at"))
    return urls.groupBy(*RUN, "source").agg(
        (micros / 60e6).alias("minutes"),
        F.count_if(F.col("url").isNotNull() & (F.col("fetches") > 1)).cast("int").alias("retried"))


def run_daily_crawl_load(spark: SparkSession, pages: DataFrame, shops: DataFrame, history_location: str,
                         work_location: str, run_dates=None) -> DataFrame:
    """Pages of complete runs -> rejects and staged JSON -> snapshot CSV -> new history rows.

    Rejected cards go to ``<work>/rejects``, offers are staged per shop, line and
    day under ``<work>/staging``, the snapshot is overwritten at ``<work>/snapshot``,
    and the staged offers are normalised and appended to the history table (created
    if absent) with new ids. Returns the appended rows.
    """
    pages = ex.with_layout(spread_for_cpu(pages), shops)
    offers = stage_runs(pages, shops, work_location, run_dates)
    # Earlier runs' stagings stay in the folder; only what this run extracted is loaded.
    triple = [F.col(c).cast("string").alias(c) for c in ("source", "line", "download")]
    extracted = offers.select(*triple).distinct()
    days = [r.download for r in extracted.select("download").distinct().collect()]
    staged = read_staged_offers(spark, f"{work_location}/staging", days).withColumn("download", F.col("download").cast("string"))
    staged = staged.join(extracted, ["source", "line", "download"], "left_semi")
    batch = normalize.normalize_offers(staged, keep=("line",)).checkpoint(eager=True)
    snapshot_csv.write_snapshot_csv(batch, f"{work_location}/snapshot")
    order = [F.col(c).asc_nulls_first() for c in ("source", "download", "line", "title", "price", "availability",
                                                  "comments")]
    return history_store.append_history(spark, history_location, batch, order)
