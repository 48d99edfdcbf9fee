"""Loading landed offer files into the price history.

The daily load reads each path's newest landing, skips bodies that are not
JSON arrays of objects (listing them for quarantine), normalises stock and
price, overwrites the CSV snapshot, and appends the offers with fresh ids to
the history table partitioned by (download, source). ``reload_day`` is the
rerun-safe variant that replaces the batch's (download, source) partitions;
``backfill_history`` rebuilds a history one path date at a time, each date
committed before the next so a stopped run resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import ustrip
from pricelens.operators import normalize
from pricelens.schemas import HISTORY_COLUMNS, OFFER_COLUMNS
from pricelens.session import new_work_dir, spread_for_cpu, stored
from pricelens.sources import history_store, offer_json, snapshot_csv
from pricelens.sources.tables import read_history, read_table

def _batch_order() -> list:
    """Ids follow landed-file order, then array position."""
    return [F.col("file_id").asc(), F.col("position").asc()]


def _offer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, tables_dir, "offer_files"))


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offer_json.scan_offers(_offer_files(spark, tables_dir))


def load_batch(files: DataFrame) -> DataFrame:
    """Normalised offers of the newest, parseable landing of every path, keyed by
    (file_id, position) so ids can follow file order."""
    return normalize.normalize_offers(offer_json.scan_offers(offer_json.loadable_files(files)),
                                      keep=("file_id", "position"))


# ---- read-only steps over the landed files -------------------------------------------------

def scan_offers_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object of every landed body, with its file and 1-based array position."""
    return _scanned(spark, tables_dir)


def flag_numeric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw offer: whether Price was a JSON number and whether Status is plain decimal text."""
    offers = _scanned(spark, tables_dir)
    status_number = F.coalesce(ustrip(F.col("status")).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), F.lit(False))
    return offers.select("file_id", "position", "status", F.col("price").isNotNull().alias("price_is_number"),
                         status_number.alias("status_is_number"))


def status_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For FGB offers, the stock text between the status's first and second colon."""
    offers = _scanned(spark, tables_dir).where(F.col("source") == F.lit(normalize.PREFIXED_STATUS_SHOP))
    return offers.select("file_id", "position", "status", normalize.status_suffix(F.col("status")).alias("suffix"))


def _with_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    offers = _scanned(spark, tables_dir)
    return offers.select("file_id", "position", "source",
                         normalize.stock_text(F.col("status"), F.col("source")).alias("stock_text"))


def derive_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units in stock read from each offer's stock text."""
    return _with_stock(spark, tables_dir).withColumn("availability",
                                                     normalize.availability(F.col("stock_text")))


def derive_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Dostępny' for a numeric stock text, otherwise the text itself."""
    return _with_stock(spark, tables_dir).withColumn("comments", normalize.comments(F.col("stock_text")))


def cast_offer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw offers with a two-place decimal price and a parsed date."""
    typed = normalize.cast_offer_types(_scanned(spark, tables_dir))
    return typed.select("file_id", "position", "title", "price", "status", "source", "download")


def normalize_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw offer as a stored offer, keyed by file and position."""
    return normalize.normalize_offers(_scanned(spark, tables_dir), keep=("file_id", "position"))


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FGB and MTG halves of the load batch stacked by column name."""
    batch = load_batch(_offer_files(spark, tables_dir)).select(*OFFER_COLUMNS)
    fgb = batch.where(F.col("source") == "FGB")
    mtg = batch.where(F.col("source") == "MTG")
    return fgb.unionByName(mtg)


def validate_offer_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: parses, superseded, and counts of offers failing basic checks."""
    return offer_json.file_checks(_offer_files(spark, tables_dir))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load batch with ids above every stored id, in file order."""
    start = history_store.max_id(read_history(spark, tables_dir))
    batch = load_batch(_offer_files(spark, tables_dir))
    return history_store.assign_ids(batch, start, _batch_order()).select(*HISTORY_COLUMNS)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed offers versus stored observations per (download, source), to catch missing
    or doubled loads."""
    landed = load_batch(_offer_files(spark, tables_dir)).groupBy("download", "source").agg(
        F.count(F.lit(1)).alias("landed"))
    stored = read_history(spark, tables_dir).groupBy("download", "source").agg(F.count(F.lit(1)).alias("stored"))
    joined = landed.alias("l").join(
        stored.alias("s"),
        F.col("l.download").eqNullSafe(F.col("s.download")) & F.col("l.source").eqNullSafe(F.col("s.source")),
        "full_outer",
    )
    landed_n = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    stored_n = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("l.download"), F.col("s.download")).alias("download"),
        F.coalesce(F.col("l.source"), F.col("s.source")).alias("source"),
        landed_n.alias("landed"), stored_n.alias("stored"), (stored_n - landed_n).alias("difference"),
    )


def create_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the history table if absent; the stored price history is kept as it is."""
    return history_store.create_history_table(spark, f"{tables_dir.rstrip('/')}/price_history.parquet")


def sink_snapshot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the load batch as the CSV snapshot (in a fresh folder) and read it back."""
    location = new_work_dir(spark, "snapshot")
    batch = load_batch(_offer_files(spark, tables_dir))
    snapshot_csv.write_snapshot_csv(batch, location)
    return snapshot_csv.read_snapshot_csv(spark, location)


# ---- jobs that write ------------------------------------------------------------------------

def run_daily_load(spark: SparkSession, files: DataFrame, history_location: str, snapshot_location: str,
                   quarantine_location: str | None = None) -> DataFrame:
    """The daily load: quarantine list, snapshot CSV, and an append to history. Returns the new rows."""
    if quarantine_location:
        offer_json.unparseable_files(files).write.mode("append").parquet(quarantine_location)
    batch = load_batch(files).checkpoint(eager=True)
    snapshot_csv.write_snapshot_csv(batch, snapshot_location)
    return history_store.append_history(spark, history_location, batch, _batch_order())


def run_reload_day(spark: SparkSession, files: DataFrame, history_location: str) -> DataFrame:
    """Rerun-safe load: the batch replaces its (download, source) partitions. Returns the whole
    history afterwards."""
    batch = load_batch(files).checkpoint(eager=True)
    history_store.replace_pairs(spark, history_location, batch, _batch_order())
    return history_store.read_history_table(spark, history_location)


def path_dates(files: DataFrame) -> list[dt.date]:
    """Distinct path dates of the landed files, ascending (a short list)."""
    dates = offer_json.latest_landings(files).select(
        F.to_date(F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})\.json$", 1)).alias("d")).distinct()
    return sorted(r.d for r in dates.collect() if r.d is not None)


def run_backfill(spark: SparkSession, files: DataFrame, location: str) -> DataFrame:
    """Rebuild history from landed files one path date at a time, in date order.

    Each date is written to its own ``load_date=`` folder (overwritten if rerun) and
    then recorded in a commit log; readers see committed dates only. A restart
    skips committed dates and continues with the first uncommitted one, with ids
    above every committed id.
    """
    done = {r.load_date for r in _commit_log(spark, location).collect()}
    next_id = history_store.max_id(_backfilled(spark, location)) if done else 0
    days = [day for day in path_dates(files) if day not in done]
    if not days:
        return _backfilled(spark, location)
    # All open dates are parsed and numbered in one pass, in the order of their loads; each load
    # then only moves its own rows into place.
    path_date = F.to_date(F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})\.json$", 1))
    dated = offer_json.loadable_files(files).withColumn("path_date", path_date).where(F.col("path_date").isin(days))
    offers = offer_json.scan_offers(dated, keep=("path_date",))
    batches = stored(normalize.normalize_offers(offers, keep=("file_id", "position", "path_date")), "backfill-offers")
    numbered = history_store.assign_ids(batches, next_id, [F.col("path_date").asc(), *_batch_order()]).select(
        *HISTORY_COLUMNS, "path_date")
    staged = new_work_dir(spark, "backfill-loads")
    numbered.write.partitionBy("path_date").parquet(staged)
    loads = spark.read.schema(numbered.schema).parquet(staged)
    for day in days:
        rows = loads.where(F.col("path_date") == F.lit(day)).select(*HISTORY_COLUMNS)
        target = f"{location}/loads/load_date={day.isoformat()}"
        rows.write.mode("overwrite").partitionBy(*history_store.PARTITIONS).parquet(target)
        spark.range(0, 1, 1, 1).select(F.lit(day).alias("load_date")).write.mode("append").parquet(f"{location}/_committed")
    return _backfilled(spark, location)


def _commit_log(spark: SparkSession, location: str) -> DataFrame:
    log = f"{location}/_committed"
    if not history_store.table_exists(spark, log, "load_date date"):
        return spark.createDataFrame([], "load_date date")
    return spark.read.schema("load_date date").parquet(log)


def _backfilled(spark: SparkSession, location: str) -> DataFrame:
    """Rows of committed dates only."""
    committed = _commit_log(spark, location)
    if not history_store.table_exists(spark, f"{location}/loads"):
        return spark.createDataFrame([], history_store.HISTORY)
    rows = spark.read.parquet(f"{location}/loads")
    return rows.join(committed.distinct(), "load_date", "left_semi").select(*HISTORY_COLUMNS)


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a history from every landed file into a fresh folder."""
    return run_backfill(spark, _offer_files(spark, tables_dir), new_work_dir(spark, "backfill"))
