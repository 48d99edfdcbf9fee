"""Streaming load of landed offer files into the history.

Landed files (rows of ``file_id, source, line, path, landed_at, body``) are
read as a stream in landing order. Each micro-batch

* lists bodies that are not JSON arrays of objects under ``quarantine/``,
* keeps the newest landing of each path within the batch,
* normalises the offers exactly as the daily load does, and
* numbers them above every id already given, writing them with their path and
  landing time to ``batches/batch_id=<id>``, and
* logs the highest id so far under ``ids/`` and every landing, loadable or not,
  under ``landings/``, so later batches read neither the history nor old offers.

Every write of a batch goes to a folder named by its batch id and is an
overwrite, so a batch replayed after a restart replaces its own output and
nothing is lost or applied twice. Readers see the base history plus, for
each path, only the rows of its newest landing; one that holds no offers or does not
parse leaves the path without rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators import normalize
from pricelens.schemas import HISTORY_COLUMNS, OFFER_FILE
from pricelens.sources import history_store, offer_json

_ORDER = ["landed_at", "file_id", "position"]
_STORED_SCHEMA = ("id long, title string, price decimal(18,2), availability int, source string, download date, "
                  "comments string, path string, landed_at timestamp, file_id long, batch_id long")


def read_offer_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Landed offer files as they arrive as Parquet files in ``landing``, oldest first."""
    return spark.readStream.schema(OFFER_FILE).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


_LANDING_SCHEMA = "path string, landed_at timestamp, file_id long, batch_id long"


def _read(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """A folder of batch outputs, empty before the first batch."""
    if not history_store.table_exists(spark, location, schema):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location)


def ingest_batch(spark: SparkSession, files: DataFrame, batch_id: int, base: DataFrame, store: str) -> None:
    """Load one micro-batch of landed files (idempotent per ``batch_id``)."""
    def write(rows: DataFrame, log: str) -> None:
        rows.write.mode("overwrite").parquet(f"{store}/{log}/batch_id={batch_id}")

    write(offer_json.unparseable_files(files), "quarantine")
    offers = offer_json.scan_offers(offer_json.loadable_files(files), keep=("path", "landed_at"))
    batch = normalize.normalize_offers(offers, keep=("file_id", "position", "path", "landed_at"))
    given = _read(spark, f"{store}/ids", "top_id long, batch_id long").where(F.col("batch_id") < batch_id)
    start = given.agg(F.max("top_id")).first()[0]
    if start is None:
        start = history_store.max_id(base)
    numbered = history_store.assign_ids(batch, start, [F.col(c).asc() for c in _ORDER])
    write(numbered.select(*HISTORY_COLUMNS, "path", "landed_at", "file_id"), "batches")
    loaded = spark.read.schema(_STORED_SCHEMA).parquet(f"{store}/batches/batch_id={batch_id}")
    write(loaded.agg(F.coalesce(F.max("id"), F.lit(start)).cast("long").alias("top_id")), "ids")
    # Last, so that readers never miss a path whose new rows are still being written.
    write(files.select("path", "landed_at", "file_id"), "landings")


def start_ingest(spark: SparkSession, files_stream: DataFrame, base: DataFrame, store: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start, or resume from ``checkpoint``, the streaming load into ``store``."""
    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, base, store)

    writer = files_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_history(spark: SparkSession, base: DataFrame, store: str) -> DataFrame:
    """The base history plus the rows of each path's newest landing."""
    stored = _read(spark, f"{store}/batches", _STORED_SCHEMA)
    landings = _read(spark, f"{store}/landings", _LANDING_SCHEMA)
    newest = landings.groupBy("path").agg(F.max(F.struct("landed_at", "file_id")).alias("_n")).select(
        "path", "_n.landed_at", "_n.file_id")
    landed = stored.join(newest, ["path", "landed_at", "file_id"], "left_semi")
    return base.select(*HISTORY_COLUMNS).unionByName(landed.select(*HISTORY_COLUMNS))


def quarantined(spark: SparkSession, store: str) -> DataFrame:
    """Files set aside because their body is not a JSON array of objects."""
    return spark.read.schema("file_id long, path string, landed_at timestamp, batch_id long").parquet(
        f"{store}/quarantine")
