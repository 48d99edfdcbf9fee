"""All-time price statistics kept current while history rows stream in.

The stream is a streaming aggregation per product keeping max, min, the cent
total and the price count in Spark's state store; the mean is rounded only when
the table is read. Each micro-batch passes on the products that changed, and
only the buckets of the table that hold them are written again.

Every bucket has two sides. A batch writes the side that does not hold the
newest earlier version, which therefore stays whole until the next one is in
place: readers always find a complete bucket, and a batch replayed after a
failure starts from the same version and writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators.stats import PRODUCT, cents_sum_and_count, rounded_mean_from_parts
from pricelens.schemas import HISTORY
from pricelens.session import checkpoint_root
from pricelens.sources import history_store

BUCKETS = 64
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE = ["max_price", "min_price", "_cents", "_n"]
_STORED = ("title string, source string, max_price decimal(18,2), min_price decimal(18,2), _cents decimal(38,0), "
           "_n long, batch_id long, bucket int, side int")


def read_history_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """History rows as they land as Parquet files in ``landing``, oldest files first."""
    return spark.readStream.schema(HISTORY).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _versions(spark: SparkSession, table: str) -> DataFrame:
    """Every stored row with its bucket, side and the batch that wrote it."""
    if not history_store.table_exists(spark, table, _STORED):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(table)


def _newest(versions: DataFrame) -> DataFrame:
    """One row per bucket (so no more than there are buckets): its newest version and side."""
    return versions.groupBy("bucket").agg(F.max(F.struct("batch_id", "side")).alias("_v")).select(
        "bucket", "_v.batch_id", "_v.side")


def update_buckets(spark: SparkSession, changed: DataFrame, batch_id: int, table: str, buckets: int = BUCKETS) -> None:
    """Put the current statistics of ``changed`` products into their buckets (idempotent per ``batch_id``)."""
    checkpoint_root(spark)
    bucket = F.pmod(F.xxhash64(*PRODUCT), F.lit(buckets)).cast("int")
    changed = changed.select(*PRODUCT, *_STATE, bucket.alias("bucket")).checkpoint()
    touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
    if not touched:
        return
    earlier = _versions(spark, table).where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
    newest = _newest(earlier)
    current = earlier.join(newest, ["bucket", "batch_id", "side"], "left_semi")
    both = changed.withColumn("_new", F.lit(1)).unionByName(
        current.select(*PRODUCT, *_STATE, "bucket", F.lit(0).alias("_new")))
    rows = both.groupBy("bucket", *PRODUCT).agg(F.max_by(F.struct(*_STATE), "_new").alias("_s"))
    (rows.join(newest.select("bucket", (1 - F.col("side")).alias("_side")), "bucket", "left")
     .select(*PRODUCT, "_s.*", F.lit(batch_id).cast("long").alias("batch_id"), "bucket",
             F.coalesce("_side", F.lit(0)).alias("side"))
     .repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "side").parquet(table))


def start_price_stats(history_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                      buckets: int = BUCKETS, state_partitions: int | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the statistics stream into ``table``.

    ``buckets`` must stay the same for a table; take enough for a bucket to be written quickly.

    Every batch opens and commits each partition of the state, however few products it holds, so
    there are by default as many as the session runs tasks at once. ``state_partitions`` sets another
    number for a new ``checkpoint``; one that exists keeps its own.
    """
    running = history_stream.groupBy(*PRODUCT).agg(
        F.max("price").alias("max_price"), F.min("price").alias("min_price"), *cents_sum_and_count())

    def publish(batch: DataFrame, batch_id: int) -> None:
        update_buckets(batch.sparkSession, batch, batch_id, table, buckets)

    writer = running.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    spark = history_stream.sparkSession
    partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the stream keeps the settings that it starts with
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, partitions)


def read_price_stats(spark: SparkSession, table: str) -> DataFrame:
    """The newest statistics of every product, the mean rounded half away from zero to two places."""
    versions = _versions(spark, table)
    current = versions.join(_newest(versions), ["bucket", "batch_id", "side"], "left_semi")
    return current.select(*PRODUCT, "max_price", "min_price", rounded_mean_from_parts().alias("avg_price"))
