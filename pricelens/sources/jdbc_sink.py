"""Copying a normalised batch into a relational table over JDBC.

The database assigns ids (the table's id column is an identity column), so the
batch is written without one. ``append`` adds rows; ``overwrite`` truncates the
table and keeps its definition. Rows are written by every task in parallel,
``num_partitions`` bounding the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.schemas import OFFER_COLUMNS


def write_history_jdbc(offers: DataFrame, url: str, table: str, mode: str = "append",
                       properties: dict | None = None, num_partitions: int | None = None) -> None:
    """Append (default) or truncate-and-overwrite ``table`` with the batch."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    out = offers.select(*OFFER_COLUMNS)
    if num_partitions:
        out = out.coalesce(num_partitions)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_history_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                      num_partitions: int = 8, id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a history table over JDBC, split on ``id`` ranges when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if id_bounds is not None:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", id_bounds[0])
                  .option("upperBound", id_bounds[1]).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
