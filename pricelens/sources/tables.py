"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.schemas import HISTORY_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history with its seven stored columns, in their fixed order."""
    return read_table(spark, tables_dir, "price_history").select(*HISTORY_COLUMNS)
