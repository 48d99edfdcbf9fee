"""The daily snapshot as comma-separated text with a header row.

Quoting follows RFC 4180: fields with commas, quotes or line breaks are
quoted and quotes are doubled; nulls are empty fields. Multi-line fields
need ``multiLine`` when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_SCHEMA = (
    "download DATE, price DECIMAL(18,2), source STRING, title STRING, availability INT, comments STRING"
)
SNAPSHOT_COLUMNS = ["download", "price", "source", "title", "availability", "comments"]
_CSV = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_snapshot_csv(offers: DataFrame, location: str, single_file: bool = False) -> None:
    """Replace the snapshot folder with the offers as CSV with a header row.

    ``single_file`` funnels the rows through one task; leave it off for large days.
    """
    out = offers.select(*SNAPSHOT_COLUMNS)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV).csv(location)


def read_snapshot_csv(spark: SparkSession, location: str) -> DataFrame:
    """The snapshot read back with its declared types."""
    return spark.read.schema(SNAPSHOT_SCHEMA).options(**_CSV, multiLine="true").csv(location)
