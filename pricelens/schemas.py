"""Fixed schemas of the stored and exchanged frames."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)

HISTORY_COLUMNS = ["id", "title", "price", "availability", "source", "download", "comments"]
OFFER_COLUMNS = ["title", "price", "availability", "source", "download", "comments"]
STATS_COLUMNS = ["max_price", "min_price", "avg_price"]

HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("availability", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("download", T.DateType()),
        T.StructField("comments", T.StringType()),
    ]
)

METRIC_LINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

OFFER_FILE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
