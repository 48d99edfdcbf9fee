"""pricelens: retail price-history analytics on Apache Spark.

Extracts shop offers from fetched listing pages and landed JSON files,
normalises prices and stock labels, keeps an append-only price history
partitioned by scrape day and shop, and answers listing, detail and
telemetry queries over it with the DataFrame and Structured Streaming APIs.
"""

__all__ = ["schemas", "session"]
