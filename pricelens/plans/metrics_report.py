"""Telemetry jobs over the stored StatsD lines (batch form of the streaming rollup)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import metrics
from pricelens.session import checkpoint_root, spread_for_cpu
from pricelens.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_for_cpu(read_table(spark, tables_dir, "metric_lines")).select("seq", "ts", "host", "line")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.parse_lines(_lines(spark, tables_dir))


def _rollup(parsed: DataFrame) -> DataFrame:
    """All kinds in one table; the parsed lines are stored first, as each kind reads them."""
    checkpoint_root(parsed.sparkSession)
    return metrics.merged(metrics.summaries(parsed.checkpoint()))


def parse_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every StatsD line split into name, value, kind and rate, or marked invalid."""
    return _parsed(spark, tables_dir)


def metric_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter sums scaled by sample rate per 10-second window."""
    return metrics.counters(_parsed(spark, tables_dir))


def metric_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge value per 10-second window after its absolute values and deltas."""
    return metrics.gauges(_parsed(spark, tables_dir))


def metric_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct set members per 10-second window."""
    return metrics.sets(_parsed(spark, tables_dir))


def metric_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timing and histogram summaries per 10-second window."""
    return metrics.timings(_parsed(spark, tables_dir))


def metric_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines per host and UTC day."""
    return metrics.rejects(metrics.parse_lines(_lines(spark, tables_dir), keep=("line",)))


def scheduler_outages(spark: SparkSession, tables_dir: str, threshold: float = 30) -> DataFrame:
    """When a host's scheduler counted as unhealthy because its heartbeat stayed away."""
    return metrics.heartbeat_gaps(_parsed(spark, tables_dir), threshold)


def approx_metric_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct set members per host, metric and hour."""
    return metrics.approx_sets(_parsed(spark, tables_dir))


def approx_timing_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate timing percentiles per host, metric and hour."""
    return metrics.approx_timing_percentiles(_parsed(spark, tables_dir))


def metric_flush_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup by the flush interval in which the agent took each line in, whatever its event time.

    Gauges follow the order of arrival, and lines that the agent dropped do not count.
    """
    arrived = metrics.by_arrival(_lines(spark, tables_dir), read_table(spark, tables_dir, "metric_receipts"))
    return _rollup(metrics.parse_lines(arrived))


def metric_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four kinds in one table, one row per window, host, metric and kind."""
    return _rollup(_parsed(spark, tables_dir))
