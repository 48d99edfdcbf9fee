"""Telemetry parsing and window aggregates: by hand, against DuckDB, and by sketch accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics

import duckdb
import pytest
from pricelens.plans import metrics_report as mr
from tests.helpers import write_table

LINES_SCHEMA = "seq long, ts timestamp, host string, line string"
EXACT = ["parse_metric_lines", "metric_counters", "metric_gauges", "metric_sets", "metric_timings",
         "metric_rejects", "metric_rollup"]


@pytest.fixture()
def one_window(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1, 2, 0, 1)
    # Made-up StatsD lines, including malformed ones.
    lines = ["job.done:1|c", "job.done:2|c|@0.5", "job.slots:9|g", "job.slots:4|g", "job.slots:+2|g",
             "job.users:a|s", "job.users:b|s", "job.users:a|s", "job.time:10|ms", "job.time:30|ms",
             "bad line|c", "job.x:1|c|#tag", "", "job.y:1e3|h|@0.5", "JOB.Z:abc|g"]
    rows = [(i + 1, t0 + dt.timedelta(milliseconds=10 * i), "w1", line) for i, line in enumerate(lines)]
    return write_table(spark, str(tmp_path), "metric_lines", rows, LINES_SCHEMA)


def test_one_window_by_hand(spark, one_window):
    assert [(r.name, r["count"], r["sum"]) for r in mr.metric_counters(spark, one_window).collect()] == [
        ("job_done", 2, 5.0)]
    assert [(r.name, r.value) for r in mr.metric_gauges(spark, one_window).collect()] == [("job_slots", 6.0)]
    assert [(r.name, r.distinct_count) for r in mr.metric_sets(spark, one_window).collect()] == [("job_users", 2)]
    timing = {r.name: r for r in mr.metric_timings(spark, one_window).collect()}
    t = timing["job_time"]
    assert (t["count"], t["sum"], t.mean, t.min, t.max, t.stddev) == (2, 40.0, 20.0, 10.0, 30.0, 10.0)
    assert (timing["job_y"]["count"], timing["job_y"].stddev) == (2, 0.0)
    parsed = {r.seq: r for r in mr.parse_metric_lines(spark, one_window).collect()}
    assert [s for s, r in sorted(parsed.items()) if not r.valid] == [11, 12, 13, 15]
    assert parsed[5].is_delta and parsed[5].value == 2.0 and parsed[2].rate == 0.5
    rejects = mr.metric_rejects(spark, one_window).collect()
    assert [(r.host, r.rejected, r.distinct_lines) for r in rejects] == [("w1", 4, 4)]


def test_gauge_order_and_late_lines(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1, 2, 0, 1)
    rows = [(1, t0 + dt.timedelta(seconds=3), "h", "g:5|g"), (2, t0 + dt.timedelta(seconds=1), "h", "g:+1|g"),
            (3, t0 + dt.timedelta(seconds=4), "h", "g:-2|g"), (4, t0 + dt.timedelta(seconds=12), "h", "g:+7|g")]
    folder = write_table(spark, str(tmp_path), "metric_lines", rows, LINES_SCHEMA)
    got = sorted((r.window_start, r.value) for r in mr.metric_gauges(spark, folder).collect())
    assert [v for _, v in got] == [3.0, 7.0]


def test_flush_by_arrival_counts_lines_when_they_were_taken_in(spark, tmp_path):
    # Made-up lines: the third is late, the fourth was dropped by the agent, the gauges arrive out of order.
    t0 = dt.datetime(2024, 3, 1, 2, 0, 0)
    at = lambda seconds: t0 + dt.timedelta(seconds=seconds)
    lines = [(1, at(0), "h", "a:1|c"), (2, at(30), "h", "a:1|c"), (3, at(2), "h", "a:4|c"), (4, at(3), "h", "a:9|c"),
             (5, at(9), "h", "b:7|g"), (6, at(5), "h", "b:3|g"), (7, at(1), "h", "bad")]
    receipts = [(1, at(9.999)), (2, at(31)), (3, at(35)), (5, at(40)), (6, at(40)), (7, at(41))]
    folder = write_table(spark, str(tmp_path), "metric_lines", lines, LINES_SCHEMA)
    write_table(spark, folder, "metric_receipts", receipts, "seq long, received_at timestamp")
    got = sorted((r.window_start, r.name, r["count"], r["sum"], r.value) for r in mr.metric_flush_by_arrival(spark, folder).collect())
    assert got == [(at(0), "a", 1, 1.0, None), (at(30), "a", 2, 5.0, None), (at(40), "b", None, None, 3.0)]
