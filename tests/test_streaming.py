"""Streamed run summaries and failure alerts equal the batch results after a restart."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from billflow.loads.warehouse import TableName, Warehouse
from billflow.plans.runlog import run_summary
from billflow.session import fresh_workspace, workspace_tag
from billflow.sources.declared import LOG_SCHEMA
from billflow.streaming.runlog_streams import (failure_counts, run_until_caught_up,
                                               start_failure_alert_stream,
                                               start_run_summary_stream)

UTC = dt.timezone.utc


def _rows():
    base = dt.datetime(2025, 3, 1, 8, tzinfo=UTC)
    rows = []
    for i in range(60):
        state = ["SUCCEEDED", "FAILED", "STARTED", "FAILED"][i % 4]
        start = base + dt.timedelta(minutes=37 * i) if i % 9 else base - dt.timedelta(days=400)
        end = None if state == "STARTED" else start + dt.timedelta(seconds=30)
        rows.append((i + 1, i % 5, f"t{i % 3}" if i % 7 else None, "q", f"r{i % 6}", start, end,
                     None if end is None else 30.0, state, None,
                     i if state == "SUCCEEDED" else None, None, None, "tester"))
    return rows


def _stream_in_waves(spark, start):
    workspace = fresh_workspace(spark, "test-stream")
    warehouse = Warehouse(spark, workspace, workspace_tag(workspace))
    table = TableName("c", "m", "out")
    inbox, checkpoint = f"{workspace}/inbox", f"{workspace}/checkpoint"
    log = spark.createDataFrame(_rows(), LOG_SCHEMA)
    late, early = log.where("log_id % 2 = 0"), log.where("log_id % 2 = 1")
    early.repartition(3).write.mode("append").parquet(inbox)
    run_until_caught_up(start(spark, inbox, warehouse, table, checkpoint, files_per_batch=1))
    first = warehouse.read(table).count()
    late.repartition(4).write.mode("append").parquet(inbox)
    run_until_caught_up(start(spark, inbox, warehouse, table, checkpoint, files_per_batch=1))
    return log, first, warehouse.read(table)


def test_run_summary_stream_survives_restart(spark):
    log, first, result = _stream_in_waves(spark, start_run_summary_stream)
    assert first > 0
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, run_summary(log).collect()))


def test_failure_alert_stream_counts_late_rows(spark):
    log, _, result = _stream_in_waves(spark, start_failure_alert_stream)
    expected = failure_counts(log)
    assert Counter(map(tuple, result.collect())) == Counter(map(tuple, expected.collect()))
    assert result.where(F.col("target_table").isNull()).count() > 0
