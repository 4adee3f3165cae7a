"""Merging newly recorded usage into a lasting table, with failures in between."""

from __future__ import annotations

import datetime as dt

import pytest
from billflow.loads import incremental
from billflow.loads.framework import Framework
from billflow.loads.warehouse import TableName
from billflow.sources.tables import SourceTables

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def history(spark, *rows):
    """A usage history made up for these tests: (service, average, time)."""
    table = spark.createDataFrame([(service, 1, 7, average, at) for service, average, at in rows],
                                  "service_id bigint, usage_type int, period_id bigint, avg_usage double, at string")
    typed = table.selectExpr("service_id", "usage_type", "period_id", "CAST(avg_usage AS DECIMAL(15,3)) AS avg_usage",
                             "CAST(at AS TIMESTAMP) AS recorded_at")
    return SourceTables(spark, {"usage_history": typed})


def content(fw):
    rows = fw.warehouse.read(TableName(fw.catalog, fw.schema, incremental.CURRENT_USAGE)).collect()
    return {r.service_id: (None if r.avg_usage is None else float(r.avg_usage), r.n_rows) for r in rows}


def test_only_newer_rows_are_taken_and_corrections_replace(spark, tmp_path):
    fw = Framework.deployment(spark, str(tmp_path))
    first = [(1, 5.0, "2025-01-01 00:00:00.000001"), (1, 9.0, "2025-01-01 00:00:00.000001"), (2, 3.0, "2024-05-01")]
    assert incremental.update_current_usage(fw, history(spark, *first), "a", NOW).rows_read == 3
    assert content(fw) == {1: (9.0, 2), 2: (3.0, 1)}
    later = first + [(2, None, "2025-02-01"), (3, 1.0, "2025-03-01"), (4, 1.0, "2027-01-01")]
    outcome = incremental.update_current_usage(fw, history(spark, *later), "b", NOW, until="2027-01-01T00:00:00Z")
    assert (outcome.rows_read, outcome.rows_written) == (2, 3)
    assert content(fw) == {1: (9.0, 2), 2: (None, 2), 3: (1.0, 1)}
    again = incremental.update_current_usage(fw, history(spark, *later), "c", NOW, until="2027-01-01T00:00:00Z")
    assert (again.state, again.rows_read, again.rows_written) == ("SUCCEEDED", 0, 0)
    assert len(content(fw)) == 3


def test_an_empty_history_leaves_an_empty_table(spark, tmp_path):
    fw = Framework.deployment(spark, str(tmp_path))
    empty = SourceTables(spark, {"usage_history": history(spark, (1, 1.0, "2025-01-01"))["usage_history"].limit(0)})
    assert incremental.update_current_usage(fw, empty, "a", NOW).state == "SUCCEEDED" and content(fw) == {}
