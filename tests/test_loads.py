"""Staging, atomic replacement and the load runner, on small built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from billflow.loads.framework import ControlWriteRefused, Framework
from billflow.loads.warehouse import TableName, Warehouse
from billflow.operators.conform import MissingColumnsError, conform_schema
from billflow.plans.control import seed_rows, SeedLoad
from billflow.session import fresh_workspace, workspace_tag
from billflow.sources.declared import PEER_AVERAGE_TARGET

NOW = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)


def _peer_rows(spark, rows):
    return spark.createDataFrame(rows, "peer_avg decimal(20,6), service_id bigint, "
                                       "period_id bigint, usage_type int")


def test_conform_reorders_drops_and_refuses_missing(spark):
    df = spark.createDataFrame([(1, "2", 3, "x")], "usage_type int, service_id string, "
                                                   "period_id int, extra string")
    schema = PEER_AVERAGE_TARGET
    narrow = conform_schema(df.withColumn("peer_avg", F.lit(None)).withColumn(
        "_ingestion_timestamp", F.current_timestamp()).withColumn("_run_id", F.lit("r")), schema)
    assert narrow.columns == schema.names
    assert narrow.schema == schema or [f.dataType for f in narrow.schema] == \
        [f.dataType for f in schema]
    with pytest.raises(MissingColumnsError):
        conform_schema(df, schema)


def test_failed_replace_keeps_old_rows(spark):
    root = fresh_workspace(spark, "test-replace")
    wh = Warehouse(spark, root, workspace_tag(root))
    name = TableName("c", "s", "peer_average")
    wh.ensure_table(name, PEER_AVERAGE_TARGET, "test", ["service_id", "period_id", "usage_type"])
    good = _peer_rows(spark, [(Decimal("1.5"), 1, 2, 1)]).withColumns(
        {"_ingestion_timestamp": F.current_timestamp(), "_run_id": F.lit("r1")})
    assert wh.replace(name, good) == 1
    bad = _peer_rows(spark, [(Decimal("2.5"), None, 2, 1)]).withColumns(
        {"_ingestion_timestamp": F.current_timestamp(), "_run_id": F.lit("r2")})
    with pytest.raises(Exception, match="NULL in required column service_id"):
        wh.replace(name, bad)
    assert [r._run_id for r in wh.read(name).collect()] == ["r1"]
    empty = good.limit(0)
    assert wh.replace(name, empty) == 0
    assert wh.read(name).count() == 0 and wh.read(name).schema.names == PEER_AVERAGE_TARGET.names


def _new_framework(spark, label):
    root = fresh_workspace(spark, label)
    return Framework(spark, root, "c", "s", workspace_tag(root))


def _framework(spark, label):
    fw = _new_framework(spark, label)
    fw.ensure_tables()
    return fw


def _tiny_sources(spark, good_rows):
    # Made-up queries stand in for the billing queries of the registry.
    return {
        "good_q": lambda t: _peer_rows(spark, good_rows),
        "null_q": lambda t: _peer_rows(spark, [(Decimal("1"), None, 1, 1)]),
    }


def test_control_write_refuses_nulls_and_keeps_table(spark):
    fw = _framework(spark, "test-control-null")
    fw.setup(NOW)
    before = sorted(map(tuple, fw.control().collect()))
    bad = fw.control().withColumn("load_type", F.lit(None).cast("string"))
    with pytest.raises(ControlWriteRefused):
        fw.write_control(bad)
    assert sorted(map(tuple, fw.control().collect())) == before


def test_setup_is_idempotent_and_reports(spark):
    fw = _new_framework(spark, "test-setup")
    first = sorted(map(tuple, fw.setup(NOW).collect()))
    second = sorted(map(tuple, fw.setup(NOW + dt.timedelta(days=1)).collect()))
    assert first == second and len(first) == 2
    report = {r.check_name: (r.observed, r.passed) for r in fw.setup_report().collect()}
    assert report["job_control_rows"] == (2, True)
    assert all(passed for _, passed in report.values())


def test_failure_message_is_cut_to_4000_characters(spark):
    fw = _framework(spark, "test-error")
    # A made-up traceback with quotes and line breaks, longer than the log keeps.
    error = ("Traceback 'quoted' \"double\"\n" * 400)[:5000]
    log_id = fw.runlog.start(1, "t", "q", "run-e", "tester", NOW)
    fw.runlog.fail(log_id, error, NOW)
    row = fw.runlog.attempts().where(F.col("log_id") == log_id).first()
    assert row.state == "FAILED" and row.error == error[:4000] and len(row.error) == 4000
    assert row.duration_seconds == 0.0 and row.rows_written is None


def test_compaction_keeps_every_attempt_and_open_ones_stay_open(spark):
    fw = _framework(spark, "test-compact")
    log = fw.runlog
    first = log.start(1, "t", "q", "run-c", "tester", NOW)
    log.succeed(first, 5, 5, "/staged", NOW + dt.timedelta(seconds=3))
    second = log.start(2, "u", "q", "run-c", "tester", NOW)
    before = sorted(map(tuple, log.attempts().collect()))
    assert log.compact() == 1
    assert sorted(map(tuple, log.attempts().collect())) == before
    assert fw.warehouse.read(log.starts).count() == 1
    assert fw.warehouse.read(log.ends).count() == 0
    log.fail(second, "made-up failure", NOW + dt.timedelta(seconds=1))
    states = {r.log_id: r.state for r in log.attempts().collect()}
    assert states == {first: "SUCCEEDED", second: "FAILED"}
    assert log.compact() == 2 and log.attempts().count() == 2


def test_add_column_is_idempotent_and_reseed_changes_only_modified_at(spark):
    fw = _framework(spark, "test-reseed")
    fw.setup(NOW)
    assert fw.warehouse.add_column(fw.control_name, "owner_team", "string") is True
    assert fw.warehouse.add_column(fw.control_name, "owner_team", "string") is False
    assert fw.control().columns[-1] == "owner_team"
    assert fw.control().where(F.col("owner_team").isNotNull()).count() == 0
    first = {r.load_id: r.asDict() for r in fw.reseed(NOW).collect()}
    later = NOW + dt.timedelta(hours=1)
    second = {r.load_id: r.asDict() for r in fw.reseed(later).collect()}
    assert first.keys() == second.keys()
    for load_id, row in second.items():
        before = dict(first[load_id])
        assert row["modified_at"] == later.replace(tzinfo=None)
        before.pop("modified_at"), row.pop("modified_at")
        assert row == before


def test_bucketed_table_keeps_its_layout_when_emptied(spark):
    root = fresh_workspace(spark, "test-bucketed")
    wh = Warehouse(spark, root, workspace_tag(root))
    name = TableName("c", "s", "bucketed")
    wh.ensure_table(name, PEER_AVERAGE_TARGET, "t", buckets=(4, ["service_id", "period_id"]))
    assert wh.bucket_spec(name) == (4, ["service_id", "period_id"])
    rows = _peer_rows(spark, [(Decimal("1"), i, i % 3, 1) for i in range(20)]).withColumns(
        {"_ingestion_timestamp": F.current_timestamp(), "_run_id": F.lit("r")})
    assert wh.replace(name, rows) == 20
    assert wh.bucket_spec(name) == (4, ["service_id", "period_id"])
    assert wh.replace(name, rows.limit(0)) == 0
    assert wh.read(name).count() == 0 and wh.bucket_spec(name) == (4, ["service_id", "period_id"])


def test_setup_comments_tables(spark):
    fw = _new_framework(spark, "test-comment")
    fw.setup(NOW)
    ident = fw.warehouse.identifier(fw.control_name)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").collect()
    comments = [r.data_type for r in rows if r.col_name == "Comment"]
    assert comments and "Load configuration" in comments[0]


def test_append_fills_defaults_then_nulls(spark):
    root = fresh_workspace(spark, "test-append")
    wh = Warehouse(spark, root, workspace_tag(root))
    name = TableName("c", "s", "appended")
    wh.ensure_table(name, PEER_AVERAGE_TARGET)
    wh.append(name, spark.createDataFrame([(7, 2)], "service_id bigint, period_id bigint"),
              defaults={"_run_id": F.lit("r-default")})
    row = wh.read(name).first()
    assert (row.service_id, row.period_id, row._run_id, row.peer_avg) == (7, 2, "r-default", None)


def test_setup_report_finds_missing_tables(spark):
    report = {r.check_name: r.observed for r in _new_framework(spark, "missing").setup_report().collect()}
    assert report == {"control_exists": 0, "log_exists": 0, "peer_average_exists": 0,
                      "prior_period_average_exists": 0, "job_control_rows": 0}
