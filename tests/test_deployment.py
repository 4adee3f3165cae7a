"""A deployment over two daily runs: targets replaced, attempts logged, restart idle."""

from __future__ import annotations

import datetime as dt

from billflow.loads.framework import Framework
from billflow.plans.runlog import run_summary
from billflow.session import fresh_workspace, workspace_tag
from billflow.sources.tables import SourceTables

DAY1 = dt.datetime(2025, 6, 30, 4, tzinfo=dt.timezone.utc)
DAY2 = DAY1 + dt.timedelta(days=1)


def test_run_daily_from_raw_copies_matches_extracts(spark, data_dir):
    from collections import Counter

    sources = SourceTables.parquet(spark, str(data_dir / "odd"))
    results = []
    for from_raw in (False, True):
        workspace = fresh_workspace(spark, "test-daily")
        fw = Framework(spark, workspace, "billing_prod", "invoicing", workspace_tag(workspace))
        outcomes = fw.run_daily(sources, "run-d", DAY1, from_raw=from_raw)
        target = fw.warehouse.read(fw.target("prior_period_average_q")).drop(
            "_ingestion_timestamp")
        results.append(([(o.target, o.state, o.rows_written) for o in outcomes],
                        Counter(map(tuple, target.collect()))))
    assert results[0] == results[1]
    assert [state for _, state, _ in results[0][0]] == ["SUCCEEDED", "SUCCEEDED"]


def test_setup_report_shows_missing_tables_without_creating_them(spark, tmp_path):
    from billflow.loads.framework import Framework

    framework = Framework(spark, str(tmp_path / "bare"), database_prefix="bare_")
    for _ in range(2):
        assert {r.observed for r in framework.setup_report().collect()} == {0}


def test_tables_of_a_catalog_plugin_are_refused(spark, tmp_path):
    import pytest

    from billflow.loads.warehouse import TableName, Warehouse

    spark.conf.set("spark.sql.catalog.lake", "made.up.Plugin")  # made up for the test
    try:
        with pytest.raises(ValueError, match="catalog plugin"):
            Warehouse(spark, str(tmp_path)).ensure_table(TableName("lake", "s", "t"), spark.range(1).schema)
    finally:
        spark.conf.unset("spark.sql.catalog.lake")
