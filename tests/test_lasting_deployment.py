"""A deployment that outlives the processes which run in it."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from billflow import jobs
from billflow.loads.framework import Framework

DAY = """
import json, sys
from billflow import jobs
from billflow.loads.framework import Framework
from billflow.loads.runner import LoadBatchFailed
from billflow.session import build_session
root, deployment, run_id = sys.argv[1:]
spark = build_session("local[4]", 4, extra={"spark.sql.warehouse.dir": deployment + "-warehouse"})
before = [r.log_id for r in Framework.deployment(spark, deployment).runlog.attempts().collect()] if run_id == "day_2" else []
try:
    jobs.deployed_daily_run(spark, root, deployment, run_id, now="2025-07-01T04:00:00Z")
    raise SystemExit("two loads of the control table cannot succeed")
except LoadBatchFailed:
    pass
fw = Framework.deployment(spark, deployment)
attempts = [(r.log_id, r.run_id, r.state) for r in fw.runlog.attempts().where("run_id like 'day_%'").orderBy("log_id").collect()]
runs = [r._run_id for r in fw.warehouse.read(fw.target("peer_average_q")).select("_run_id").distinct().collect()]
print("RESULT" + json.dumps([len(before), attempts, runs]))
"""


def test_a_second_process_finds_tables_and_log_of_the_first(data_dir, tmp_path):
    results = []
    for run_id in ("day_1", "day_2"):
        env = {**os.environ, "PYTHONPATH": str(Path(jobs.__file__).parents[1])}
        done = subprocess.run([sys.executable, "-c", DAY, str(data_dir / "sf0.001"), str(tmp_path / "deployment"), run_id],
                              env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
        assert "RESULT" in done.stdout, done.stderr[-6000:]
        results.append(json.loads(done.stdout.split("RESULT")[1]))
    (_, first, runs_1), (seen, both, runs_2) = results
    assert seen > len(first) > 0 and both[:len(first)] == first
    states = ["SUCCEEDED"] * 3 + ["FAILED"] * 2
    assert [(run, state) for _, run, state in both] == [(run, state) for run in ("day_1", "day_2") for state in states]
    assert (runs_1, runs_2) == (["day_1"], ["day_2"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_of_two_days(spark, data_dir, folder):
    rows = jobs.standing_daily_job(spark, str(data_dir / folder)).collect()
    days = {run: {r.load_id: r for r in rows if r.run_id == run} for run in ("day_1", "day_2")}
    assert days["day_1"].keys() == days["day_2"].keys() and rows
    for load_id, last in days["day_2"].items():
        earlier = days["day_1"][load_id]
        assert (last.state, last.rows_written) == (earlier.state, earlier.rows_written)
        assert (earlier.target_rows, last.target_rows) == (0, last.rows_written or 0)


def test_a_failed_replacement_and_added_columns_survive(spark, tmp_path):
    fw = Framework.deployment(spark, str(tmp_path))
    fw.setup("2025-07-01T04:00:00Z")
    fw.warehouse.add_column(fw.control_name, "owner", "string")
    with pytest.raises(Exception, match="NULL in required column"):
        fw.warehouse.replace(fw.control_name, fw.control().selectExpr("* except (load_type)", "CAST(NULL AS STRING) AS load_type"))
    with pytest.raises(Exception, match="NULL in required column"):
        fw.warehouse.append(fw.runlog.starts, spark.createDataFrame([(1, None)], "log_id bigint, load_id bigint"))
    again = Framework.deployment(spark, str(tmp_path))
    assert again.control().count() == 2 and "owner" in again.control().columns
