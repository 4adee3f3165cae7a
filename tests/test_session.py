"""Session settings and workspace folders."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from billflow.session import (REQUIRED_CONF, apply_required_conf, fresh_workspace, shared_dir,
                              workspace_tag)


def test_required_settings_are_applied(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    apply_required_conf(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value


def test_workspaces_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = fresh_workspace(spark, "job"), fresh_workspace(spark, "job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)
    assert workspace_tag(first) != workspace_tag(second)
    assert workspace_tag(first).startswith("ws_") and workspace_tag(first).endswith("_")


def test_launch_settings_decide_where_jobs_run():
    """A session built in a fresh process keeps the master and shuffle width of its launch."""
    code = ("from billflow.session import build_session; s = build_session(); "
            "print(s.conf.get('spark.master'), s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=2000 pyspark-shell",
                        "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.split()[-2:] == ["local[2]", "2000"], done.stderr[-800:]
