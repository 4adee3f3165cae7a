"""Raw copies: every source row kept, and the review facts joined without a shuffle."""

from __future__ import annotations

import contextlib
import io

import datetime as dt
import re

from billflow.loads.framework import Framework
from billflow.plans import billing
from billflow.session import fresh_workspace, workspace_tag
from billflow.sources.declared import SOURCE_SCHEMAS
from billflow.sources.tables import SourceTables

NOW = dt.datetime(2025, 6, 30, 12, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_loads_never_read_a_copy_that_failed(spark, data_dir, tmp_path):
    """The reviews extract lacks a declared column that the billing queries do not need."""
    sources = SourceTables.parquet(spark, str(data_dir / "sf0.001"))
    broken = SourceTables.of(spark, **{name: sources[name] for name in SOURCE_SCHEMAS if name != "reviews"},
                             reviews=sources.reviews.drop("reviewed_at"))
    workspace = fresh_workspace(spark, "test-failed-copy")
    fw = Framework(spark, workspace, "c", "s", workspace_tag(workspace))
    good = fw.run_daily(sources, "run-1", NOW)
    kept = {key: fw.warehouse.read(fw.target(key)).count() for key in ("peer_average_q", "prior_period_average_q")}
    outcomes = fw.run_daily(broken, "run-2", NOW, from_raw=True, buckets=4)
    assert {o.state for o in good} == {"SUCCEEDED"} and {o.state for o in outcomes} == {"FAILED"}
    assert all("raw copy of reviews failed" in o.error for o in outcomes)
    assert kept == {key: fw.warehouse.read(fw.target(key)).count() for key in kept} and min(kept.values()) > 0
