"""Plan checks: the billing queries stay JVM-side, prune columns and avoid pair joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from billflow.plans import billing, profiling
from billflow.sources.tables import SourceTables


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["peer_average", "prior_period_average",
                                  "review_consumption_comparison", "dropped_reviews"])
def test_no_python_udf_or_pair_join(spark, data_dir, name):
    df = getattr(billing, name)(SourceTables.parquet(spark, str(data_dir / "sf0.01")))
    plan = _plan(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_scans_read_only_needed_columns(spark, data_dir):
    df = billing.peer_average(SourceTables.parquet(spark, str(data_dir / "sf0.01")))
    plan = _plan(df)
    assert "comment" not in plan and "address_text" not in plan and "registered_at" not in plan
    assert "EqualTo(status_id,5)" in plan and "EqualTo(activity_id,102010)" in plan


def test_approx_services_close_to_exact(spark, data_dir):
    from pyspark.sql import functions as F
    t = SourceTables.parquet(spark, str(data_dir / "sf0.01"))
    approx = {r.usage_type: (r.approx_services, r.reviews)
              for r in profiling.approx_reviewed_services(t).collect()}
    exact = {r.usage_type: (r.n, r.reviews) for r in billing.open_reviews(t).groupBy("usage_type")
             .agg(F.count_distinct("service_id").alias("n"),
                  F.count(F.lit(1)).alias("reviews")).collect()}
    assert approx.keys() == exact.keys()
    for key, (estimate, reviews) in approx.items():
        n, exact_reviews = exact[key]
        assert reviews == exact_reviews
        assert estimate == n if n < 100 else abs(estimate - n) <= 0.05 * n


@pytest.mark.parametrize("name, tables", [("prior_period_average", 6), ("review_consumption_comparison", 10),
                                          ("review_deviation_by_location", 10)])
def test_every_table_is_scanned_once(spark, data_dir, name, tables):
    df = getattr(billing, name)(SourceTables.parquet(spark, str(data_dir / "sf0.01")))
    assert _plan(df).count("FileScan parquet") == tables
