"""Every job with a DuckDB statement beside its code matches it, on regular and odd data.

The billing queries are compared in test_billing.py; this covers the run-log,
control-table, profiling, source and setup jobs, through their entry points.
"""

from __future__ import annotations

import pytest

from billflow import jobs
from billflow.plans import reference_sql, reference_sql_names
from tests.sql_check import assert_same_rows
from tests.test_billing import BILLING_QUERIES

# Jobs whose entry point carries a different name than their statement.
ENTRY_POINTS = {"stage_snapshot": jobs.stage_snapshot_job}
NAMES = [n for n in reference_sql_names() if n not in BILLING_QUERIES]


def test_every_statement_has_a_job():
    for name in NAMES:
        assert name in ENTRY_POINTS or callable(getattr(jobs, name, None)), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    job = ENTRY_POINTS.get(name) or getattr(jobs, name)
    assert_same_rows(job(spark, str(root)), root, reference_sql(name))
