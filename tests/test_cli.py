"""Command-line options of the job runner."""

from __future__ import annotations

import pytest

from billflow import jobs


def test_options_take_the_type_of_the_default():
    kwargs = jobs._job_kwargs(jobs.daily_billing_load,
                              ["--run_id", "r1", "--from_raw", "true", "--job_name", "x"])
    assert kwargs == {"run_id": "r1", "from_raw": True, "job_name": "x"}
    assert jobs._job_kwargs(jobs.review_deviation, ["--tolerance", "0.25"]) == {"tolerance": 0.25}
    assert jobs._job_kwargs(jobs.recent_attempts, ["--n", "3"]) == {"n": 3}


def test_unknown_option_and_usage_errors():
    with pytest.raises(SystemExit):
        jobs._job_kwargs(jobs.peer_average, ["--nope", "1"])
    assert jobs.main(["not_a_job", "/tmp"]) == 2
    assert jobs.main(["peer_average"]) == 2
