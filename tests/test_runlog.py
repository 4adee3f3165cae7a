"""Run-log reports, the event fold and the post-load checks, on built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F
from billflow.plans import runlog
from billflow.sources.declared import LOG_SCHEMA

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 6, 30, 12, tzinfo=UTC)


def _log(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in LOG_SCHEMA.names}
        d.update(r)
        full.append(tuple(d[c] for c in LOG_SCHEMA.names))
    return spark.createDataFrame(full, LOG_SCHEMA)


def _at(minutes_before: float) -> dt.datetime:
    return NOW - dt.timedelta(minutes=minutes_before)


def test_recent_failures_includes_the_bound(spark):
    log = _log(spark, [
        {"log_id": 1, "load_id": 1, "state": "FAILED", "started_at": _at(59)},
        {"log_id": 2, "load_id": 1, "state": "FAILED", "started_at": _at(60)},
        {"log_id": 3, "load_id": 1, "state": "FAILED", "started_at": _at(61)},
        {"log_id": 4, "load_id": 1, "state": "SUCCEEDED", "started_at": _at(1)},
        {"log_id": 5, "load_id": 2, "state": "FAILED", "started_at": _at(-30)},
    ])
    row = runlog.recent_failures(log, NOW).first()
    assert (row.failures, row.passed) == (2, False)
    # By default up to the latest start, half an hour after NOW.
    assert runlog.recent_failures(log).first().failures == 1
    assert tuple(runlog.recent_failures(log.limit(0)).first()) == (0, True)
    quiet = runlog.recent_failures(log.where("state <> 'FAILED'"), NOW).first()
    assert (quiet.failures, quiet.passed) == (0, True)


def test_run_summary_counts_restarts(spark):
    log = _log(spark, [
        {"log_id": 1, "load_id": 1, "run_id": "r1", "state": "FAILED", "started_at": _at(50),
         "ended_at": _at(49)},
        {"log_id": 2, "load_id": 1, "run_id": "r1", "state": "SUCCEEDED", "started_at": _at(40),
         "ended_at": _at(30), "rows_written": 7},
        {"log_id": 3, "load_id": 2, "run_id": "r1", "state": "STARTED", "started_at": _at(20)},
        {"log_id": 4, "load_id": 2, "run_id": None, "state": "SUCCEEDED", "started_at": _at(5),
         "ended_at": _at(4), "rows_written": None},
    ])
    got = {r.run_id: r for r in runlog.run_summary(log).collect()}
    r1 = got["r1"]
    assert (r1.total, r1.succeeded, r1.failed, r1.unfinished, r1.rows_written, r1.run_failed) \
        == (3, 1, 1, 1, 7, True)
    assert r1.last_ended_at == _at(30).replace(tzinfo=None)
    assert (got[None].rows_written, got[None].run_failed) == (0, False)


def test_latest_attempt_per_load_breaks_ties_by_log_id(spark):
    log = _log(spark, [
        {"log_id": 1, "load_id": 1, "state": "FAILED", "started_at": _at(10)},
        {"log_id": 2, "load_id": 1, "state": "SUCCEEDED", "started_at": _at(10)},
        {"log_id": 3, "load_id": 1, "state": "STARTED", "started_at": _at(20)},
    ])
    row = runlog.latest_attempt_per_load(log).first()
    assert (row.log_id, row.state) == (2, "SUCCEEDED")


def test_fold_restores_attempts_from_shuffled_events(spark):
    rows = []
    for i in range(1, 40):
        state = ["SUCCEEDED", "FAILED", "STARTED"][i % 3]
        start = _at(1000 - i) + dt.timedelta(microseconds=900000)
        end = None if state == "STARTED" else start + dt.timedelta(seconds=i, microseconds=200000)
        rows.append({"log_id": i, "load_id": i % 4, "run_id": f"r{i % 5}", "started_at": start,
                     "ended_at": end, "state": state,
                     "duration_seconds": None if end is None else float(
                         math.floor(end.timestamp()) - math.floor(start.timestamp())),
                     "rows_written": i if state == "SUCCEEDED" else None,
                     # made-up failure text for the test
                     "error": "boom 'x'" if state == "FAILED" else None})
    log = _log(spark, rows)
    starts = log.select(*runlog.START_FIELDS).orderBy(F.rand(3))
    ends = log.where("state <> 'STARTED'").select(*runlog.END_FIELDS).orderBy(F.rand(5))
    folded = runlog.fold_attempts(starts, ends)
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, log.collect()))


def test_duration_quantiles_within_rank_tolerance(spark):
    rng = random.Random(11)
    values = {"a": [float(rng.randint(1, 500)) for _ in range(997)], "b": [3.0, 1.0, 2.0]}
    rows = [{"log_id": i, "load_id": 1, "target_table": t, "state": "SUCCEEDED",
             "started_at": NOW, "duration_seconds": v}
            for i, (t, v) in enumerate((t, v) for t, vs in values.items() for v in vs)]
    rows.append({"log_id": 10**6, "load_id": 1, "target_table": "a", "state": "FAILED",
                 "started_at": NOW, "duration_seconds": 1e6})
    got = {r.target_table: r for r in runlog.approx_duration_quantiles(_log(spark, rows)).collect()}
    for table, vs in values.items():
        ordered = sorted(vs)
        n = len(ordered)
        assert got[table].n == n
        for q, value in ((0.5, got[table].p50), (0.95, got[table].p95)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert any(abs(r - target) <= slack for r in ranks), (table, q, value)


def test_load_duration_trend_against_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 3, 3, tzinfo=UTC)  # a Monday
    rows = []
    for i in range(300):
        state = rng.choice(["SUCCEEDED", "SUCCEEDED", "FAILED", "STARTED"])
        rows.append({"log_id": i, "load_id": 1, "target_table": rng.choice(["a", "b", None]),
                     "state": state, "started_at": base + dt.timedelta(hours=rng.randint(0, 500)),
                     "duration_seconds": float(rng.randint(1, 90)) if state != "STARTED" else None})
    got = {(r.target_table, r.week_start): r
           for r in runlog.load_duration_trend(_log(spark, rows)).collect()}
    groups = {}
    for r in rows:
        week = (r["started_at"] - dt.timedelta(days=r["started_at"].weekday())).date()
        groups.setdefault((r["target_table"], week), []).append(r)
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        g = got[key]
        ok = sorted(m["duration_seconds"] for m in members if m["state"] == "SUCCEEDED")
        failed = sum(m["state"] == "FAILED" for m in members)
        assert (g.attempts, g.failed) == (len(members), failed)
        assert g.failure_rate == failed / len(members)
        assert g.max_success_seconds == (ok[-1] if ok else None)
        if ok:
            target = math.ceil(0.5 * len(ok))
            ranks = [i + 1 for i, v in enumerate(ok) if v == g.p50_success_seconds]
            assert any(abs(r - target) <= 1 for r in ranks)


def test_an_end_event_without_a_state_keeps_its_fields(spark):
    log = _log(spark, [{"log_id": i, "load_id": 1, "started_at": _at(9)} for i in (1, 2)])
    ends = _log(spark, [{"log_id": 1, "load_id": 1, "started_at": _at(9), "ended_at": _at(8), "state": None, "rows_read": 5}])
    folded = runlog.fold_attempts(log.select(*runlog.START_FIELDS), ends.select(*runlog.END_FIELDS)).orderBy("log_id").collect()
    assert [(r.state, r.rows_read, r.duration_seconds) for r in folded] == [(None, 5, 60.0), ("STARTED", None, None)]
