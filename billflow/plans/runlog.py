"""Reports over the run log: one row per load attempt.

States are ``STARTED`` (still running, or left behind by a crash), ``SUCCEEDED``
and ``FAILED``. A restarted run repeats loads under the same ``run_id``; every
attempt counts. All reports are aggregations with map-side partial
aggregation, so a run or load with a very large number of attempts does not
concentrate rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions.text import LOG_ERROR_CHARS, SUMMARY_ERROR_CHARS, truncate_text
from billflow.functions.timing import elapsed_seconds, lookback
from billflow.operators.changes import with_previous
from billflow.operators.quality import recent_failure_count

STARTED, SUCCEEDED, FAILED = "STARTED", "SUCCEEDED", "FAILED"

START_FIELDS = ["log_id", "load_id", "target_table", "query_key", "run_id", "started_at",
                "run_by"]
END_FIELDS = ["log_id", "ended_at", "state", "rows_read", "rows_written", "staged_path",
              "error"]
LOG_COLUMNS = ["log_id", "load_id", "target_table", "query_key", "run_id", "started_at",
               "ended_at", "duration_seconds", "state", "rows_read", "rows_written",
               "staged_path", "error", "run_by"]


def _is(state: str):
    return F.col("state") == state


def latest_attempt_id(log: DataFrame) -> DataFrame:
    """Per (load_id, run_id): the largest log_id and the number of attempts."""
    return (log.groupBy("load_id", "run_id")
            .agg(F.max("log_id").alias("log_id"), F.count(F.lit(1)).alias("attempts")))


def run_summary(log: DataFrame) -> DataFrame:
    """Per run_id: attempt counts by state, rows written and whether the run failed."""
    return (log.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(_is(SUCCEEDED)).alias("succeeded"),
                 F.count_if(_is(FAILED)).alias("failed"),
                 F.count_if(_is(STARTED)).alias("unfinished"),
                 F.coalesce(F.sum(F.when(_is(SUCCEEDED), F.col("rows_written"))),
                            F.lit(0)).cast("bigint").alias("rows_written"),
                 F.min("started_at").alias("first_started_at"),
                 F.max("ended_at").alias("last_ended_at"))
            .withColumn("run_failed", F.col("failed") > 0))


def recent_attempts(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently started attempts, ties by highest log_id, numbered 1..n."""
    order = [F.col("started_at").desc(), F.col("log_id").desc()]
    top = log.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("ordinal"),
                      "log_id", "target_table", "query_key", "state", "duration_seconds",
                      "rows_written", "started_at")


def recent_failures(log: DataFrame, now: dt.datetime | str | None = None,
                    window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """FAILED attempts started from ``window`` before ``now`` up to ``now``, both included.

    ``now`` defaults to the latest start in the log, as right after a load.
    """
    if now is None:
        latest = log.agg(F.date_format(F.max("started_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]
        now = latest or dt.datetime.now(dt.timezone.utc)
    return recent_failure_count(log, now, window, until_now=True)


def error_excerpts(log: DataFrame) -> DataFrame:
    """Failure messages cut to the log (4,000) and summary (300) lengths."""
    return (log.where(F.col("error").isNotNull())
            .select("log_id",
                    truncate_text(F.col("error"), LOG_ERROR_CHARS).alias("log_excerpt"),
                    truncate_text(F.col("error"), SUMMARY_ERROR_CHARS).alias("summary_excerpt"),
                    F.length("error").alias("error_length")))


def load_attempt_history(log: DataFrame, control: DataFrame) -> DataFrame:
    """Per control row: attempts by outcome, last success and mean successful duration."""
    per_load = (log.groupBy("load_id")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.count_if(_is(SUCCEEDED)).alias("succeeded"),
                     F.count_if(_is(FAILED)).alias("failed"),
                     F.count_if(_is(STARTED)).alias("unfinished"),
                     F.max(F.when(_is(SUCCEEDED), F.col("started_at"))).alias("last_success_at"),
                     F.avg(F.when(_is(SUCCEEDED), F.col("duration_seconds")))
                     .alias("avg_success_seconds"),
                     F.max("rows_written").alias("max_rows_written")))
    counts = ["attempts", "succeeded", "failed", "unfinished"]
    return (control.select("load_id", "target_table")
            .join(per_load, "load_id", "left")
            .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts})
            .select("load_id", "target_table", *counts, "last_success_at",
                    "avg_success_seconds", "max_rows_written"))


def stale_started_attempts(log: DataFrame, now: dt.datetime | str,
                           age: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Attempts still STARTED, with no end, that began more than ``age`` before ``now``."""
    return (log.where(_is(STARTED) & F.col("ended_at").isNull()
                      & (F.col("started_at") < lookback(now, age)))
            .select("log_id", "load_id", "run_id", "target_table", "started_at"))


def latest_attempt_per_load(log: DataFrame) -> DataFrame:
    """Per load_id: the attempt with the latest started_at, ties to the highest log_id.

    A ``max`` over a struct led by the ordering fields: a partial aggregate,
    unlike a window, so a load with very many attempts stays spread out.
    """
    latest = F.max(F.struct("started_at", "log_id", "run_id", "state", "ended_at",
                            "rows_written")).alias("a")
    return (log.groupBy("load_id").agg(latest)
            .select("load_id", "a.log_id", "a.run_id", "a.state", "a.started_at",
                    "a.ended_at", "a.rows_written"))


def approx_duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per target_table: exact count and approximate p50 and p95 of successful durations.

    ``percentile_approx`` keeps a mergeable sketch per group, so groups of any
    size are summarised without sorting them; the rank error is at most
    ``n / accuracy``.
    """
    quantiles = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (log.where(_is(SUCCEEDED) & F.col("duration_seconds").isNotNull())
            .groupBy("target_table")
            .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
            .select("target_table", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def fold_attempts(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per start event with its end event's fields attached.

    Events may arrive in any order; when an attempt has several end events the
    one with the latest ``ended_at`` wins (an end event without a time still
    closes the attempt, and so does one without a state, which stays NULL). Without an
    end the state is STARTED and the end fields are NULL. ``duration_seconds`` is whole seconds of ``ended_at`` minus whole
    seconds of ``started_at``.
    """
    fields = [c for c in END_FIELDS if c not in ("log_id", "ended_at")]
    last_end = (ends.groupBy("log_id")
                .agg(F.max(F.struct("ended_at", *fields)).alias("e"))
                .select("log_id", "e.*", F.lit(True).alias("closed")))
    return (starts.join(last_end, "log_id", "left")
            .withColumn("state", F.when(F.col("closed"), F.col("state")).otherwise(STARTED))
            .withColumn("duration_seconds", elapsed_seconds(F.col("started_at"),
                                                            F.col("ended_at")))
            .select(*LOG_COLUMNS))


def load_duration_trend(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per target_table and UTC week of started_at: attempts, failures and durations.

    ``week_start`` is the Monday the week begins; ``failure_rate`` is failed
    over all attempts; ``p50_success_seconds`` (approximate, rank error at most
    ``n / accuracy``) and ``max_success_seconds`` cover successful attempts.
    Loads that slow down or start failing show up week over week.
    """
    succeeded = _is(SUCCEEDED)
    return (log.groupBy("target_table",
                        F.to_date(F.date_trunc("week", "started_at")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(_is(FAILED)).alias("failed"),
                 F.percentile_approx(F.when(succeeded, F.col("duration_seconds")), 0.5,
                                     accuracy).alias("p50_success_seconds"),
                 F.max(F.when(succeeded, F.col("duration_seconds")))
                 .alias("max_success_seconds"))
            .select("target_table", "week_start", "attempts", "failed",
                    (F.col("failed") / F.col("attempts")).alias("failure_rate"),
                    "p50_success_seconds", "max_success_seconds"))


def load_rows_trend(log: DataFrame) -> DataFrame:
    """Rows written by each successful load beside those of the load before it.

    Loads are told apart by ``load_id``. ``change_ratio`` is the change over the previous
    rows: -0.25 means a quarter fewer. NULL for a load's first success, the ratio also after
    an empty one.
    """
    rows = (log.where(_is(SUCCEEDED) & F.col("rows_written").isNotNull())
            .select("log_id", "load_id", "target_table", "run_id", "started_at", "rows_written"))
    rows = with_previous(rows, "load_id", ["started_at", "log_id"], "rows_written", "previous_rows", F.to_date("started_at"))
    change = F.col("rows_written") - F.col("previous_rows")
    return rows.withColumns({"change": change, "change_ratio": F.when(F.col("previous_rows") != 0, change / F.col("previous_rows"))})
