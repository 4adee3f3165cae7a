"""Entry points: one function per job, each taking ``(spark, root)``.

``root`` is the folder holding the extracts of the billing source tables, the
control table and the run log, one Parquet file per table. Jobs that write
(loads, setup, control maintenance) work in a fresh workspace folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``): the control
table and the run log found under ``root`` are attached read-only, and every
write goes to new folders in the workspace. Each function returns a DataFrame.

Run one from the command line with
``python -m billflow.jobs <job> <root> [--<parameter> <value> ...]``; it prints
the result and exits with 1 when a load failed or a check did not pass.
"""

from __future__ import annotations

import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.functions.timing import utc_instant
from billflow.loads.framework import Framework, runs_report
from billflow.loads.incremental import CURRENT_USAGE, CURRENT_USAGE_SCHEMA, update_current_usage
from billflow.loads.raw import snapshot_sources
from billflow.loads.registry import TARGETS, default_registry
from billflow.loads.runner import (LoadBatchFailed, job_loads, outcomes_frame, raise_for_failures,
                                    restart_job, run_load)
from billflow.loads.warehouse import TableName
from billflow.operators.conform import add_audit_columns, conform_schema
from billflow.plans import billing, control as ctl, profiling, runlog, usage
from billflow.session import apply_required_conf, fresh_workspace, workspace_tag
from billflow.sources.jdbc import ParquetSource, RangeSplit
from billflow.sources.staging import read_snapshot, snapshot_path, stage_snapshot
from billflow.sources.tables import SourceTables

# Default instants of the log reports, so that their results are reproducible.
VALIDATION_NOW = "2025-06-30T12:00:00Z"
STALE_ATTEMPTS_NOW = "2025-12-31T23:59:59Z"
# Default instant of the backlog report: the end of the extracts' last year.
BACKLOG_NOW = "2025-12-31T23:59:59Z"
RUN_BY = "billflow"

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, root: str) -> SourceTables:
    apply_required_conf(spark)
    return SourceTables.parquet(spark, root)


def _now(now: dt.datetime | str | None) -> dt.datetime:
    return utc_instant(now) if now is not None else dt.datetime.now(dt.timezone.utc)


def _run_id(now: dt.datetime) -> str:
    return f"manual_{now:%Y%m%d%H%M%S}"


def _framework(spark: SparkSession, root: str, label: str,
               catalog: str = ctl.DEFAULT_CATALOG, schema: str = ctl.DEFAULT_SCHEMA) -> Framework:
    """A framework in a fresh workspace with the control table and log under ``root``."""
    apply_required_conf(spark)
    workspace = fresh_workspace(spark, label)
    fw = Framework(spark, workspace, catalog, schema, database_prefix=workspace_tag(workspace))
    fw.attach_existing(f"{root.rstrip('/')}/load_control.parquet",
                       f"{root.rstrip('/')}/load_log.parquet")
    return fw


# billing queries
def peer_average(spark: SparkSession, root: str) -> DataFrame:
    """Peer-group average usage per service for every open review, in the month its period is attributed to."""
    return billing.peer_average(_tables(spark, root))


def prior_period_average(spark: SparkSession, root: str) -> DataFrame:
    """The service's stored average for the billing cycle's previous period, for every open review."""
    return billing.prior_period_average(_tables(spark, root))


def open_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews both billing queries start from, with their service attributes."""
    return billing.open_reviews(_tables(spark, root))


def review_attribution_month(spark: SparkSession, root: str) -> DataFrame:
    """Each open review with its period dates and attributed month, to explain peer matches."""
    return billing.review_attribution_month(_tables(spark, root))


def review_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each open review with the address and location its peer group is taken from."""
    return billing.review_locations(_tables(spark, root))


def previous_period(spark: SparkSession, root: str) -> DataFrame:
    """Every consumption period with the previous billed period of its cycle."""
    return billing.previous_period(_tables(spark, root))


def shifted_month_peer_average(spark: SparkSession, root: str) -> DataFrame:
    """peer_average matched against peer totals two months before the attributed month."""
    return billing.shifted_month_peer_average(_tables(spark, root))


def review_consumption_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each open review with its peer average and prior-period average side by side; missing lookups stay NULL."""
    return billing.review_consumption_comparison(_tables(spark, root))


def dropped_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Open reviews that get no peer average, with the first lookup that fails."""
    return billing.dropped_reviews(_tables(spark, root))


def duplicate_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows of the peer_average result and how many copies each has."""
    return billing.duplicate_review_rows(_tables(spark, root))


def period_attribution_month(spark: SparkSession, root: str) -> DataFrame:
    """Every consumption period with the day numbers that decide its month, and the month."""
    return billing.period_attribution_month(_tables(spark, root))


def period_shifted_month(spark: SparkSession, root: str) -> DataFrame:
    """Every consumption period's attributed month and the month two months earlier."""
    return billing.period_shifted_month(_tables(spark, root))


def peer_group_average(spark: SparkSession, root: str) -> DataFrame:
    """Average usage per service of every stored peer-group month."""
    return billing.peer_group_average(_tables(spark, root))


def review_deviation(spark: SparkSession, root: str, tolerance: float = 0.5) -> DataFrame:
    """Open reviews whose prior-period average departs from the peer average."""
    return billing.review_deviation(_tables(spark, root), tolerance)


def peer_group_drift(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each peer group's stored average per service."""
    return billing.peer_group_drift(_tables(spark, root))


def review_backlog_age(spark: SparkSession, root: str,
                       now: dt.datetime | str = BACKLOG_NOW) -> DataFrame:
    """Open reviews per location, category and age of their order at ``now``."""
    return billing.review_backlog_age(_tables(spark, root), now)


def review_deviation_by_location(spark: SparkSession, root: str,
                                 tolerance: float = 0.5) -> DataFrame:
    """Per location and month, the share of compared readings that are high or low."""
    return billing.review_deviation_by_location(_tables(spark, root), tolerance)


def stale_peer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Peer groups whose stored totals stop before the months their open reviews need."""
    return billing.stale_peer_totals(_tables(spark, root))


# profiling
def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, NULL and repeated keys, and dangling references of the ten source tables."""
    return profiling.source_quality_report(_tables(spark, root))


def history_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Stored history keys with several rows or conflicting values."""
    return profiling.history_key_conflicts(_tables(spark, root))


def approx_reviewed_services(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct services under open review per usage type, with exact review counts."""
    return profiling.approx_reviewed_services(_tables(spark, root))


# run-log reports
def _log(spark: SparkSession, root: str) -> DataFrame:
    return _tables(spark, root).load_log


def latest_attempt_id(spark: SparkSession, root: str) -> DataFrame:
    """The latest attempt id and attempt count of every load and run."""
    return runlog.latest_attempt_id(_log(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: attempts by outcome, rows written, and whether the run failed."""
    return runlog.run_summary(_log(spark, root))


def recent_attempts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most recently started load attempts with their outcome."""
    return runlog.recent_attempts(_log(spark, root), n)


def recent_failures(spark: SparkSession, root: str, now: dt.datetime | str | None = None,
                    window: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Failed attempts started within ``window`` before ``now`` (default: the latest start in
    the log), and whether the check passes."""
    return runlog.recent_failures(_log(spark, root), now, window)


def error_excerpts(spark: SparkSession, root: str) -> DataFrame:
    """Failure messages cut to the lengths kept in the log (4,000) and in the summary (300)."""
    return runlog.error_excerpts(_log(spark, root))


def load_attempt_history(spark: SparkSession, root: str) -> DataFrame:
    """Per configured load: attempts by outcome, last success and mean successful duration."""
    t = _tables(spark, root)
    return runlog.load_attempt_history(t.load_log, t.load_control)


def stale_started_attempts(spark: SparkSession, root: str,
                           now: dt.datetime | str = STALE_ATTEMPTS_NOW,
                           age: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Attempts left STARTED longer than ``age`` before ``now``, which a restart treats as unfinished."""
    return runlog.stale_started_attempts(_log(spark, root), now, age)


def latest_attempt_per_load(spark: SparkSession, root: str) -> DataFrame:
    """Each load's most recently started attempt: the current status board."""
    return runlog.latest_attempt_per_load(_log(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of successful durations per target."""
    return runlog.approx_duration_quantiles(_log(spark, root))


def load_duration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly attempts, failures and successful durations per target."""
    return runlog.load_duration_trend(_log(spark, root))


def load_rows_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows written by successive successful loads, to catch loads that silently shrink."""
    return runlog.load_rows_trend(_log(spark, root))


# usage history
def rebuilt_peer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Peer-group totals rebuilt from the usage history, also for groups that are not stored."""
    return usage.rebuilt_peer_totals(_tables(spark, root))


def review_case_file(spark: SparkSession, root: str) -> DataFrame:
    """Address, product status, comments and stored usage for every open review."""
    return usage.review_case_file(_tables(spark, root))


def unreviewed_usage_jumps(spark: SparkSession, root: str, factor: int = 2) -> DataFrame:
    """Stored usage that jumped against the previous period but was never put under review."""
    return usage.unreviewed_usage_jumps(_tables(spark, root), factor)


# control table
def control_not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Control rows with NULL in a required column; any row means a write would be refused."""
    return ctl.control_not_null_check(_tables(spark, root).load_control)


def assign_load_ids(spark: SparkSession, root: str,
                    target_tables: tuple[str, ...] = ("peer_average_v2",
                                                      "prior_period_average_v2")) -> DataFrame:
    """New load ids for ``target_tables``, above every existing id and rising in list order."""
    return ctl.assign_load_ids(_tables(spark, root).load_control, list(target_tables))


def control_insert_missing(spark: SparkSession, root: str, now: dt.datetime | str | None = None,
                           catalog: str = ctl.DEFAULT_CATALOG,
                           schema: str = ctl.DEFAULT_SCHEMA) -> DataFrame:
    """The control table after inserting the seed loads that are missing; existing rows stay as they are."""
    seeds = ctl.seed_rows(spark, catalog, schema)
    merged = ctl.insert_missing_seeds(_tables(spark, root).load_control, seeds, _now(now))
    return merged.select(*ctl.CONTROL_OUTPUT_COLUMNS)


def control_upsert(spark: SparkSession, root: str, now: dt.datetime | str | None = None,
                   catalog: str = ctl.DEFAULT_CATALOG,
                   schema: str = ctl.DEFAULT_SCHEMA) -> DataFrame:
    """The control table after upserting the seed loads: matched rows take the seed settings."""
    seeds = ctl.seed_rows(spark, catalog, schema)
    merged = ctl.upsert_seeds(_tables(spark, root).load_control, seeds, _now(now))
    return merged.select(*ctl.CONTROL_OUTPUT_COLUMNS)


def control_job_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The owning job of every control row after assigning jobs by target name."""
    filled = ctl.backfill_job_names(_tables(spark, root).load_control,
                                    ctl.DEFAULT_JOB_ASSIGNMENTS)
    return filled.select("load_id", "job_name")


def add_control_column(spark: SparkSession, root: str, column: str = "job_name",
                       data_type: str = "string") -> DataFrame:
    """The control table's columns after adding ``column`` if it is absent."""
    from billflow.operators.merge import add_column
    return ctl.control_columns(add_column(_tables(spark, root).load_control, column, data_type))


def active_loads(spark: SparkSession, root: str, job_name: str = ctl.BILLING_JOB) -> DataFrame:
    """The job's active loads in execution order."""
    return ctl.active_loads(_tables(spark, root).load_control, job_name)


# framework setup and maintenance
def framework_setup(spark: SparkSession, root: str, now: dt.datetime | str | None = None,
                    catalog: str = ctl.DEFAULT_CATALOG,
                    schema: str = ctl.DEFAULT_SCHEMA) -> DataFrame:
    """Create missing framework tables, insert missing seed loads, verify; the control table afterwards."""
    fw = _framework(spark, root, "setup", catalog, schema)
    return fw.setup(_now(now)).select(*ctl.CONTROL_OUTPUT_COLUMNS)


def setup_check(spark: SparkSession, root: str, job_name: str = ctl.BILLING_JOB) -> DataFrame:
    """Whether the framework tables exist and the job has a control row."""
    fw = _framework(spark, root, "setup-check")
    fw.ensure_tables()
    return fw.setup_report(job_name)


def control_reseed(spark: SparkSession, root: str, now: dt.datetime | str | None = None,
                   catalog: str = ctl.DEFAULT_CATALOG,
                   schema: str = ctl.DEFAULT_SCHEMA) -> DataFrame:
    """Manual maintenance: add job_name if absent, backfill jobs, upsert the seed loads."""
    fw = _framework(spark, root, "reseed", catalog, schema)
    columns = [c for c in ctl.CONTROL_OUTPUT_COLUMNS if c != "created_at"]
    return fw.reseed(_now(now)).select(*columns)


# loads
def _load_target(spark: SparkSession, root: str, query_key: str, label: str,
                 now: dt.datetime | str | None = None, run_id: str | None = None,
                 queries: dict | None = None) -> tuple[Framework, DataFrame]:
    """Set up a workspace, run the load of ``query_key`` for the default target.

    A failed load raises ``LoadBatchFailed``.
    """
    instant = _now(now)
    fw = _framework(spark, root, label)
    fw.setup(instant)
    target = fw.target(query_key)
    rows = [r for r in job_loads(fw.control(), ctl.BILLING_JOB)
            if r["query_key"] == query_key
            and (r["target_catalog"], r["target_schema"], r["target_table"])
            == (target.catalog, target.schema, target.table)]
    row = rows[0] if rows else {
        "load_id": 0, "target_catalog": target.catalog, "target_schema": target.schema,
        "target_table": target.table, "load_type": ctl.FULL_OVERWRITE, "query_key": query_key}
    ctx = fw.context(_tables(spark, root), run_id or _run_id(instant), RUN_BY,
                     clock=lambda: instant)
    if queries is not None:
        ctx.queries = queries
    raise_for_failures([run_load(ctx, row)])
    return fw, fw.warehouse.read(target)


def peer_average_load(spark: SparkSession, root: str, now: dt.datetime | str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Load the peer_average target and return its content afterwards."""
    return _load_target(spark, root, "peer_average_q", "peer-load", now, run_id)[1]


def prior_period_average_load(spark: SparkSession, root: str,
                              now: dt.datetime | str | None = None,
                              run_id: str | None = None) -> DataFrame:
    """Load the prior_period_average target and return its content afterwards."""
    return _load_target(spark, root, "prior_period_average_q", "prior-load", now, run_id)[1]


def empty_extract_load(spark: SparkSession, root: str, now: dt.datetime | str | None = None,
                       open_status: int = 99) -> DataFrame:
    """The peer_average load with an open status no order has: an empty, typed target."""
    queries = default_registry()
    queries["peer_average_q"] = lambda t: billing.peer_average(t, open_status=open_status)
    return _load_target(spark, root, "peer_average_q", "empty-load", now, queries=queries)[1]


def target_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of a freshly loaded peer_average target."""
    return peer_average_load(spark, root).limit(n)


def daily_billing_load(spark: SparkSession, root: str, job_name: str = ctl.BILLING_JOB,
                       run_id: str | None = None, run_by: str = RUN_BY,
                       now: dt.datetime | str | None = None, from_raw: bool = False) -> DataFrame:
    """Refresh every active load of the job; per-load outcomes.

    With ``from_raw`` the sources are first copied into the raw tables (the
    snapshot job) and the billing loads read those copies, whose reviews and
    activities join without a shuffle. The command-line run fails after the
    batch when any load failed.
    """
    instant = _now(now)
    fw = _framework(spark, root, "daily")
    outcomes = fw.run_daily(_tables(spark, root), run_id or _run_id(instant), instant,
                            job_name, run_by, clock=lambda: _now(now), from_raw=from_raw)
    return outcomes_frame(spark, outcomes)


def deployed_daily_run(spark: SparkSession, root: str, deployment: str, run_id: str | None = None,
                       job_name: str = ctl.BILLING_JOB, run_by: str = RUN_BY, now: dt.datetime | str | None = None,
                       catalog: str = ctl.DEFAULT_CATALOG, schema: str = ctl.DEFAULT_SCHEMA) -> DataFrame:
    """One scheduled run of the daily job in the lasting deployment at ``deployment``.

    A new deployment starts with the control table and the run log under ``root``. What
    is missing is set up, then the job's loads run; per-load outcomes. Raises
    ``LoadBatchFailed`` after all loads if any of them failed.
    """
    apply_required_conf(spark)
    instant = _now(now)
    fw = Framework.deployment(spark, deployment, catalog, schema)
    if not fw.warehouse.exists(fw.control_name):
        fw.attach_existing(f"{root.rstrip('/')}/load_control.parquet", f"{root.rstrip('/')}/load_log.parquet")
    outcomes = fw.run_daily(_tables(spark, root), run_id or _run_id(instant), instant, job_name, run_by, clock=lambda: _now(now))
    raise_for_failures(outcomes)
    return outcomes_frame(spark, outcomes)


def standing_daily_job(spark: SparkSession, root: str, deployment: str | None = None, run_ids: tuple[str, ...] = ("day_1", "day_2"),
                       job_name: str = ctl.BILLING_JOB, now: dt.datetime | str | None = None,
                       catalog: str = ctl.DEFAULT_CATALOG, schema: str = ctl.DEFAULT_SCHEMA) -> DataFrame:
    """Successive scheduled runs on lasting tables, and what they left behind.

    Every run opens the deployment anew and knows nothing but its folder. Returns, read from
    the deployment afterwards, one row per run and active load: the logged outcome and how
    many rows of the target carry the run's id.
    """
    deployment = deployment or fresh_workspace(spark, "deployment")
    for run_id in run_ids:
        try:
            deployed_daily_run(spark, root, deployment, run_id, job_name, now=now, catalog=catalog, schema=schema)
        except LoadBatchFailed as exc:
            log.warning("run %s: %s", run_id, exc)  # the next day's run starts all the same
    return runs_report(Framework.deployment(spark, deployment, catalog, schema), list(run_ids), job_name)


def incremental_history_load(spark: SparkSession, root: str, deployment: str | None = None, newer_by: str = "recorded_at",
                             now: dt.datetime | str | None = None) -> DataFrame:
    """The current usage averages after merging the usage history year by year, oldest first.

    Every year is a run of its own that finds the lasting table as the one before left it and
    takes only newer rows. Running again on the same ``deployment`` merges what was recorded
    since. Stops at the first run that fails; the next call resumes there.
    """
    deployment, sources, instant = deployment or fresh_workspace(spark, "usage"), _tables(spark, root), _now(now)
    years = sorted(r[0] for r in sources.usage_history.select(F.year(newer_by)).distinct().collect() if r[0] is not None)
    fw = Framework.deployment(spark, deployment)
    for year in years:
        until = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
        raise_for_failures([update_current_usage(fw, sources, f"usage_{year}", instant, newer_by, until, RUN_BY)])
    fw.warehouse.ensure_table(TableName(fw.catalog, fw.schema, CURRENT_USAGE), CURRENT_USAGE_SCHEMA)
    return fw.warehouse.read(TableName(fw.catalog, fw.schema, CURRENT_USAGE))


def batch_restart(spark: SparkSession, root: str, job_name: str = ctl.BILLING_JOB,
                  run_id: str | None = None, now: dt.datetime | str | None = None) -> DataFrame:
    """Rerun the loads of a run that did not succeed in it (default: the job's latest run)."""
    fw = _framework(spark, root, "restart")
    fw.setup(_now(now))
    loads = job_loads(fw.control(), job_name)
    fw.ensure_targets_for(loads)
    if run_id is None:
        ids = [r["load_id"] for r in loads]
        latest = (fw.runlog.attempts().where(F.col("load_id").isin(ids))
                  .orderBy(F.col("started_at").desc(), F.col("log_id").desc()).first())
        run_id = latest["run_id"] if latest else _run_id(_now(now))
    ctx = fw.context(_tables(spark, root), run_id, RUN_BY, clock=lambda: _now(now))
    rows = [(row["load_id"], row["target_table"], previous, outcome.state)
            for row, previous, outcome in restart_job(ctx, fw.control(), job_name)]
    return spark.createDataFrame(
        rows, "load_id bigint, target_table string, previous_state string, state string")


def source_snapshot_load(spark: SparkSession, root: str, run_id: str | None = None,
                         now: dt.datetime | str | None = None, buckets: int | None = None) -> DataFrame:
    """Raw copies of the ten source tables, each staged per run and replaced atomically.

    The copies are loads of the ``source_snapshots`` job (see
    ``billflow.loads.raw``); reviews and activities are bucketed alike so the
    billing queries can join their copies without a shuffle.
    """
    instant = _now(now)
    fw = _framework(spark, root, "raw")
    fw.ensure_tables()
    outcomes = snapshot_sources(fw, _tables(spark, root), run_id or _run_id(instant), instant,
                                clock=lambda: _now(now), buckets=buckets, run_by=RUN_BY)
    results = [(o.target_table[:-len("_raw")], o.rows_read, o.rows_written, o.state)
               for o in outcomes]
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, rows_written bigint, state string")


def post_load_validation(spark: SparkSession, root: str,
                         now: dt.datetime | str = VALIDATION_NOW) -> DataFrame:
    """Load both targets, then report the post-load checks."""
    instant = _now(now)
    fw = _framework(spark, root, "validate")
    fw.setup(instant)
    ctx = fw.context(_tables(spark, root), _run_id(instant), RUN_BY, clock=lambda: instant)
    for row in job_loads(fw.control(), ctl.BILLING_JOB):
        if row["query_key"] in TARGETS and fw.target(row["query_key"]) == TableName(
                row["target_catalog"], row["target_schema"], row["target_table"]):
            run_load(ctx, row)
    return fw.validate(instant)


# staging and conforming
def stage_snapshot_job(spark: SparkSession, root: str, run_id: str = "manual_snapshot",
                       target: str = "billing_prod.invoicing.prior_period_average") -> DataFrame:
    """prior_period_average staged for ``target`` and ``run_id``, read back."""
    result = billing.prior_period_average(_tables(spark, root))
    name = TableName.parse(target)
    path = snapshot_path(f"{fresh_workspace(spark, 'stage')}/staging", name.catalog,
                         name.schema, name.table, run_id)
    stage_snapshot(result, path)
    return read_snapshot(spark, path, result.schema)


CONFORM_TARGET = T.StructType([
    T.StructField("usage_type", T.IntegerType()), T.StructField("period_id", T.LongType()),
    T.StructField("service_id", T.LongType()),
    T.StructField("_ingestion_timestamp", T.TimestampType()),
    T.StructField("_run_id", T.StringType())])


def conform_to_target(spark: SparkSession, root: str, run_id: str = "manual_conform",
                      now: dt.datetime | str | None = None) -> DataFrame:
    """open_reviews shaped to a narrower target schema with audit columns."""
    rows = billing.open_reviews(_tables(spark, root))
    return conform_schema(add_audit_columns(rows, run_id, _now(now)), CONFORM_TARGET)


def partitioned_source_read(spark: SparkSession, root: str,
                            split: RangeSplit = RangeSplit("order_activity_id", 0, 10**12, 8)
                            ) -> DataFrame:
    """order_activities read with its declared schema through the source reader."""
    apply_required_conf(spark)
    return ParquetSource(spark, root).read("order_activities", split)


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: fn for name, fn in list(globals().items())
    if inspect.isfunction(fn) and fn.__module__ == __name__ and not name.startswith("_")}


def _job_kwargs(fn: Callable, options: list[str]) -> dict:
    """``--name value`` pairs as keyword arguments, typed like the parameter's default.

    Time spans are given in seconds, lists as values joined by commas.
    """
    params = inspect.signature(fn).parameters
    kwargs = {}
    for flag, value in zip(options[::2], options[1::2]):
        name = flag.lstrip("-").replace("-", "_")
        if name not in params or name in ("spark", "root"):
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}; "
                             f"it takes {[p for p in params if p not in ('spark', 'root')]}")
        default = params[name].default
        if isinstance(default, bool):
            kwargs[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            kwargs[name] = type(default)(value)
        elif isinstance(default, dt.timedelta):
            kwargs[name] = dt.timedelta(seconds=float(value))
        elif isinstance(default, (tuple, list)):
            kwargs[name] = type(default)(value.split(","))
        elif name == "buckets":
            kwargs[name] = int(value)
        else:
            kwargs[name] = value
    return kwargs


def main(argv: list[str] | None = None) -> int:
    """Run one job over an extract folder and print its result.

    ``python -m billflow.jobs <job> <root> [--<parameter> <value> ...]``, for
    instance ``--run_id 20250630_0400 --now 2025-06-30T04:00:00Z``. The exit
    code is 1 when a load of a batch failed or a check did not pass, so a
    scheduler can stop the run there.
    """
    from billflow.session import build_session
    args = argv if argv is not None else sys.argv[1:]
    if len(args) < 2 or args[0] not in JOBS or len(args) % 2:
        print("usage: python -m billflow.jobs <job> <root> [--<parameter> <value> ...]\n"
              f"jobs: {sorted(JOBS)}")
        return 2
    fn = JOBS[args[0]]
    kwargs = _job_kwargs(fn, args[2:])
    spark = build_session()
    try:
        result = fn(spark, args[1], **kwargs)
    except LoadBatchFailed as exc:
        print(exc)
        return 1
    result.show(50, truncate=False)
    if args[0] in ("daily_billing_load", "batch_restart", "source_snapshot_load") and \
            result.where(F.col("state") != "SUCCEEDED").count():
        print("at least one load failed")
        return 1
    if args[0] in ("post_load_validation", "setup_check", "recent_failures") and \
            result.where(~F.col("passed")).count():
        print("at least one check failed")
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
