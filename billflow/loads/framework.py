"""The load framework of one catalog and schema: its tables, setup and checks.

Four tables make up a deployment: the control table, the run log and the two
billing targets. ``setup`` creates the missing ones (never touching existing
tables), inserts missing seed control rows and verifies the result;
``reseed`` is the manual maintenance path; ``validate`` reports the post-load
checks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.loads.registry import TARGETS
from billflow.loads.runlog import RunLog
from billflow.loads.runner import Clock, LoadContext, LoadOutcome, job_loads, run_job, utc_now
from billflow.loads.warehouse import TableName, Warehouse
from billflow.operators.quality import log_checks, target_checks
from billflow.plans import control as ctl
from billflow.sources.declared import CONTROL_REQUIRED, CONTROL_SCHEMA, LOG_SCHEMA
from billflow.sources.tables import SourceTables

CONTROL_TABLE = "load_control"
LOG_TABLE = "load_log"


class SetupFailed(AssertionError):
    pass


class ControlWriteRefused(ValueError):
    """A control table write would store NULL in a required column."""


class Framework:
    """Tables and operations of the framework in ``catalog.schema``."""

    def __init__(self, spark: SparkSession, root: str, catalog: str = ctl.DEFAULT_CATALOG,
                 schema: str = ctl.DEFAULT_SCHEMA, database_prefix: str = "", lasting: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog, self.schema = catalog, schema
        self.warehouse = Warehouse(spark, self.root, database_prefix, lasting)
        self.control_name = TableName(catalog, schema, CONTROL_TABLE)
        self.runlog = RunLog(self.warehouse, TableName(catalog, schema, LOG_TABLE))
        self.staging_root = f"{self.root}/staging"

    @classmethod
    def deployment(cls, spark: SparkSession, root: str, catalog: str = ctl.DEFAULT_CATALOG,
                   schema: str = ctl.DEFAULT_SCHEMA) -> "Framework":
        """The lasting deployment in the folder ``root``, new or from an earlier process.

        Its tables and log are recorded in the folder itself, so the folder is all that a
        later run needs to know.
        """
        tag = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, root, catalog, schema, database_prefix=f"d_{tag}_", lasting=True)

    def target(self, query_key: str) -> TableName:
        """The default target table of a registered query in this catalog and schema."""
        return TableName(self.catalog, self.schema, TARGETS[query_key].table)

    # existing data
    def attach_existing(self, control_location: str | None = None,
                        log_location: str | None = None) -> None:
        """Use existing Parquet data as the control table and the log history."""
        if control_location:
            self.warehouse.attach(self.control_name, CONTROL_SCHEMA, control_location,
                                  required=CONTROL_REQUIRED)
        if log_location:
            self.warehouse.attach(self.runlog.history, LOG_SCHEMA, log_location,
                                  required=["load_id", "started_at"])

    # control table
    def control(self) -> DataFrame:
        return self.warehouse.read(self.control_name)

    def write_control(self, new_control: DataFrame) -> int:
        """Replace the control table, refusing NULLs in required columns first."""
        findings = ctl.control_not_null_check(new_control).limit(20).collect()
        if findings:
            raise ControlWriteRefused(
                f"required control values are NULL: {[tuple(r) for r in findings]}")
        return self.warehouse.replace(self.control_name, new_control, tag="control")

    # setup
    def ensure_tables(self) -> dict[str, bool]:
        """Create control, log and the two targets if absent; return what was created."""
        created = {
            CONTROL_TABLE: self.warehouse.ensure_table(
                self.control_name, CONTROL_SCHEMA,
                "Load configuration: one row per materialised query.",
                required=CONTROL_REQUIRED)}
        existed_log = self.runlog.exists()
        self.runlog.ensure()
        created[LOG_TABLE] = not existed_log
        for key, definition in TARGETS.items():
            name = self.target(key)
            created[name.full] = self.warehouse.ensure_table(
                name, definition.schema, definition.comment, list(definition.required))
        return created

    def ensure_targets_for(self, rows: Sequence[dict]) -> None:
        """Create the target of every control row whose query declares a target schema."""
        for row in rows:
            definition = TARGETS.get(row["query_key"])
            if definition is not None:
                name = TableName(row["target_catalog"], row["target_schema"], row["target_table"])
                self.warehouse.ensure_table(name, definition.schema, definition.comment,
                                            list(definition.required))

    def setup(self, now: dt.datetime | str, job_name: str = ctl.BILLING_JOB) -> DataFrame:
        """Create missing tables, insert missing seed rows, verify; return the control table."""
        self.ensure_tables()
        seeds = ctl.seed_rows(self.spark, self.catalog, self.schema)
        missing = seeds.join(self.control().select(*ctl.TARGET_KEYS), ctl.TARGET_KEYS,
                             "left_anti")
        if missing.limit(1).count():
            self.write_control(ctl.insert_missing_seeds(self.control(), seeds, now))
        report = self.setup_report(job_name)
        failed = report.where(~F.col("passed")).collect()
        if failed:
            raise SetupFailed(f"setup checks failed: {[r.asDict() for r in failed]}")
        return self.control()

    def setup_report(self, job_name: str = ctl.BILLING_JOB) -> DataFrame:
        """(check_name, observed, passed): the four tables exist and the job has a control row."""
        flags = {
            "control": self.warehouse.exists(self.control_name),
            "log": self.runlog.exists(),
            "peer_average": self.warehouse.exists(self.target("peer_average_q")),
            "prior_period_average": self.warehouse.exists(self.target("prior_period_average_q")),
        }
        rows = [(f"{n}_exists", int(f), bool(f)) for n, f in flags.items()]
        existence = self.spark.createDataFrame(
            rows, "check_name string, observed bigint, passed boolean")
        if not flags["control"]:
            job_rows = self.spark.createDataFrame(
                [("job_control_rows", 0, False)], "check_name string, observed bigint, passed boolean")
        else:
            job_rows = (self.control().agg(F.count_if(F.col("job_name") == job_name).alias("n"))
                        .select(F.lit("job_control_rows").alias("check_name"),
                                F.col("n").cast("bigint").alias("observed"),
                                (F.col("n") > 0).alias("passed")))
        return existence.unionByName(job_rows)

    def reseed(self, now: dt.datetime | str,
               assignments: dict[str, Sequence[str]] | None = None) -> DataFrame:
        """Add job_name if absent, backfill job names, upsert the seed rows; write once."""
        self.warehouse.add_column(self.control_name, "job_name", "string")
        control = ctl.backfill_job_names(self.control(),
                                         assignments or ctl.DEFAULT_JOB_ASSIGNMENTS)
        seeds = ctl.seed_rows(self.spark, self.catalog, self.schema)
        self.write_control(ctl.upsert_seeds(control, seeds, now))
        return self.control()

    # loads
    def context(self, sources: SourceTables, run_id: str, run_by: str | None = None,
                clock: Clock = utc_now) -> LoadContext:
        return LoadContext(sources=sources, warehouse=self.warehouse, runlog=self.runlog,
                           staging_root=self.staging_root, run_id=run_id, run_by=run_by,
                           clock=clock)

    def run_daily(self, sources: SourceTables, run_id: str, now: dt.datetime,
                  job_name: str = ctl.BILLING_JOB, run_by: str | None = None,
                  clock: Clock | None = None, from_raw: bool = False,
                  buckets: int | None = None) -> list[LoadOutcome]:
        """The daily job: set up, create missing targets, run the job's loads.

        With ``from_raw`` the sources are first copied into the bucketed raw
        tables (``buckets`` each when new) and the loads read those copies; a load
        that needs a copy that failed fails too and keeps its old rows. Returns the per-load outcomes in
        execution order; ``billflow.loads.runner.raise_for_failures`` turns a
        failed load into a failed job once every load has run.
        """
        # The raw copies are built on this class, so they are imported here.
        from billflow.loads.raw import raw_tables, snapshot_sources

        clock = clock or (lambda: now)
        self.setup(now, job_name)
        self.ensure_targets_for(job_loads(self.control(), job_name))
        if from_raw:
            copies = snapshot_sources(self, sources, run_id, now, clock=clock, buckets=buckets,
                                      run_by=run_by)
            sources = raw_tables(self, copies)
        return run_job(self.context(sources, run_id, run_by, clock=clock), self.control(),
                       job_name)

    # validation
    def validate(self, now: dt.datetime | str) -> DataFrame:
        """Post-load checks on both targets and the run log, every check reported."""
        report = None
        for key, definition in TARGETS.items():
            name = self.target(key)
            checks = target_checks(self.warehouse.read(name), name.table,
                                   definition.schema.names, key="service_id")
            report = checks if report is None else report.unionByName(checks)
        return report.unionByName(log_checks(self.runlog.attempts(), now))


def runs_report(fw: Framework, run_ids: Sequence[str], job_name: str = ctl.BILLING_JOB) -> DataFrame:
    """Per run and active load of the job: run_id, load_id, target, state, rows_written of the
    run's latest attempt, and target_rows, the rows now in the target that the run wrote."""
    loads = job_loads(fw.control(), job_name)
    names = {r["load_id"]: TableName(r["target_catalog"], r["target_schema"], r["target_table"]) for r in loads}
    written = None
    for name in dict.fromkeys(names.values()):
        if fw.warehouse.exists(name):
            counts = (fw.warehouse.read(name).where(F.col("_run_id").isin(*run_ids)).groupBy(F.col("_run_id").alias("run_id"))
                      .agg(F.count("*").alias("target_rows")).withColumn("target", F.lit(name.full)))
            written = counts if written is None else written.union(counts)
    wanted = fw.spark.createDataFrame([(run, load_id, name.full) for run in run_ids for load_id, name in names.items()],
                                      "run_id string, load_id bigint, target string")
    attempts = (fw.runlog.attempts().where(F.col("run_id").isin(*run_ids)).groupBy("run_id", "load_id")
                .agg(F.max(F.struct("log_id", "state", "rows_written")).alias("a")))
    report = wanted.join(attempts, ["run_id", "load_id"], "left")
    if written is not None:
        report = report.join(written, ["run_id", "target"], "left")
    else:
        report = report.withColumn("target_rows", F.lit(0))
    return report.select("run_id", "load_id", "target", "a.state", F.when(F.col("a.state") == "SUCCEEDED", F.col("a.rows_written")).alias("rows_written"),
                         F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"))
