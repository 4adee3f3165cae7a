"""Keyed targets kept current by merging only what is new.

A full copy of a long history reads and stages every row each day. Here a run takes only
the rows recorded after the newest one that the target holds, and merges them. Progress is
read from the target itself, so rows and progress change in the same atomic switch: a run
that fails or is stopped at any point leaves both, and the next one takes up what it missed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.functions.timing import instant_lit
from billflow.loads.framework import Framework
from billflow.loads.registry import SOURCE_PREFIX
from billflow.loads.runner import LoadContext, LoadOutcome, UnsupportedLoadType, logged_load, registered_query
from billflow.loads.warehouse import TableName
from billflow.plans import control as ctl
from billflow.plans.usage import merged_usage
from billflow.sources.declared import SOURCE_SCHEMAS
from billflow.sources.staging import read_snapshot, snapshot_path, stage_snapshot
from billflow.sources.tables import SourceTables

INCREMENTAL_MERGE = "INCREMENTAL_MERGE"
HISTORY_JOB = "usage_history_updates"
CURRENT_USAGE = "current_usage"
CURRENT_USAGE_SCHEMA = T.StructType([SOURCE_SCHEMAS["usage_history"][c] for c in
                                     ("service_id", "usage_type", "period_id", "avg_usage", "recorded_at")]
                                    + [T.StructField("n_rows", T.LongType())])

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def merge_newer(ctx: LoadContext, row: dict, merge: Merge, until: dt.datetime | str | None = None) -> LoadOutcome:
    """Merge the query's rows that are newer than the target's into it, as one logged attempt.

    The control row's ``incremental_filter_field`` tells how new a row is. It must be a column
    of the target whose largest value survives ``merge(target rows, new rows)``. Rows at or
    after ``until`` are left for a later run, rows without a value are never taken. Without
    new rows the target is not written.
    """
    def work(name: TableName, outcome: LoadOutcome) -> None:
        if row["load_type"] != INCREMENTAL_MERGE:
            raise UnsupportedLoadType(f"unsupported load type {row['load_type']!r}")
        field = row["incremental_filter_field"]
        target, rows = ctx.warehouse.read(name), registered_query(ctx, row["query_key"])(ctx.sources)
        # As text, the mark keeps its microseconds and does not depend on this machine's time zone.
        mark = target.agg(F.max(field).cast("string")).first()[0]
        newer = rows.where(F.col(field).isNotNull())
        if mark is not None:
            newer = newer.where(F.col(field) > F.lit(mark).cast(target.schema[field].dataType))
        if until is not None:
            newer = newer.where(F.col(field) < instant_lit(until))
        path = snapshot_path(ctx.staging_root, name.catalog, name.schema, name.table, ctx.run_id)
        outcome.rows_read, outcome.staged_path, outcome.rows_written = stage_snapshot(newer, path), path, 0
        if outcome.rows_read:
            merged = merge(target, read_snapshot(ctx.spark, path, newer.schema))
            outcome.rows_written = ctx.warehouse.replace(name, merged, tag=ctx.run_id)

    return logged_load(ctx, row, work)


def update_current_usage(fw: Framework, sources: SourceTables, run_id: str, now: dt.datetime, newer_by: str = "recorded_at",
                         until: dt.datetime | str | None = None, run_by: str | None = None) -> LoadOutcome:
    """Bring the table of current usage averages up to date with the usage history.

    Creates the table and its control row if they are missing. ``newer_by`` only matters for
    a new control row; an existing one keeps its filter field.
    """
    fw.ensure_tables()
    name = TableName(fw.catalog, fw.schema, CURRENT_USAGE)
    fw.warehouse.ensure_table(name, CURRENT_USAGE_SCHEMA, "Latest stored usage average per service, usage type and period.")
    mine = ((F.col("target_catalog") == name.catalog) & (F.col("target_schema") == name.schema) & (F.col("target_table") == name.table))
    row = fw.control().where(mine).first()
    if row is None:
        seed = ctl.SeedLoad(name.table, f"{SOURCE_PREFIX}usage_history", 10, "Merges newly recorded usage.", HISTORY_JOB, INCREMENTAL_MERGE)
        seeds = ctl.seed_rows(fw.spark, fw.catalog, fw.schema, [seed]).withColumn("incremental_filter_field", F.lit(newer_by))
        fw.write_control(ctl.insert_missing_seeds(fw.control(), seeds, now))
        row = fw.control().where(mine).first()
    return merge_newer(fw.context(sources, run_id, run_by, clock=lambda: now), row.asDict(), merged_usage, until)
