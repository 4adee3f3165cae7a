"""The load control table: which targets a job refreshes, in which order.

One row per configured load; the table is shared between jobs and keyed by
its target (catalog, schema, table). Maintenance steps (seeding, upserting,
backfilling the owning job, adding a column) are DataFrame transforms; the
result replaces the stored table atomically (``billflow.loads``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.functions.timing import instant_lit
from billflow.operators.conform import apply_defaults
from billflow.operators.merge import (add_column, assign_ids, merge_insert_missing,
                                      merge_upsert, update_where)
from billflow.sources.declared import CONTROL_REQUIRED, CONTROL_SCHEMA

FULL_OVERWRITE = "QUERY_FULL_OVERWRITE"
TARGET_KEYS = ["target_catalog", "target_schema", "target_table"]
# Settings a seed upsert overwrites on a matched control row.
UPSERT_COLUMNS = ["load_type", "query_key", "job_name", "active", "run_order", "notes"]

# The job that refreshes the two billing targets, and its two seed loads.
BILLING_JOB = "review_averages"
# The job that keeps raw copies of source extracts, and its eight targets.
RAW_JOB = "raw_ingest"
RAW_TARGETS = [
    "order_precheck_raw", "product_usage_raw", "meter_readings_raw", "order_comments_raw",
    "charge_details_raw", "billing_accounts_raw", "product_basics_raw",
    "pending_quality_orders_raw",
]
DEFAULT_CATALOG = "billing_prod"
DEFAULT_SCHEMA = "invoicing"

CONTROL_OUTPUT_COLUMNS = ["load_id", "target_catalog", "target_schema", "target_table",
                          "load_type", "query_key", "job_name", "active", "run_order",
                          "created_at", "modified_at", "notes"]


@dataclass(frozen=True)
class SeedLoad:
    target_table: str
    query_key: str
    run_order: int
    notes: str
    job_name: str = BILLING_JOB
    load_type: str = FULL_OVERWRITE
    active: bool = True


SEED_LOADS = [
    SeedLoad("peer_average", "peer_average_q", 10,
             "Peer-group average per open review. Daily snapshot of open quality orders."),
    SeedLoad("prior_period_average", "prior_period_average_q", 20,
             "Prior-period average per open review. Daily snapshot of open quality orders."),
]


def seed_rows(spark: SparkSession, catalog: str = DEFAULT_CATALOG,
              schema: str = DEFAULT_SCHEMA, seeds: Sequence[SeedLoad] = SEED_LOADS) -> DataFrame:
    """The seed loads as control rows without ids or timestamps, with their position."""
    rows = [(i, catalog, schema, s.target_table, s.load_type, s.query_key, s.job_name,
             s.active, s.run_order, s.notes) for i, s in enumerate(seeds)]
    return spark.createDataFrame(
        rows, "_seed_pos int, target_catalog string, target_schema string, "
              "target_table string, load_type string, query_key string, job_name string, "
              "active boolean, run_order int, notes string")


def _stamped(seeds: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Seed rows with the table's defaults for the columns they leave out."""
    ts = instant_lit(now)
    return apply_defaults(seeds, {"created_at": ts, "modified_at": ts,
                                  "parent_query_id": F.lit(None).cast("bigint"),
                                  "join_column": F.lit(None).cast("string"),
                                  "incremental_filter_field": F.lit(None).cast("string")})


def _finish(merged: DataFrame, columns: Sequence[str]) -> DataFrame:
    return merged.select(*[F.col(c).cast(CONTROL_SCHEMA[c].dataType).alias(c)
                           if c in CONTROL_SCHEMA.names else F.col(c) for c in columns])


def insert_missing_seeds(control: DataFrame, seeds: DataFrame, now: dt.datetime | str,
                         keys: Sequence[str] = TARGET_KEYS) -> DataFrame:
    """The control table after an insert-if-missing merge of ``seeds``.

    Matched rows keep every value (an inactive row stays inactive); unmatched
    seeds get ids above every existing id, in seed order, stamped with ``now``.
    """
    merged = merge_insert_missing(control, _stamped(seeds, now), keys, "load_id",
                                  order=["_seed_pos"])
    return _finish(merged, control.columns)


def upsert_seeds(control: DataFrame, seeds: DataFrame, now: dt.datetime | str,
                 keys: Sequence[str] = TARGET_KEYS,
                 update_cols: Sequence[str] = UPSERT_COLUMNS) -> DataFrame:
    """The control table after an upsert of ``seeds``.

    A matched row takes the seed's settings and ``modified_at = now``; its id,
    target and ``created_at`` stay. Unmatched seeds are inserted.
    """
    merged = merge_upsert(control, _stamped(seeds, now), keys, update_cols, "load_id",
                          order=["_seed_pos"], stamp={"modified_at": instant_lit(now)})
    return _finish(merged, control.columns)


def backfill_job_names(control: DataFrame, assignments: dict[str, Sequence[str]]) -> DataFrame:
    """Set ``job_name`` on rows whose target_table is listed (exact, any catalog/schema)."""
    if "job_name" not in control.columns:
        control = add_column(control, "job_name", "string")
    for job, tables in assignments.items():
        control = update_where(control, F.col("target_table").isin(list(tables)),
                               {"job_name": F.lit(job)})
    return control


DEFAULT_JOB_ASSIGNMENTS = {BILLING_JOB: [s.target_table for s in SEED_LOADS],
                           RAW_JOB: RAW_TARGETS}


def control_not_null_check(control: DataFrame,
                           required: Sequence[str] = CONTROL_REQUIRED) -> DataFrame:
    """(load_id, column_name) for every required control value that is NULL."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (control.select("load_id", F.explode(F.array_compact(flagged)).alias("column_name")))


def assign_load_ids(control: DataFrame, target_tables: Sequence[str]) -> DataFrame:
    """New ids for ``target_tables``: above every existing id, rising in list order."""
    spark = control.sparkSession
    names = spark.createDataFrame([(i, n) for i, n in enumerate(target_tables)],
                                  "_pos int, target_table string")
    return (assign_ids(names, control, "load_id", ["_pos"])
            .select("target_table", "load_id"))


def control_columns(control: DataFrame) -> DataFrame:
    """(ordinal, column_name, data_type) of a control table, lower-case SQL types."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(control.schema)]
    return control.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string")


def active_loads(control: DataFrame, job_name: str = BILLING_JOB) -> DataFrame:
    """Active loads of ``job_name`` in execution order, numbered from 1.

    Order: run_order ascending with NULLs last, then load_id. The job name is
    matched exactly; a NULL job name never matches.
    """
    order = [F.col("run_order").asc_nulls_last(), F.col("load_id").asc()]
    rows = control.where(F.col("active") & (F.col("job_name") == job_name))
    return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("ordinal"),
                       "load_id", "target_catalog", "target_schema", "target_table",
                       "load_type", "query_key", "run_order")
