"""Declared schemas of the billing source tables, the control table, the run
log and the two billing targets.

Sources are always read with these schemas, never with inferred ones, so an
all-NULL column or an empty extract still carries its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "work_orders": _schema(
        ("order_id", T.LongType()), ("status_id", T.IntegerType()),
        ("task_type_id", T.IntegerType()), ("created_at", _TS), ("closed_at", _TS)),
    "order_activities": _schema(
        ("order_activity_id", T.LongType()), ("order_id", T.LongType()),
        ("activity_id", T.IntegerType()), ("service_id", T.LongType()),
        ("registered_at", _TS), ("comment", T.StringType())),
    "reviews": _schema(
        ("review_id", T.LongType()), ("order_activity_id", T.LongType()),
        ("service_id", T.LongType()), ("period_id", T.LongType()),
        ("usage_type", T.IntegerType()), ("reviewed_at", _TS)),
    "services": _schema(
        ("service_id", T.LongType()), ("service_type", T.IntegerType()),
        ("category", T.IntegerType()), ("subcategory", T.IntegerType()),
        ("cycle_id", T.IntegerType()), ("connected_on", T.DateType())),
    "products": _schema(
        ("service_id", T.LongType()), ("address_id", T.LongType()),
        ("product_status", T.StringType())),
    "addresses": _schema(
        ("address_id", T.LongType()), ("location_id", T.IntegerType()),
        ("address_text", T.StringType())),
    "usage_periods": _schema(
        ("period_id", T.LongType()), ("cycle_id", T.IntegerType()),
        ("start_date", T.DateType()), ("end_date", T.DateType())),
    "billing_periods": _schema(
        ("billing_period_id", T.LongType()), ("cycle_id", T.IntegerType()),
        ("period_id", T.LongType()), ("closed_on", T.DateType())),
    "peer_totals": _schema(
        ("location_id", T.IntegerType()), ("category", T.IntegerType()),
        ("subcategory", T.IntegerType()), ("usage_type", T.IntegerType()),
        ("yr", T.IntegerType()), ("mth", T.IntegerType()),
        ("total_usage", T.DecimalType(18, 3)), ("n_services", T.LongType())),
    "usage_history": _schema(
        ("service_id", T.LongType()), ("usage_type", T.IntegerType()),
        ("period_id", T.LongType()), ("avg_usage", T.DecimalType(15, 3)),
        ("recorded_at", _TS)),
}

CONTROL_SCHEMA = _schema(
    ("load_id", T.LongType()), ("target_catalog", T.StringType()),
    ("target_schema", T.StringType()), ("target_table", T.StringType()),
    ("load_type", T.StringType()), ("query_key", T.StringType()),
    ("job_name", T.StringType()), ("active", T.BooleanType()),
    ("run_order", T.IntegerType()), ("parent_query_id", T.LongType()),
    ("join_column", T.StringType()), ("incremental_filter_field", T.StringType()),
    ("created_at", _TS), ("modified_at", _TS), ("notes", T.StringType()))

# Columns a control row must always carry (the NOT NULL columns of the table).
CONTROL_REQUIRED = ["target_catalog", "target_schema", "target_table",
                    "load_type", "query_key", "active"]

LOG_SCHEMA = _schema(
    ("log_id", T.LongType()), ("load_id", T.LongType()),
    ("target_table", T.StringType()), ("query_key", T.StringType()),
    ("run_id", T.StringType()), ("started_at", _TS), ("ended_at", _TS),
    ("duration_seconds", T.DoubleType()), ("state", T.StringType()),
    ("rows_read", T.LongType()), ("rows_written", T.LongType()),
    ("staged_path", T.StringType()), ("error", T.StringType()),
    ("run_by", T.StringType()))

AUDIT_COLUMNS = ["_ingestion_timestamp", "_run_id"]

PEER_AVERAGE_TARGET = _schema(
    ("peer_avg", T.DecimalType(20, 6)), ("service_id", T.LongType()),
    ("period_id", T.LongType()), ("usage_type", T.IntegerType()),
    ("_ingestion_timestamp", _TS), ("_run_id", T.StringType()))

PRIOR_PERIOD_AVERAGE_TARGET = _schema(
    ("avg_usage", T.DecimalType(15, 3)), ("service_id", T.LongType()),
    ("period_id", T.LongType()), ("usage_type", T.IntegerType()),
    ("_ingestion_timestamp", _TS), ("_run_id", T.StringType()))

# Required (NOT NULL) columns of each billing target.
PEER_AVERAGE_REQUIRED = ["service_id", "period_id", "usage_type"]
PRIOR_PERIOD_AVERAGE_REQUIRED = ["service_id"]

ALL_SCHEMAS: dict[str, T.StructType] = {
    **SOURCE_SCHEMAS, "load_control": CONTROL_SCHEMA, "load_log": LOG_SCHEMA}


def with_audit(schema: T.StructType) -> T.StructType:
    """A raw-copy target schema: the source columns plus the audit columns."""
    return T.StructType(list(schema.fields) + [
        T.StructField("_ingestion_timestamp", _TS, True),
        T.StructField("_run_id", T.StringType(), True)])
