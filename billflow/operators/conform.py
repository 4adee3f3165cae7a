"""Shaping a query result to a declared target table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billflow.functions.timing import instant_lit

INGESTION_TS = "_ingestion_timestamp"
RUN_ID = "_run_id"


class MissingColumnsError(ValueError):
    """A target column has no column of the same name in the input."""


def add_audit_columns(df: DataFrame, run_id: str,
                      ingested_at: dt.datetime | str | None = None) -> DataFrame:
    """Add or replace ``_ingestion_timestamp`` and ``_run_id``.

    The timestamp is one instant for every row: the given one, or the
    query's ``current_timestamp()`` when none is given.
    """
    ts = instant_lit(ingested_at) if ingested_at is not None else F.current_timestamp()
    return df.withColumns({INGESTION_TS: ts, RUN_ID: F.lit(run_id).cast("string")})


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns by exact name, in target order, cast to target types.

    Extra input columns are dropped. A target column absent from the input is
    an error raised before anything runs; a value that cannot be cast raises
    when the plan runs (ANSI casts).
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"input lacks target columns {missing}; has {df.columns}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def enforce_not_null(df: DataFrame, columns: Iterable[str], table: str = "target") -> DataFrame:
    """Fail the plan at the first NULL in a required column.

    The check runs inside the same stage as the write, so a rejected write
    never publishes anything.
    """
    checks: dict[str, Column] = {}
    for name in columns:
        message = F.lit(f"NULL in required column {name} of {table}")
        checks[name] = F.when(F.col(name).isNull(), F.raise_error(message)).otherwise(F.col(name))
    return df.withColumns(checks) if checks else df


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add columns that are absent with their default; explicit values are kept."""
    absent = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(absent) if absent else df
