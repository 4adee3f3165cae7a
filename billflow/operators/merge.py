"""Merges and updates on small keyed tables such as the load control table.

Plain Parquet tables reject UPDATE, MERGE and identity columns, so these are
DataFrame transforms whose result replaces the table atomically (see
``billflow.loads.warehouse``). Every function returns the table afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds two rows with the same key."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Refuse a merge source with repeated keys; the join would multiply rows."""
    repeated = (source.groupBy(*keys).count().where(F.col("count") > 1)
                .limit(5).collect())
    if repeated:
        raise DuplicateKeyError(f"merge source repeats keys {keys}: {[r.asDict() for r in repeated]}")


def max_value(df: DataFrame, column: str) -> int:
    """The largest value of an integer column, 0 for an empty table."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_ids(new_rows: DataFrame, existing: DataFrame, id_col: str,
               order: Sequence[str | Column]) -> DataFrame:
    """Give ``new_rows`` unique ids above every id in ``existing``, rising in ``order``.

    The rows are sorted by ``order`` (a distributed range sort) and numbered
    with ``monotonically_increasing_id``, which rises with partition and row
    position, so ids are unique and ordered without moving every row into one
    partition. Gaps between partitions are allowed.
    """
    base = max_value(existing, id_col)
    return (new_rows.orderBy(*order)
            .withColumn(id_col, F.lit(base + 1) + F.monotonically_increasing_id()))


def merge_insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str],
                         id_col: str, order: Sequence[str | Column]) -> DataFrame:
    """Insert source rows whose key is absent from the target; never touch existing rows.

    Rows with the same key keep every target value, so manual edits survive.
    Merging twice equals merging once. Key equality is exact and NULL never
    matches.
    """
    assert_unique_keys(source, keys)
    additions = source.join(target.select(*keys), list(keys), "left_anti")
    additions = assign_ids(additions, target, id_col, order)
    return target.unionByName(additions, allowMissingColumns=True)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str], id_col: str, order: Sequence[str | Column],
                 stamp: dict[str, Column] | None = None) -> DataFrame:
    """Update matched rows from the source, insert unmatched ones.

    A matched target row takes ``update_cols`` from the source and the
    ``stamp`` columns (for instance a modification time); its other columns
    stay. Unmatched target rows are unchanged; unmatched source rows are
    inserted with new ids as in ``merge_insert_missing``.
    """
    assert_unique_keys(source, keys)
    stamp = stamp or {}
    incoming = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_cols],
                             F.lit(True).alias("_matched"))
    joined = target.join(incoming, list(keys), "left")
    matched = F.col("_matched").isNotNull()
    assignments = {c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c))
                   for c in update_cols}
    assignments.update({c: F.when(matched, v).otherwise(F.col(c)) for c, v in stamp.items()})
    updated = joined.withColumns(assignments).select(*target.columns)
    additions = assign_ids(source.join(target.select(*keys), list(keys), "left_anti"),
                           target, id_col, order)
    return updated.unionByName(additions, allowMissingColumns=True)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign values to the rows matching ``predicate``; other rows are unchanged."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c))
                           for c, v in assignments.items()})


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append a NULL column of ``data_type`` unless a column of that name exists."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))
