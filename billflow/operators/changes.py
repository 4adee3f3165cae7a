"""Comparing rows with their predecessors and tables with their earlier versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, group: str, order: Sequence[str], value: str, out: str, slice_of: Column) -> DataFrame:
    """Add ``value`` of the preceding row of the same group; NULL for its first row.

    ``slice_of`` cuts the order into slices, for instance days, and must never fall along
    it. Rows are only ordered within a slice, so a group of any size is spread over many
    tasks; what crosses a border is each slice's last row, found beforehand.
    """
    rows = df.withColumn("_slice", slice_of)
    last = F.max_by(F.struct(value), F.struct(*order)).alias("_last")
    lasts = rows.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_at")).agg(last)
    carried = lasts.select("_group", "_at", F.lag("_last").over(Window.partitionBy("_group").orderBy("_at")).alias("_carried"))
    within = F.lag(F.struct(value)).over(Window.partitionBy(group, "_slice").orderBy(*order))
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col("_slice").eqNullSafe(F.col("_at"))
    return (rows.withColumn("_within", within).join(carried, same, "left")
            .withColumn(out, F.coalesce("_within", "_carried")[value]).select(*df.columns, out))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with ``copies_before`` and ``copies_after``.

    NULL equals NULL. Both tables have the same columns; copies are counted before the shuffle.
    """
    columns = before.columns
    both = (before.withColumns({"copies_before": F.lit(1), "copies_after": F.lit(0)})
            .unionByName(after.withColumns({"copies_before": F.lit(0), "copies_after": F.lit(1)})))
    return (both.groupBy(*columns).agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
            .where("copies_before <> copies_after"))
