"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.session import fresh_workspace


#: Documents that Spark hands to a Python worker at once. Its default of 10,000 suits rows of
#: numbers; with texts of some kilobytes each, every task would hold many times their size.
DOCUMENTS_PER_BATCH = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let Spark exchange texts with its Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(DOCUMENTS_PER_BATCH))


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new shared folder and read it back.

    Later steps then start from files that outlive the executors that made them.
    """
    path = f"{fresh_workspace(frame.sparkSession, 'corpus')}/{label}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ascii_lower(column):
    """Lower-case A to Z only; other letters stay as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.octet_length(column) == F.length(column), F.lower(column))
            .otherwise(F.translate(column, upper, upper.lower())))


def without_documents(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``dropped`` lists by ``doc_id`` and ``body``, the
    fingerprint of their text. Columns of ``docs`` may have any names."""
    dropped = saved(dropped.select(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).distinct(), "dropped")
    same = docs[id_col].eqNullSafe(dropped["_id"]) & (F.xxhash64(docs[text_col]) == dropped["_body"])
    return without_matches(docs, dropped, id_col, "_id", same)


def without_matches(frame: DataFrame, dropped: DataFrame, column: str, dropped_column: str, same: Column) -> DataFrame:
    """The rows of ``frame`` that no row of ``dropped`` matches by ``same``, which must imply
    equal values or two nulls in the two columns. Only rows that may match are shuffled."""
    slots = F.broadcast(dropped.select(_slot(F.col(dropped_column)).alias("_slot")).distinct())
    may_match = _slot(frame[column]) == slots["_slot"]
    return frame.join(slots, may_match, "left_anti").union(frame.join(slots, may_match, "left_semi").join(dropped, same, "left_anti"))


def _slot(column: Column) -> Column:
    """One of 2^20 slots for a value."""
    return F.shiftrightunsigned(F.xxhash64(column), 44)


def likely_matches(frame: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows of ``frame`` whose ``column`` may occur in ``wanted``, before an exact join.

    Values are compared by a 20-bit slot of their hash, so at most 2^20 slots are sent to
    the tasks however many values are wanted. The more slots are taken, the more rows pass.
    """
    slot = _slot(F.col(column)).alias("_slot")
    return frame.withColumn("_slot", slot).join(F.broadcast(wanted.select(slot).distinct()), "_slot", "left_semi").drop("_slot")
