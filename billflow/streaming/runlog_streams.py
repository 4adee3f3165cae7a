"""Incremental reports over run-log rows as they arrive.

Attempt rows land as Parquet files in a folder (any order, any batch sizes).
Structured Streaming keeps the per-group aggregates in its state store and its
progress in the checkpoint folder, so a stopped stream resumes where it left
off without losing or repeating rows. No watermark is set: every row counts
however late it arrives, and the state holds one entry per group (per run, or
per target and hour), not per row.

Each micro-batch publishes the complete current result by replacing a
warehouse table atomically (a new folder, then ``SET LOCATION``). A replayed
micro-batch simply publishes the same result again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from billflow.loads.warehouse import TableName, Warehouse
from billflow.plans.runlog import FAILED, run_summary
from billflow.sources.declared import LOG_SCHEMA

RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("total", T.LongType()),
    T.StructField("succeeded", T.LongType()), T.StructField("failed", T.LongType()),
    T.StructField("unfinished", T.LongType()), T.StructField("rows_written", T.LongType()),
    T.StructField("first_started_at", T.TimestampType()),
    T.StructField("last_ended_at", T.TimestampType()),
    T.StructField("run_failed", T.BooleanType())])

FAILURE_ALERT_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("failures", T.LongType())])


def log_stream(spark: SparkSession, inbox: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving run-log rows read from Parquet files under ``inbox``."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


def failure_counts(log: DataFrame) -> DataFrame:
    """FAILED attempts per target_table and UTC clock hour of started_at."""
    return (log.where(F.col("state") == FAILED)
            .groupBy("target_table", F.window("started_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .select("target_table", F.col("w.start").alias("window_start"), "failures"))


def _publish(warehouse: Warehouse, table: TableName, schema: T.StructType,
             comment: str):
    warehouse.ensure_table(table, schema, comment)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace(table, batch, tag=f"batch{batch_id}")

    return write_batch


def _start(result: DataFrame, writer, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    stream = (result.writeStream.outputMode("complete").foreachBatch(writer)
              .option("checkpointLocation", checkpoint).queryName(name))
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(
        processingTime="1 minute")
    return stream.start()


def start_run_summary_stream(spark: SparkSession, inbox: str, warehouse: Warehouse,
                             table: TableName, checkpoint: str,
                             files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the run summary of every log row arrived so far."""
    writer = _publish(warehouse, table, RUN_SUMMARY_SCHEMA,
                      "Run summaries kept current from arriving log rows.")
    return _start(run_summary(log_stream(spark, inbox, files_per_batch)), writer, checkpoint,
                  f"run_summary_{table.table}", available_now)


def start_failure_alert_stream(spark: SparkSession, inbox: str, warehouse: Warehouse,
                               table: TableName, checkpoint: str,
                               files_per_batch: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to failure counts per target and hour of the rows so far."""
    writer = _publish(warehouse, table, FAILURE_ALERT_SCHEMA,
                      "Failed load attempts per target and hour.")
    return _start(failure_counts(log_stream(spark, inbox, files_per_batch)), writer,
                  checkpoint, f"failure_alerts_{table.table}", available_now)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now stream to process everything present, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed") from None
