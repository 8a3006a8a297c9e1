"""Streaming run audit: per-run status maintained as log lines arrive.

Lines are parsed as they arrive and aggregated per run id in Spark's state store (so a run
whose lines span many batches is combined correctly). Each micro-batch's updated runs are
merged into a status table written as one version per batch id; readers take the newest
version, and a replayed batch rewrites its own version from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.runlog import parse_log_lines
from tablewright.session import run_folder
from tablewright.streaming.common import (
    newest_rows,
    read_stream,
    run_to_completion,
    table_glob,
    write_batch_version,
)

LINE_SCHEMA = "line_no bigint, value string"
STATUS_SCHEMA = (
    "run_id bigint, lines bigint, errors bigint, warnings bigint, "
    "first_at timestamp_ntz, last_at timestamp_ntz, status string"
)


def _merge_status(status_table: str):
    def merge(updated: DataFrame, batch_id: int) -> None:
        rows = updated.withColumn(
            "status", F.when(F.col("errors") > 0, F.lit("failed")).otherwise(F.lit("ok"))
        ).select("run_id", "lines", "errors", "warnings", "first_at", "last_at", "status")
        write_batch_version(rows, status_table, batch_id)

    return merge


def audit_stream(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming audit over everything available under ``source``; return the status table."""
    lines = read_stream(spark, source, spark.createDataFrame([], LINE_SCHEMA).schema, max_files_per_trigger)
    per_run = parse_log_lines(lines).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
    status_table = f"{state_dir}/status"
    writer = per_run.writeStream.outputMode("update").foreachBatch(_merge_status(status_table))
    run_to_completion(writer, f"{state_dir}/checkpoint")
    return read_status(spark, status_table)


def read_status(spark: SparkSession, status_table: str) -> DataFrame:
    return newest_rows(spark, status_table, STATUS_SCHEMA, ["run_id"])


def run_log_stream_audit(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming audit of the refresh log table; equals the batch audit once all lines are in."""
    state = state_dir or run_folder(spark, "run_log_stream_audit")
    return audit_stream(spark, table_glob(data_dir, "run_log_lines"), state)
