"""Streaming session outcomes: updated as guesses arrive, in any batching and order.

An outcome depends on the order of a session's guesses, which may arrive over several
batches and out of order. Each micro-batch lands its rows under its batch id (a replay
overwrites the same folder), in one folder per share of the sessions by hash, then recomputes
the outcome of only the sessions it touched from all landed rows of those sessions, with the
same code as the batch job, and writes the outcome table as one version per batch. Only the
shares that hold a touched session are read, however old the session is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.wordgame import outcomes
from tablewright.session import run_folder
from tablewright.streaming.common import (
    newest_rows,
    read_stream,
    run_to_completion,
    table_glob,
    write_batch_version,
)

ATTEMPT_SCHEMA = "session_id bigint, attempt_no bigint, guess string, secret string, attempted_at timestamp_ntz"
SHARES = 64
OUTCOME_SCHEMA = "session_id bigint, secret string, turns int, rejected bigint, won boolean, turns_to_win int"


def _update_outcomes(landed: str, table: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dealt = batch.withColumn("share", F.pmod(F.xxhash64("session_id"), F.lit(SHARES)).cast("int"))
        dealt.repartition("share").write.mode("overwrite").partitionBy("share").parquet(f"{landed}/batch={batch_id}")
        mine = spark.read.schema(f"{ATTEMPT_SCHEMA}, share int").parquet(f"{landed}/batch={batch_id}")
        touched = mine.select("session_id").distinct()
        shares = [r.share for r in mine.select("share").distinct().collect()]  # at most SHARES numbers
        if not shares:
            return
        rows = (
            spark.read.schema(f"{ATTEMPT_SCHEMA}, batch long, share int")
            .parquet(landed)
            .where((F.col("batch") <= batch_id) & F.col("share").isin(shares))
            .drop("batch", "share")
            .join(touched, "session_id", "left_semi")
        )
        write_batch_version(outcomes(rows), table, batch_id)

    return update


def outcome_stream(
    spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the streaming outcomes over everything available under ``source``; return the table."""
    attempts = read_stream(spark, source, spark.createDataFrame([], ATTEMPT_SCHEMA).schema, max_files_per_trigger)
    table = f"{state_dir}/outcomes"
    writer = attempts.writeStream.foreachBatch(_update_outcomes(f"{state_dir}/landed", table))
    run_to_completion(writer, f"{state_dir}/checkpoint")
    return newest_rows(spark, table, OUTCOME_SCHEMA, ["session_id"])


def attempt_stream_outcomes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming session outcomes over the guess table; equals the batch outcomes at the end."""
    state = state_dir or run_folder(spark, "attempt_stream_outcomes")
    return outcome_stream(spark, table_glob(data_dir, "guess_attempts"), state)
