"""Streaming game-log ingest: each landed batch is typed and merged into production once.

Per micro-batch:

1. rows that cannot be typed go to the quarantine under the batch id;
2. typed rows are landed under the batch id, sorted by game key (a replay overwrites the
   same folder);
3. the game days the batch touches are rebuilt whole from every landed row of those days
   (which row-group statistics let the scan find) with the batch rules (greatest
   ``fetched_at`` wins, exact copies collapse, disagreeing winners are a conflict), so the
   result never depends on batch order;
4. these days replace their partitions of production.

Production is only written, never read, so a batch replayed after a crash restores a day that
the crash left missing or half written. A key in conflict is kept as a flagged row so that its
partition is rewritten, and readers of production skip flagged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.tables import (
    create_table_if_absent,
    read_managed,
    write_partitioned,
)
from tablewright.plans.game_logs import GAME_KEY, latest_records, tag_quarantine, type_game_records
from tablewright.session import run_folder
from tablewright.sources.tables import read_table
from tablewright.streaming.common import read_stream, run_to_completion, table_glob

CONFLICT = "_conflict"


def _merge_batch(state_dir: str, columns: list[str]):
    landed = f"{state_dir}/landed"
    production = f"{state_dir}/production"
    quarantine = f"{state_dir}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts, bad = type_game_records(batch)
        tag_quarantine(bad, "skater").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        # typed rows land once per batch, sorted by game key; a replay overwrites its own folder
        facts.sortWithinPartitions(*GAME_KEY).write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        mine = spark.read.parquet(f"{landed}/batch={batch_id}")
        # touched game days: a partition list, small by construction
        days_in_batch = [r[0] for r in mine.select("gameDate").distinct().collect()]
        if not days_in_batch:
            return
        # Parquet row-group statistics skip the rows of other game days
        rows = (
            spark.read.parquet(landed)
            .where((F.col("batch") <= batch_id) & F.col("gameDate").isin(days_in_batch))
            .select(*columns)
        )
        current = latest_records(rows).withColumn(CONFLICT, F.lit(False))
        records = rows.select(*GAME_KEY).distinct().join(current, GAME_KEY, "left").withColumn(
            CONFLICT, F.coalesce(F.col(CONFLICT), F.lit(True))
        ).select(*columns, CONFLICT)
        create_table_if_absent(spark, production, records.schema, ["gameDate"])
        write_partitioned(records, production, "gameDate", ["gameId", "playerId"], len(days_in_batch), dynamic=True)

    return merge


def read_production(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current production records (conflicting keys left out)."""
    table = f"{state_dir}/production"
    return read_managed(spark, table).where(~F.col(CONFLICT)).drop(CONFLICT)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/quarantine").drop("batch")


def upsert_stream(
    spark: SparkSession,
    source: str,
    raw_schema,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the streaming upsert over everything available under ``source``; return production."""
    raw = read_stream(spark, source, raw_schema, max_files_per_trigger)
    facts_columns = type_game_records(spark.createDataFrame([], raw_schema))[0].columns
    writer = raw.writeStream.foreachBatch(_merge_batch(state_dir, facts_columns))
    run_to_completion(writer, f"{state_dir}/checkpoint")
    return read_production(spark, state_dir)


def game_log_stream_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Streaming ingest of the skater game-log table into a day-partitioned production table."""
    state = state_dir or run_folder(spark, "game_log_stream_upsert")
    schema = read_table(spark, data_dir, "skater_logs").schema
    return upsert_stream(spark, table_glob(data_dir, "skater_logs"), schema, state)
