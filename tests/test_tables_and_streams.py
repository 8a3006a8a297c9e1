"""Table maintenance, exports, publishing and streaming: round trips, replays and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from tablewright.operators.tables import (
    SchemaConflict,
    KeyViolation,
    declared_schema,
    merge_rows,
    read_managed,
    replace_by_key,
    upsert_partitions,
    widen_schema,
)
from tablewright.streaming.attempt_outcomes import outcome_stream
from tablewright.streaming.game_log_upsert import read_quarantine, upsert_stream
from tablewright.streaming.run_log_audit import audit_stream


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_merge_overwrites_with_nulls_and_keeps_target_only_columns(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k bigint, v string, old string")
    batch = spark.createDataFrame([(2, None, "p"), (3, "c", "q")], "k bigint, v string, new string")
    got = rows_of_spark(merge_rows(target, batch, ["k"], ["k", "v", "old", "new"]))
    assert sorted(got) == [(1, "a", "x", None), (2, None, "y", "p"), (3, "c", None, "q")]


def test_replace_by_key_takes_the_last_row_wholly(spark):
    target = spark.createDataFrame([(2, "b", "y"), (4, "d", "z")], "k bigint, v string, extra string")
    rows = spark.createDataFrame([(2, "c", 1), (2, "d", 2), (None, "n", 3)], "k bigint, v string, seq bigint")
    got = rows_of_spark(replace_by_key(target, rows, ["k"], ["seq"]))
    assert sorted(got, key=lambda r: r[0]) == [(2, "d", None), (4, "d", "z")]


def test_widen_schema_appends_and_rejects_retyping(spark):
    a = spark.createDataFrame([], "k bigint, v string").schema
    b = spark.createDataFrame([], "n double, k bigint, w int").schema
    widened, added = widen_schema(a, b)
    assert widened.fieldNames() == ["k", "v", "n", "w"] and added == ["n", "w"]
    with pytest.raises(SchemaConflict):
        widen_schema(a, spark.createDataFrame([], "k string").schema)


def test_partition_upsert_is_idempotent_and_grows_columns(spark, scratch):
    table = f"{scratch}/prod"
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    initial = spark.createDataFrame([(d1, 1, 10), (d2, 2, 20)], "day date, k bigint, v bigint")
    upsert_partitions(spark, table, initial, ["day", "k"], "day")
    batch = spark.createDataFrame([(d2, 2, None, "n"), (d2, 3, 30, "m")], "day date, k bigint, v bigint, extra string")
    added = upsert_partitions(spark, table, batch, ["day", "k"], "day")
    assert added == ["extra"]
    once = sorted(rows_of_spark(read_managed(spark, table)), key=lambda r: r[1])
    assert once == [(d1, 1, 10, None), (d2, 2, None, "n"), (d2, 3, 30, "m")]
    upsert_partitions(spark, table, batch, ["day", "k"], "day")
    twice = sorted(rows_of_spark(read_managed(spark, table)), key=lambda r: r[1])
    assert twice == once
    assert declared_schema(spark, table).fieldNames() == ["day", "k", "v", "extra"]


def test_partition_upsert_rejects_repeated_or_null_keys(spark, scratch):
    d1 = dt.date(2024, 1, 1)
    repeated = spark.createDataFrame([(d1, 1, 1), (d1, 1, 2)], "day date, k bigint, v bigint")
    with pytest.raises(KeyViolation):
        upsert_partitions(spark, f"{scratch}/t", repeated, ["day", "k"], "day")
    nulls = spark.createDataFrame([(d1, None, 1)], "day date, k bigint, v bigint")
    with pytest.raises(KeyViolation):
        upsert_partitions(spark, f"{scratch}/t", nulls, ["day", "k"], "day")


def _land(spark, df, folder, parts):
    """Add ``df`` to ``folder`` as ``parts`` new files so a stream sees several batches."""
    df.repartition(parts).write.mode("append").parquet(folder)


def _drop_last_commit(checkpoint):
    """Forget the last committed batch so a restart replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_log_stream_matches_batch_audit_across_batches_restart_and_replay(spark, sf_dir, scratch):
    from tablewright.plans.runs import run_log_audit

    lines = spark.read.parquet(f"{sf_dir}/run_log_lines.parquet")
    first, second = lines.where("line_no % 2 = 0"), lines.where("line_no % 2 = 1")
    _land(spark, first, f"{scratch}/in", 3)
    audit_stream(spark, f"{scratch}/in", f"{scratch}/state", max_files_per_trigger=1)
    _land(spark, second, f"{scratch}/in", 3)
    audit_stream(spark, f"{scratch}/in", f"{scratch}/state", max_files_per_trigger=1)
    _drop_last_commit(f"{scratch}/state/checkpoint")
    final = audit_stream(spark, f"{scratch}/in", f"{scratch}/state", max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(final), rows_of_spark(run_log_audit(spark, sf_dir)), "stream audit")


def test_attempt_stream_matches_batch_outcomes_in_any_order(spark, sf_dir, scratch):
    from tablewright.plans.words import session_outcomes

    attempts = spark.read.parquet(f"{sf_dir}/guess_attempts.parquet")
    late, early = attempts.where("attempt_no >= 3"), attempts.where("attempt_no < 3")
    _land(spark, late, f"{scratch}/in", 2)
    outcome_stream(spark, f"{scratch}/in", f"{scratch}/state", max_files_per_trigger=1)
    _land(spark, early, f"{scratch}/in", 2)
    _drop_last_commit(f"{scratch}/state/checkpoint")
    final = outcome_stream(spark, f"{scratch}/in", f"{scratch}/state", max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(final), rows_of_spark(session_outcomes(spark, sf_dir)), "stream outcomes")


def test_game_log_stream_keeps_the_latest_fetch_whatever_the_batch_order(spark, sf_dir, scratch):
    from tablewright.plans.game_logs import game_log_quarantine, latest_game_records

    raw = spark.read.parquet(f"{sf_dir}/skater_logs.parquet")
    cutoff = F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz")
    _land(spark, raw.where(F.col("fetched_at") >= cutoff), f"{scratch}/in", 2)
    upsert_stream(spark, f"{scratch}/in", raw.schema, f"{scratch}/state", max_files_per_trigger=1)
    _land(spark, raw.where(F.col("fetched_at") < cutoff), f"{scratch}/in", 2)
    _drop_last_commit(f"{scratch}/state/checkpoint")
    # as if the run had stopped between deleting a day and replacing it
    day = spark.read.parquet(f"{scratch}/state/landed/batch=1").agg(F.min("gameDate")).first()[0]
    shutil.rmtree(f"{scratch}/state/production/gameDate={day}")
    final = upsert_stream(spark, f"{scratch}/in", raw.schema, f"{scratch}/state", max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(final), rows_of_spark(latest_game_records(spark, sf_dir)), "stream upsert")
    skater_bad = game_log_quarantine(spark, sf_dir).where("source = 'skater'")
    assert_same_rows(rows_of_spark(read_quarantine(spark, f"{scratch}/state")), rows_of_spark(skater_bad), "quarantine")


def test_paced_fetch_requests_each_key_once_and_keeps_failures(spark):
    import time

    from tablewright.sources.fetch import fetch_by_key

    def fetcher(record):
        # a made-up service for the test: key 3 always fails
        if record["playerId"] == 3:
            raise ValueError("service said no")
        return f'{{"player": {record["playerId"]}}}'

    keys = spark.createDataFrame([(i % 12,) for i in range(40)], "playerId bigint")
    start = time.monotonic()
    rows = fetch_by_key(keys, ["playerId"], fetcher, requests_per_second=40, partitions=2).collect()
    elapsed = time.monotonic() - start
    assert sorted(r["playerId"] for r in rows) == list(range(12))
    failed = [r for r in rows if r["error"] is not None]
    assert [r["playerId"] for r in failed] == [3] and failed[0]["payload"] is None
    assert all(r["payload"] == f'{{"player": {r["playerId"]}}}' for r in rows if r["playerId"] != 3)
    assert elapsed >= 0.2


def _write_learner_tables(spark, folder, contact):
    # made-up learners, paths and jobs for the test
    spark.createDataFrame(
        [(1, "Ana Lee", "1990-01-01", "F", contact, "1.0", "2.0", "1.0", "30.5")],
        "uuid bigint, name string, dob string, sex string, contact_info string, job_id string, "
        "num_course_taken string, current_career_path_id string, time_spent_hrs string",
    ).write.mode("overwrite").parquet(f"{folder}/subscribers.parquet")
    spark.createDataFrame([(1, "data", 20)], "career_path_id bigint, career_path_name string, hours_to_complete bigint").write.mode(
        "overwrite"
    ).parquet(f"{folder}/career_paths.parquet")
    spark.createDataFrame([(1, "analytics", 1000)], "job_id bigint, job_category string, avg_salary bigint").write.mode(
        "overwrite"
    ).parquet(f"{folder}/job_roles.parquet")


def test_game_log_stream_drops_conflicts_across_batches_until_a_later_fetch(spark, sf_dir, scratch):
    raw = spark.read.parquet(f"{sf_dir}/skater_logs.parquet")
    template = raw.where(F.col("gameDate") == "2021-01-13").where(F.col("toi").rlike("^[0-9]+:[0-9]+$")).limit(1)
    t1 = F.lit("2021-01-14 10:00:00").cast("timestamp_ntz")
    t2 = F.lit("2021-02-14 10:00:00").cast("timestamp_ntz")
    first = template.withColumn("fetched_at", t1).withColumn("goals", F.lit(1).cast("long"))
    rival = template.withColumn("fetched_at", t1).withColumn("goals", F.lit(2).cast("long"))
    later = template.withColumn("fetched_at", t2).withColumn("goals", F.lit(3).cast("long"))
    state = f"{scratch}/state"
    _land(spark, first, f"{scratch}/in", 1)
    assert [r["goals"] for r in upsert_stream(spark, f"{scratch}/in", raw.schema, state).collect()] == [1]
    _land(spark, rival, f"{scratch}/in", 1)
    assert upsert_stream(spark, f"{scratch}/in", raw.schema, state).count() == 0
    _land(spark, later, f"{scratch}/in", 1)
    assert [r["goals"] for r in upsert_stream(spark, f"{scratch}/in", raw.schema, state).collect()] == [3]
