"""Runs that fail or are repeated on the same folder leave earlier output intact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from tablewright.operators import tables
from tablewright.plans import ingest, runs, subscribers

SUBSCRIBERS = (
    "uuid bigint, name string, dob string, sex string, contact_info string, job_id string, "
    "num_course_taken string, current_career_path_id string, time_spent_hrs string"
)


def _subscriber_folder(spark, folder, job_id):
    row = (1, "Ann Lee", "1990-01-01", "F", '{"mailing_address": "1 Elm St", "email": "a@b.example"}', job_id, "3", "1", "5.5")
    spark.createDataFrame([row], SUBSCRIBERS).write.parquet(f"{folder}/subscribers.parquet")
    spark.createDataFrame([(1, "data", 20)], "career_path_id bigint, career_path_name string, hours_to_complete bigint").write.parquet(f"{folder}/career_paths.parquet")
    spark.createDataFrame([(7, "analyst", 50)], "job_id bigint, job_category string, avg_salary bigint").write.parquet(f"{folder}/job_roles.parquet")
    return str(folder)


def _log_folder(spark, folder, lines):
    spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string").write.parquet(f"{folder}/run_log_lines.parquet")
    return str(folder)


def test_later_logs_leave_earlier_promotions(spark, tmp_path, data_root):
    log = spark.read.parquet(f"{data_root}/sf0.01/run_log_lines.parquet")
    whole, state = str(tmp_path / "whole"), str(tmp_path / "state")
    log.write.parquet(f"{whole}/run_log_lines.parquet")
    promoted = runs.publish_gate(spark, whole, state).where("published").count()
    failing = _log_folder(spark, tmp_path / "failing", ["01/02/2024 10:00:00 - ERROR - Version 999999: could not write"])
    runs.publish_gate(spark, failing, state)
    assert promoted and spark.read.parquet(f"{state}/promoted").count() == promoted


def test_unfinished_version_is_not_current(spark, tmp_path):
    table = str(tmp_path / "t")
    first = tables.write_version(spark.range(3).toDF("id"), table)
    with pytest.raises(Exception):
        tables.write_version(spark.range(3).select(F.raise_error(F.lit("stop")).alias("id")), table)
    assert tables.current_version(spark, table) == first


def test_landing_a_load_again_replaces_it(spark, tmp_path):
    staging = str(tmp_path / "s")
    rows = spark.createDataFrame([(1, dt.datetime(2024, 5, 1, 8)), (2, dt.datetime(2024, 5, 2, 8))], "id int, at timestamp_ntz")
    tables.land_loads(rows, staging, "at")
    tables.land_loads(rows.where("id = 2"), staging, "at")
    assert sorted(r.id for r in spark.read.parquet(staging).collect()) == [1, 2]


def test_interrupted_upsert_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    rows = lambda *r: spark.createDataFrame(list(r), "day int, id int, v string")
    tables.upsert_partitions(spark, table, rows((1, 1, "a"), (1, 2, "b"), (2, 3, "c")), ["day", "id"], "day")

    def stop(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(tables, "swap_in", stop)
    with pytest.raises(RuntimeError):
        tables.upsert_partitions(spark, table, rows((1, 2, "B")), ["day", "id"], "day")
    monkeypatch.undo()
    tables.delete_own_folder(spark, f"{table}/day=1")  # as if the swap had stopped half way
    tables.upsert_partitions(spark, table, rows((2, 4, "d")), ["day", "id"], "day")
    found = sorted(tuple(r) for r in tables.read_managed(spark, table).select("day", "id", "v").collect())
    assert found == [(1, 1, "a"), (1, 2, "B"), (2, 3, "c"), (2, 4, "d")]


def test_catalog_keeps_tables_of_others(spark, sf_dir):
    ingest.create_namespace(spark, "stats")
    spark.sql("DROP TABLE IF EXISTS stats.skater_logs")
    spark.range(2).write.saveAsTable("stats.skater_logs")
    try:
        ingest.catalog_listing(spark, sf_dir)
        assert spark.table("stats.skater_logs").count() == 2
    finally:
        spark.sql("DROP TABLE stats.skater_logs")


def test_performance_tables_hold_each_game_once_after_two_loads(spark, sf_dir, tmp_path):
    out = str(tmp_path / "p")
    first = {r.table_name: r for r in ingest.performance_upsert(spark, sf_dir, out).collect()}
    second = {r.table_name: r for r in ingest.performance_upsert(spark, sf_dir, out).collect()}
    current = ingest.latest_records(ingest.skater_facts(spark, sf_dir)).count()
    assert first == second
    assert first["skater_performance"].staged_rows == first["skater_performance"].production_rows == current


def test_a_table_that_lost_its_schema_keeps_its_rows(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = lambda schema, *r: spark.createDataFrame(list(r), schema)
    tables.upsert_partitions(spark, table, rows("day int, id int", (1, 1), (2, 2)), ["day", "id"], "day")
    tables.upsert_partitions(spark, table, rows("day int, id int, v string", (2, 3, "c")), ["day", "id"], "day")
    newest = max(tables.list_subfolders(spark, f"{table}/_schema"))
    tables.delete_own_folder(spark, f"{table}/_schema/{newest}")
    tables.upsert_partitions(spark, table, rows("day int, id int, v string", (1, 4, "d")), ["day", "id"], "day")
    found = sorted((r.day, r.id, r.v) for r in tables.read_managed(spark, table).collect())
    assert found == [(1, 1, None), (1, 4, "d"), (2, 2, None), (2, 3, "c")]
    tables.delete_own_folder(spark, f"{table}/_schema")
    with pytest.raises(tables.SchemaMissing):
        tables.upsert_partitions(spark, table, rows("day int, id int", (1, 5)), ["day", "id"], "day")
    assert spark.read.parquet(table).count() == 4


def test_staged_csv_holds_the_exported_rows(spark, sf_dir, tmp_path):
    staged = ingest.performance_csv_stage(spark, sf_dir, str(tmp_path / "s")).first()
    exported, _ = ingest.performance_rows(spark, sf_dir)
    loaded = spark.table(staged.table_name)
    assert loaded.dtypes == exported.dtypes and staged.rows == exported.count()
    assert_same_rows(rows_of_spark(loaded), rows_of_spark(exported), "staged rows")
