"""Games with the roster attributes of their day."""

import datetime as dt

import duckdb
import pytest

from helpers import assert_same_rows, rows_of_duck, rows_of_spark
from tablewright.operators.relational import join_as_of
from tablewright.plans.performance import AS_OF_GAME_SQL, performance_as_of_game
from tablewright.plans.requests import fetch_game_logs_by_player
from tablewright.plans.rosters import roster_entries


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_attributes_equal_those_found_by_trying_every_earlier_roster(spark, data_root, tmp_path, scale):
    data_dir = f"{data_root}/{scale}"
    fetch_game_logs_by_player(spark, data_dir, out_dir=f"{tmp_path}/fetch").write.parquet(f"{tmp_path}/games")
    roster_entries(spark.read.parquet(f"{data_dir}/roster_snapshots.parquet"), keep_order=True).write.parquet(f"{tmp_path}/entries")
    con = duckdb.connect()
    for view in ("games", "entries"):
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tmp_path}/{view}/*.parquet')")
    # each run requests anew, but an answer keeps the time it landed at
    actual = rows_of_spark(performance_as_of_game(spark, data_dir, f"{tmp_path}/out"))
    assert_same_rows(actual, rows_of_duck(con, AS_OF_GAME_SQL), scale)
    assert len(actual) == con.execute("SELECT count(*) FROM games").fetchone()[0] > 0


def test_as_of_join_keeps_rows_and_looks_back_only(spark):
    day = lambda n: dt.date(2024, 1, n)
    left = spark.createDataFrame([(1, day(1)), (1, day(3)), (1, day(3)), (1, day(9)), (2, day(5)), (None, day(9))], "k int, at date")
    right = spark.createDataFrame(
        [(1, day(2), 1, None), (1, day(3), 2, "b"), (1, day(3), 1, "a"), (1, day(10), 1, "late"), (None, day(1), 1, "x"), (3, day(1), 1, "y")],
        "k int, at date, n int, v string",
    )
    found = [(r.k, r.at.day, r.known and (r.known.n, r.known.v)) for r in join_as_of(left, right, ["k"], "at", ["n"]).collect()]
    expected = [(1, 1, None), (1, 3, (2, "b")), (1, 3, (2, "b")), (1, 9, (2, "b")), (2, 5, None), (None, 9, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    only_nulls = join_as_of(left, right.where("at < '2024-01-03'"), ["k"], "at", ["n"]).where("k = 1 AND at > '2024-01-02'")
    assert [r.known.v for r in only_nulls.collect()] == [None] * 3
