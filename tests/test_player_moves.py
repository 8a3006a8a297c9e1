"""Players who change teams or attributes, on roster entries made up for the tests."""

import datetime as dt

from tablewright.plans.rosters import PLAYER_FIELDS, multi_team_players, player_versions


def entries(spark, *rows):
    """Each row is (fetch_id, day fetched, team, player id, sweater number)."""
    schema = "fetch_id long, season_id long, fetched_at timestamp_ntz, currentTeam string, _pos int, "
    schema += ", ".join(f"{name} {kind or 'string'}" for name, kind in PLAYER_FIELDS)
    blank = {name: None for name, _ in PLAYER_FIELDS}
    made = [
        {"fetch_id": f, "season_id": 20242025, "fetched_at": dt.datetime(2024, 10, d), "currentTeam": t, "_pos": i, **blank, "id": p, "sweaterNumber": n}
        for i, (f, d, t, p, n) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(r.values()) for r in made], schema)


def test_a_player_on_two_rosters_was_traded(spark):
    rows = entries(spark, (1, 1, "BBB", 7, 9), (2, 5, "AAA", 7, 9), (3, 6, "AAA", 7, 9), (4, 1, "AAA", 8, 1))
    found = [tuple(r) for r in multi_team_players(rows).collect()]
    assert found == [(20242025, 7, 2, "BBB,AAA", dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 6))]


def test_values_that_return_begin_a_new_version(spark):
    rows = entries(spark, (1, 1, "AAA", 7, 9), (2, 2, "AAA", 7, 9), (3, 3, "AAA", 7, None), (4, 4, "AAA", 7, 9), (4, 4, "AAA", 7, 5))
    found = player_versions(rows).orderBy("version").select("version", "valid_from", "valid_to", "sweaterNumber").collect()
    day = lambda n: dt.datetime(2024, 10, n)
    assert [tuple(r) for r in found] == [(1, day(1), day(3), 9), (2, day(3), day(4), None), (3, day(4), None, 5)]
