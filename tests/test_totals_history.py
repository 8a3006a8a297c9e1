"""Season totals over the loads of a few games made up for the test."""

import datetime as dt

from tablewright.plans.totals_history import totals_by_load

SCHEMA = "gameDate date, gameId long, playerId long, seasonId long, gameTypeId long, goals long, assists long, points long, fetched_at timestamp_ntz"


def game(game_id, load, points, hour=5, season=1):
    goals = None if points is None else points
    return dt.date(2024, 1, 1), game_id, 7, season, 2, goals, 0, points, dt.datetime(2024, 1, load, hour)


def test_corrections_conflicts_and_repeats(spark):
    rows = [
        game(1, 2, 3), game(1, 2, 3),  # one record landed twice
        game(2, 2, None),
        game(1, 3, 3),  # fetched again, unchanged
        game(1, 4, 1, hour=6), game(1, 4, 9, hour=5),  # corrected; the day's last fetch counts
        game(2, 5, 4), game(2, 5, 5),  # two answers at once: the game counts for nothing
        game(2, 6, 5),
        game(1, 7, 1, season=2),  # moved to another season
    ]
    found = totals_by_load(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.seasonId, r.load_day.day, r.games, r.goals, r.points, r.points_change) for r in found) == [
        (1, 2, 2, 3, 3, 3),
        (1, 4, 2, 1, 1, -2),
        (1, 5, 1, 1, 1, 0),
        (1, 6, 2, 6, 6, 5),
        (1, 7, 1, 5, 5, -1),
        (2, 7, 1, 1, 1, 1),
    ]
