"""Opponent-adjusted save rates against a plain solution of the whole least-squares problem."""

import numpy as np
import pytest

from tablewright.plans.game_logs import latest_goalie_games
from tablewright.plans.goalie_ratings import adjusted_save_rates, opponent_adjusted_save_pct

COLUMNS = "seasonId long, gameTypeId long, playerId long, opponentAbbrev string, shotsAgainst long, goalsAgainst long"


def plain_rates(games, prior):
    """Adjusted rates by season and goalie, one equation for each game and each effect."""
    seasons = {}
    for g in games:
        if g.gameTypeId == 2 and (g.shotsAgainst or 0) > 0 and g.goalsAgainst is not None:
            seasons.setdefault(g.seasonId, []).append(g)
    found = {}
    for season, rows in seasons.items():
        league = 1 - sum(g.goalsAgainst for g in rows) / sum(g.shotsAgainst for g in rows)
        names = list({("goalie", g.playerId) for g in rows} | {("opponent", g.opponentAbbrev) for g in rows})
        left, right = np.zeros((len(rows) + len(names), len(names))), np.zeros(len(rows) + len(names))
        for i, g in enumerate(rows):
            root = g.shotsAgainst**0.5
            left[i, names.index(("goalie", g.playerId))] = left[i, names.index(("opponent", g.opponentAbbrev))] = root
            right[i] = root * (1 - g.goalsAgainst / g.shotsAgainst - league)
        left[len(rows) :] = np.eye(len(names)) * prior**0.5
        effects = np.linalg.lstsq(left, right, rcond=None)[0]
        found |= {(season, name): league + e for (kind, name), e in zip(names, effects) if kind == "goalie"}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rates_equal_a_plain_solution(spark, data_root, scale):
    found = {(r.seasonId, r.playerId): r.adjusted_pct for r in opponent_adjusted_save_pct(spark, f"{data_root}/{scale}").collect()}
    expected = plain_rates(latest_goalie_games(spark, f"{data_root}/{scale}").collect(), 100.0)
    assert found == pytest.approx(expected, abs=1e-9) and expected


def test_goalies_are_compared_within_all_batches(spark):
    """Made-up games: few goalies a batch, a missing and an empty opponent, heavy and light goalies."""
    rng = np.random.default_rng(5)
    teams = [None, "", "A", "B", "a"]
    rows = [(s, 2, p, teams[rng.integers(5)], int(rng.integers(1, 90_000 if p == 1 else 60)), int(rng.integers(0, 9))) for s in (1, 2) for p in range(40) for _ in range(3)]
    rows += [(1, 2, 99, "A", 0, 0), (1, 2, 98, "A", None, 3), (1, 2, 97, "A", 5, None), (1, 3, 96, "A", 5, 1)]
    games = spark.createDataFrame(rows, COLUMNS)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {(r.seasonId, r.playerId): r.adjusted_pct for r in adjusted_save_rates(games).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == pytest.approx(plain_rates(games.collect(), 100.0), abs=1e-9)


def test_no_games_give_no_rates(spark):
    assert adjusted_save_rates(spark.createDataFrame([], COLUMNS)).collect() == []
