"""Fetched game logs against reading each answer with a plain JSON parser."""

import datetime as dt
import json
import re
from collections import Counter

from tablewright.plans.requests import GAME_TYPE, SEASON, fetch_game_logs_by_player
from tablewright.plans.rosters import roster_players


def _seconds(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]+(:[0-9]+){1,2}", text):
        return None
    seconds = 0
    for part in text.split(":"):
        seconds = 60 * seconds + int(part)
    return seconds


def _day(text):
    try:
        return dt.date(*map(int, text.split("-"))) if re.fullmatch(r"[0-9]{4}(-[0-9]{1,2}){2}", text or "") else None
    except ValueError:
        return None


def _games(payload):
    try:
        games = json.loads(payload or "")
    except ValueError:
        return None
    return games if isinstance(games, list) else None


def test_fetched_games_equal_the_newest_readable_answers(spark, sf_dir, tmp_path):
    wanted = {r.id for r in roster_players(spark, sf_dir).where(f"season_id = {SEASON} AND id IS NOT NULL").collect()}
    newest, expected, bad = {}, Counter(), 0
    for r in spark.read.parquet(f"{sf_dir}/game_log_payloads.parquet").where(f"seasonId = {SEASON} AND gameTypeId = {GAME_TYPE}").collect():
        games = _games(r.payload) if r.http_status == 200 else None
        if r.playerId in wanted and games is not None:
            newest[r.playerId] = max(newest.get(r.playerId, (dt.datetime.min, 0, [])), (r.fetched_at, r.response_id, games), key=lambda x: x[:2])
    for player, (at, _, games) in newest.items():
        for g in games:
            day, seconds = _day(g.get("gameDate")), _seconds(g.get("toi"))
            if day and seconds is not None:
                expected[(player, at, g.get("gameId"), day, seconds, g.get("goals"), g.get("shotsAgainst"), g.get("teamAbbrev"))] += 1
            else:
                bad += 1
    found = fetch_game_logs_by_player(spark, sf_dir, out_dir=str(tmp_path))
    columns = ("playerId", "fetched_at", "gameId", "gameDate", "toiInSeconds", "goals", "shotsAgainst", "teamAbbrev")
    assert Counter(tuple(r[c] for c in columns) for r in found.collect()) == expected and expected
    assert {r.playerId for r in spark.read.parquet(f"{tmp_path}/failed").collect()} == wanted - newest.keys()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == bad
