"""Performance tables that join games to what was known about the player at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import join_as_of
from tablewright.plans.requests import fetch_game_logs_by_player
from tablewright.plans.rosters import PLAYER_COLUMNS, roster_entries
from tablewright.sources.tables import read_table

ATTRIBUTES = [c for c in PLAYER_COLUMNS if c not in ("id", "season_id", "fetched_at")]


def with_attributes_of_the_day(games: DataFrame, entries: DataFrame) -> DataFrame:
    """Each game with the player's attributes on the newest roster fetched by the end of its day.

    A player whom that roster leaves out keeps the entry of an earlier one. Games without any
    entry stay, with NULL attributes. ``same_team`` tells whether the roster names the team that
    the player played for; it lags behind trades. Rosters fetched later change nothing, so a
    trade neither rewrites nor multiplies games.
    """
    listed = entries.select(
        F.col("id").alias("playerId"),
        F.col("season_id").alias("seasonId"),
        F.to_date("fetched_at").alias("gameDate"),
        F.col("fetched_at").alias("roster_at"),
        "fetch_id",
        "_pos",
        *ATTRIBUTES,
    )
    joined = join_as_of(games, listed, ["playerId", "seasonId"], "gameDate", ["roster_at", "fetch_id", "_pos"])
    attributes = [F.col(f"known.{c}").alias(c) for c in [*ATTRIBUTES, "roster_at"]]
    same_team = F.when(F.col("known").isNotNull(), F.coalesce(F.col("known.currentTeam") == F.col("teamAbbrev"), F.lit(False)))
    return joined.select(*games.columns, *attributes, same_team.alias("same_team"))


# ---------------------------------------------------------------- jobs


def performance_as_of_game(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The season's fetched games with each player's roster attributes as known on the day of the game."""
    games = fetch_game_logs_by_player(spark, data_dir, out_dir=out_dir)
    return with_attributes_of_the_day(games, roster_entries(read_table(spark, data_dir, "roster_snapshots"), keep_order=True))


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

# Attributes of the day for the rows of ``games``, from roster ``entries``: every earlier entry is tried.
AS_OF_GAME_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS n FROM games),
tried AS (SELECT g.n, e.* FROM numbered g JOIN entries e
          ON e.id = g.playerId AND e.season_id = g.seasonId AND e.fetched_at < g.gameDate + INTERVAL 1 DAY
          QUALIFY row_number() OVER (PARTITION BY g.n ORDER BY e.fetched_at DESC, e.fetch_id DESC, e._pos DESC) = 1)
SELECT g.* EXCLUDE (n), {", ".join(f"t.{c}" for c in ATTRIBUTES)}, t.fetched_at AS roster_at,
       CASE WHEN t.n IS NOT NULL THEN coalesce(t.currentTeam = g.teamAbbrev, false) END AS same_team
FROM numbered g LEFT JOIN tried t USING (n)
"""
