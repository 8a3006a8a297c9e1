"""Leaderboards and trends over the current game records.

Games are first reduced to one row per player and season (a partial aggregation), and only
then joined to the player dimension, so the join carries players, not games. Rankings use
``row_number() <= k``, which Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.parse import display_label, safe_ratio, save_ratio
from tablewright.operators.relational import top_k_per_group
from tablewright.operators.timeseries import daily_calendar, interpolate_inside, rolling_mean
from tablewright.plans.game_logs import (
    LATEST_GOALIES_CTE,
    LATEST_SKATERS_CTE,
    latest_goalie_games,
    latest_skater_games,
)
from tablewright.plans.rosters import ROSTER_CTE, load_player_dimension

REGULAR_SEASON = 2


def scorer_board(latest_skaters: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the ``k`` skaters with most regular-season points.

    Skaters are grouped by first name, last name and current team (groups with a missing
    part are dropped); ties on points are broken by those three, ascending.
    """
    measures = ["goals", "assists", "points"]
    per_player = (
        latest_skaters.where(F.col("gameTypeId") == REGULAR_SEASON)
        .groupBy("seasonId", "playerId")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    names = players.select(
        F.col("id").alias("_pid"), "firstName", "lastName", F.col("currentTeam").alias("team")
    )
    named = per_player.join(names, per_player["playerId"] == names["_pid"], "left").where(
        F.col("firstName").isNotNull() & F.col("lastName").isNotNull() & F.col("team").isNotNull()
    )
    grouped = named.groupBy("seasonId", "firstName", "lastName", "team").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures]
    )
    ranked = top_k_per_group(
        grouped,
        ["seasonId"],
        [F.col("points").desc(), F.col("firstName").asc(), F.col("lastName").asc(), F.col("team").asc()],
        k,
    )
    return ranked.select(
        "seasonId",
        "rank",
        "firstName",
        "lastName",
        "team",
        *measures,
        display_label("firstName", "lastName", "team").alias("label"),
    )


def goalie_totals(goalie_games: DataFrame) -> DataFrame:
    """Per goalie, season and game type: summed shots and goals against, games, save rate."""
    agg = goalie_games.groupBy("seasonId", "gameTypeId", "playerId").agg(
        F.coalesce(F.sum("shotsAgainst"), F.lit(0)).cast("long").alias("shotsAgainst"),
        F.coalesce(F.sum("goalsAgainst"), F.lit(0)).cast("long").alias("goalsAgainst"),
        F.count(F.lit(1)).alias("gamesPlayed"),
    )
    return agg.withColumn("savePct", save_ratio("goalsAgainst", "shotsAgainst"))


def games_thresholds(goalie_games: DataFrame, players: DataFrame, share: float = 0.35) -> DataFrame:
    """Per season, the appearances a goalie needs to qualify for the save leaderboard.

    Regular-season goalie rows are counted per current team of the player (players without
    a team are dropped), averaged over teams, multiplied by ``share`` and rounded half to
    even.
    """
    per_player = (
        goalie_games.where(F.col("gameTypeId") == REGULAR_SEASON)
        .groupBy("seasonId", "playerId")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    teams = players.select(F.col("id").alias("_pid"), "currentTeam")
    per_team = (
        per_player.join(teams, per_player["playerId"] == teams["_pid"], "left")
        .where(F.col("currentTeam").isNotNull())
        .groupBy("seasonId", "currentTeam")
        .agg(F.sum("_n").alias("_rows"))
    )
    return per_team.groupBy("seasonId").agg(F.avg("_rows").alias("mean_rows_per_team")).withColumn(
        "threshold", F.bround(F.col("mean_rows_per_team") * F.lit(share), 0).cast("long")
    )


def save_leaders(goalie_games: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """Per season, the ``k`` best regular-season save rates among goalies above the threshold."""
    totals = goalie_totals(goalie_games.where(F.col("gameTypeId") == REGULAR_SEASON))
    thresholds = games_thresholds(goalie_games, players).select("seasonId", "threshold")
    qualified = totals.join(thresholds, "seasonId", "inner").where(F.col("gamesPlayed") > F.col("threshold"))
    ranked = top_k_per_group(
        qualified, ["seasonId"], [F.col("savePct").desc_nulls_last(), F.col("playerId").asc()], k
    )
    return ranked.select(
        "seasonId", "rank", "playerId", "shotsAgainst", "goalsAgainst", "gamesPlayed", "savePct", "threshold"
    )


def rolling_saves(goalie_games: DataFrame, partition=("seasonId", "gameTypeId", "playerId")) -> DataFrame:
    """Each goalie game with its save ratio and the mean ratio over the goalie's last five games."""
    with_ratio = goalie_games.withColumn("ratio", save_ratio("goalsAgainst", "shotsAgainst"))
    return rolling_mean(with_ratio, list(partition), ["gameDate", "gameId"], "ratio", 5, "rolling")


def calendar_of_rolling(rolled: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Align rolling values to a daily calendar per season and interpolate inside gaps.

    The calendar runs from the season's first to last game day of the given rows, for every
    player with a game that season. A day with games takes the value of its last game by
    game id. Columns ``carried`` along have one value per player and season.
    """
    member = ["playerId", *carried]
    known = rolled.groupBy("seasonId", *member, F.col("gameDate").alias("day")).agg(F.max_by("rolling", "gameId").alias("value"))
    return interpolate_inside(daily_calendar(known, ["seasonId"], member), ["seasonId", "playerId"], "day", "value")


def leader_trend(goalie_games: DataFrame, players: DataFrame) -> DataFrame:
    """Daily, gap-filled rolling save rate of each season's five leaders, with label and overall rate.

    The five leaders are chosen first and their label and overall rate travel with their
    games, so the windows and the calendar only ever see those goalies.
    """
    labels = players.select(F.col("id").alias("playerId"), display_label("firstName", "lastName", "currentTeam").alias("label"))
    leaders = save_leaders(goalie_games, players).select("seasonId", "playerId", F.col("savePct").alias("overall")).join(labels, "playerId", "left")
    games = goalie_games.where(F.col("gameTypeId") == REGULAR_SEASON).join(leaders, ["seasonId", "playerId"])
    daily = calendar_of_rolling(rolling_saves(games, ("seasonId", "playerId")), ("label", "overall"))
    return daily.select("seasonId", "playerId", "day", F.col("value").alias("rolling"), "label", "overall")


def decision_record(goalie_games: DataFrame) -> DataFrame:
    """Per goalie, season and game type: appearances, starts, wins, regulation and overtime
    losses, games without a decision, shutouts and the share of decisions won."""
    decided = F.col("decision").isin("W", "L", "O")
    agg = goalie_games.groupBy("seasonId", "gameTypeId", "playerId").agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("gamesStarted"), F.lit(0)).cast("long").alias("starts"),
        F.count_if(F.col("decision") == "W").alias("wins"),
        F.count_if(F.col("decision") == "L").alias("losses"),
        F.count_if(F.col("decision") == "O").alias("ot_losses"),
        F.count_if(~F.coalesce(decided, F.lit(False))).alias("no_decision"),
        F.coalesce(F.sum("shutouts"), F.lit(0)).cast("long").alias("shutouts"),
    )
    return agg.withColumn(
        "win_share", safe_ratio("wins", F.col("wins") + F.col("losses") + F.col("ot_losses"))
    )


# ---------------------------------------------------------------- jobs


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the ten skaters with most regular-season points, with a display label."""
    return scorer_board(latest_skater_games(spark, data_dir), load_player_dimension(spark, data_dir))


def goalie_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per goalie, season and game type: shots and goals against, games and save rate."""
    return goalie_totals(latest_goalie_games(spark, data_dir))


def min_games_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the minimum appearances to qualify for the save leaderboard."""
    return games_thresholds(latest_goalie_games(spark, data_dir), load_player_dimension(spark, data_dir))


def qualified_save_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the five best save rates among qualified goalies."""
    return save_leaders(latest_goalie_games(spark, data_dir), load_player_dimension(spark, data_dir))


def rolling_save_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every goalie game with its save ratio and its five-game rolling mean."""
    return rolling_saves(latest_goalie_games(spark, data_dir)).select(
        "seasonId", "gameTypeId", "playerId", "gameId", "gameDate", "ratio", "rolling"
    )


def daily_goalie_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every goalie's regular-season rolling save rate on a daily calendar per season."""
    rolled = rolling_saves(latest_goalie_games(spark, data_dir)).where(F.col("gameTypeId") == REGULAR_SEASON)
    return calendar_of_rolling(rolled).select("seasonId", "playerId", "day", "value")


def skater_rolling_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regular-season skater game with points and the mean over the skater's last
    five games of the season (current included)."""
    games = latest_skater_games(spark, data_dir).where(F.col("gameTypeId") == REGULAR_SEASON)
    rolled = rolling_mean(games, ["seasonId", "playerId"], ["gameDate", "gameId"], "points", 5, "rolling")
    return rolled.select("seasonId", "playerId", "gameId", "gameDate", "points", "rolling")


def goalie_decision_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win, loss and shutout record of every goalie per season and game type."""
    return decision_record(latest_goalie_games(spark, data_dir))


def leader_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trend of each season's five save leaders."""
    return leader_trend(latest_goalie_games(spark, data_dir), load_player_dimension(spark, data_dir))


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

# Ten best regular-season scorers per season.
TOP_SCORERS_SQL = f"""
WITH {LATEST_SKATERS_CTE}, {ROSTER_CTE},
g AS (SELECT l.seasonId, d.firstName, d.lastName, d.currentTeam AS team,
             CAST(coalesce(sum(l.goals), 0) AS BIGINT) AS goals, CAST(coalesce(sum(l.assists), 0) AS BIGINT) AS assists,
             CAST(coalesce(sum(l.points), 0) AS BIGINT) AS points
      FROM latest_skaters l LEFT JOIN dim d ON l.playerId = d.id
      WHERE l.gameTypeId = 2 AND d.firstName IS NOT NULL AND d.lastName IS NOT NULL AND d.currentTeam IS NOT NULL
      GROUP BY l.seasonId, d.firstName, d.lastName, d.currentTeam),
r AS (SELECT *, row_number() OVER (PARTITION BY seasonId ORDER BY points DESC, firstName, lastName, team) AS rank FROM g)
SELECT seasonId, CAST(rank AS INTEGER) AS rank, firstName, lastName, team, goals, assists, points,
       firstName || ' ' || lastName || ' (' || team || ')' AS label
FROM r WHERE rank <= 10
"""

_GOALIE_TOTALS_CTE = f"""{LATEST_GOALIES_CTE},
totals AS (SELECT seasonId, gameTypeId, playerId, CAST(coalesce(sum(shotsAgainst), 0) AS BIGINT) AS shotsAgainst,
                  CAST(coalesce(sum(goalsAgainst), 0) AS BIGINT) AS goalsAgainst, count(*) AS gamesPlayed
           FROM latest_goalies GROUP BY seasonId, gameTypeId, playerId)"""

# Goalie totals per season and game type.
GOALIE_TOTALS_SQL = f"""
WITH {_GOALIE_TOTALS_CTE}
SELECT *, 1 - goalsAgainst / NULLIF(shotsAgainst, 0) AS savePct FROM totals
"""

_THRESHOLD_CTE = f"""{_GOALIE_TOTALS_CTE}, {ROSTER_CTE},
per_team AS (SELECT l.seasonId, d.currentTeam, count(*) AS n FROM latest_goalies l LEFT JOIN dim d ON l.playerId = d.id
             WHERE l.gameTypeId = 2 AND d.currentTeam IS NOT NULL GROUP BY l.seasonId, d.currentTeam),
thresholds AS (SELECT seasonId, avg(n) AS mean_rows_per_team, CAST(round_even(avg(n) * 0.35, 0) AS BIGINT) AS threshold
               FROM per_team GROUP BY seasonId)"""

# Appearances needed to qualify, per season.
THRESHOLD_SQL = f"WITH {_THRESHOLD_CTE} SELECT * FROM thresholds"

_LEADERS_CTE = f"""{_THRESHOLD_CTE},
ranked AS (SELECT t.seasonId, t.playerId, t.shotsAgainst, t.goalsAgainst, t.gamesPlayed,
                  1 - t.goalsAgainst / NULLIF(t.shotsAgainst, 0) AS savePct, h.threshold,
                  row_number() OVER (PARTITION BY t.seasonId
                                     ORDER BY 1 - t.goalsAgainst / NULLIF(t.shotsAgainst, 0) DESC NULLS LAST, t.playerId) AS rank
           FROM totals t JOIN thresholds h USING (seasonId)
           WHERE t.gameTypeId = 2 AND t.gamesPlayed > h.threshold),
leaders AS (SELECT * FROM ranked WHERE rank <= 5)"""

# Five best qualified save rates per season.
SAVE_LEADERS_SQL = f"""
WITH {_LEADERS_CTE}
SELECT seasonId, CAST(rank AS INTEGER) AS rank, playerId, shotsAgainst, goalsAgainst, gamesPlayed, savePct, threshold
FROM leaders
"""

_ROLLING_CTE = f"""{LATEST_GOALIES_CTE},
rolled AS (SELECT seasonId, gameTypeId, playerId, gameId, gameDate, goalsAgainst, shotsAgainst,
                  1 - goalsAgainst / NULLIF(shotsAgainst, 0) AS ratio,
                  avg(1 - goalsAgainst / NULLIF(shotsAgainst, 0)) OVER (
                    PARTITION BY seasonId, gameTypeId, playerId ORDER BY gameDate, gameId
                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling
           FROM latest_goalies)"""

# Save ratio and five-game rolling mean of every goalie game.
ROLLING_SAVE_SQL = f"""
WITH {_ROLLING_CTE} SELECT seasonId, gameTypeId, playerId, gameId, gameDate, ratio, rolling FROM rolled
"""


def _calendar_sql(source: str) -> str:
    """Daily calendar with interpolation over ``source`` (seasonId, playerId, gameId, gameDate, rolling)."""
    return f"""
known AS (SELECT seasonId, playerId, gameDate AS day, first(rolling ORDER BY gameId DESC) AS value
          FROM {source} GROUP BY seasonId, playerId, gameDate),
bounds AS (SELECT seasonId, min(gameDate) AS lo, max(gameDate) AS hi FROM {source} GROUP BY seasonId),
members AS (SELECT DISTINCT seasonId, playerId FROM {source}),
cal AS (SELECT m.seasonId, m.playerId, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS day
        FROM members m JOIN bounds b USING (seasonId)),
aligned AS (SELECT c.seasonId, c.playerId, c.day, k.value FROM cal c LEFT JOIN known k USING (seasonId, playerId, day)),
nb AS (SELECT *,
         last_value(CASE WHEN value IS NOT NULL THEN day END IGNORE NULLS) OVER w1 AS d0,
         last_value(value IGNORE NULLS) OVER w1 AS v0,
         last_value(CASE WHEN value IS NOT NULL THEN day END IGNORE NULLS) OVER w2 AS d1,
         last_value(value IGNORE NULLS) OVER w2 AS v1
       FROM aligned
       WINDOW w1 AS (PARTITION BY seasonId, playerId ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              w2 AS (PARTITION BY seasonId, playerId ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
filled AS (SELECT seasonId, playerId, day,
             coalesce(value, CASE WHEN d0 IS NOT NULL AND d1 IS NOT NULL THEN
                        CASE WHEN d1 = d0 THEN v0 ELSE v0 + (v1 - v0) * (day - d0) / (d1 - d0) END END) AS value
           FROM nb)"""


# Daily, interpolated regular-season rolling save rate of every goalie.
DAILY_CALENDAR_SQL = f"""
WITH {_ROLLING_CTE}, reg AS (SELECT * FROM rolled WHERE gameTypeId = 2), {_calendar_sql('reg')}
SELECT seasonId, playerId, day, value FROM filled
"""

# Daily trend of each season's five save leaders.
LEADER_TREND_SQL = f"""
WITH {_LEADERS_CTE},
lg AS (SELECT g.* FROM latest_goalies g JOIN leaders l USING (seasonId, playerId) WHERE g.gameTypeId = 2),
lr AS (SELECT seasonId, playerId, gameId, gameDate,
              avg(1 - goalsAgainst / NULLIF(shotsAgainst, 0)) OVER (
                PARTITION BY seasonId, playerId ORDER BY gameDate, gameId
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling FROM lg),
overall AS (SELECT seasonId, playerId, 1 - sum(goalsAgainst) / NULLIF(sum(shotsAgainst), 0) AS overall
            FROM lg GROUP BY seasonId, playerId),
{_calendar_sql('lr')}
SELECT f.seasonId, f.playerId, f.day, f.value AS rolling,
       d.firstName || ' ' || d.lastName || ' (' || d.currentTeam || ')' AS label, o.overall
FROM filled f LEFT JOIN overall o USING (seasonId, playerId) LEFT JOIN dim d ON f.playerId = d.id
"""

# Win, loss and shutout record per goalie, season and game type.
DECISION_RECORD_SQL = f"""
WITH {LATEST_GOALIES_CTE}
SELECT seasonId, gameTypeId, playerId, count(*) AS games, CAST(coalesce(sum(gamesStarted), 0) AS BIGINT) AS starts,
       count(*) FILTER (WHERE decision = 'W') AS wins, count(*) FILTER (WHERE decision = 'L') AS losses,
       count(*) FILTER (WHERE decision = 'O') AS ot_losses,
       count(*) FILTER (WHERE decision IS NULL OR decision NOT IN ('W', 'L', 'O')) AS no_decision,
       CAST(coalesce(sum(shutouts), 0) AS BIGINT) AS shutouts,
       count(*) FILTER (WHERE decision = 'W') / NULLIF(count(*) FILTER (WHERE decision IN ('W', 'L', 'O')), 0) AS win_share
FROM latest_goalies GROUP BY seasonId, gameTypeId, playerId
"""

# Five-game rolling points of every regular-season skater game.
SKATER_ROLLING_POINTS_SQL = f"""
WITH {LATEST_SKATERS_CTE}
SELECT seasonId, playerId, gameId, gameDate, points,
       avg(points) OVER (PARTITION BY seasonId, playerId ORDER BY gameDate, gameId
                         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling
FROM latest_skaters WHERE gameTypeId = 2
"""
