"""Goalie ratings that allow for the opponents faced.

A goalie who mostly meets strong teams saves fewer shots than an equal goalie who does not.
Each save rate is therefore split into the league's average, an effect of the goalie and an
effect of the opponent, fitted to all games of the season at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.parse import save_ratio
from tablewright.operators.effects import crossed_effects
from tablewright.plans.game_logs import latest_goalie_games
from tablewright.plans.leaderboards import REGULAR_SEASON
from tablewright.session import reliable_checkpoint

# Shots' worth of average play added to every goalie and opponent; keeps effects of few shots near 0.
PRIOR_SHOTS = 100.0


def adjusted_save_rates(goalie_games: DataFrame, prior_shots: float = PRIOR_SHOTS) -> DataFrame:
    """Per season and goalie, the save rate as played and as expected against average opponents.

    Regular-season games with shots and a known number of goals count. Games are summed per
    goalie and opponent first; a missing opponent is an opponent of its own.
    """
    games = goalie_games.where((F.col("gameTypeId") == REGULAR_SEASON) & (F.col("shotsAgainst") > 0) & F.col("goalsAgainst").isNotNull())
    opponent = F.coalesce(F.concat(F.lit("="), F.col("opponentAbbrev")), F.lit("")).alias("opponent")
    met = games.groupBy("seasonId", "playerId", opponent).agg(
        F.count(F.lit(1)).alias("gamesPlayed"), F.sum("shotsAgainst").alias("shotsAgainst"), F.sum("goalsAgainst").alias("goalsAgainst")
    )
    met = reliable_checkpoint(met)  # small, and used in every step below
    rate = save_ratio("goalsAgainst", "shotsAgainst")
    sums = [F.sum(c).alias(c) for c in ("gamesPlayed", "shotsAgainst", "goalsAgainst")]
    league = met.groupBy("seasonId").agg(*sums).select("seasonId", rate.alias("league_pct"))
    surplus = F.col("shotsAgainst") * (1 - F.col("league_pct")) - F.col("goalsAgainst")
    cells = met.join(league, "seasonId").withColumn("surplus", surplus)
    effects = crossed_effects(cells, "seasonId", "playerId", "opponent", "shotsAgainst", "surplus", prior_shots)
    totals = met.groupBy("seasonId", "playerId").agg(*sums)
    return totals.join(league, "seasonId").join(effects, ["seasonId", "playerId"]).select(
        "seasonId",
        "playerId",
        "gamesPlayed",
        "shotsAgainst",
        rate.alias("savePct"),
        "league_pct",
        (F.col("league_pct") + F.col("effect")).alias("adjusted_pct"),
    )


# ---------------------------------------------------------------- jobs


def opponent_adjusted_save_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each goalie's save rate per season after allowing for the opponents faced."""
    return adjusted_save_rates(latest_goalie_games(spark, data_dir))
