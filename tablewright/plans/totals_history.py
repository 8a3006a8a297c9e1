"""How season totals moved with every load of game records.

Game records arrive in daily loads, some late and some correcting earlier ones. Each load
changes the totals only by the games it touches, so the history is built from those changes
and never by computing the totals of every day anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.relational import newest_row_per_key
from tablewright.plans.game_logs import GAME_KEY, SKATER_FACTS_CTE, skater_facts

TOTALS_KEY = ["seasonId", "gameTypeId", "playerId"]
MEASURES = ["goals", "assists", "points"]


def totals_by_load(facts: DataFrame) -> DataFrame:
    """Season totals of each player after every load that changed them.

    A load is a calendar day of ``fetched_at``. After a load, a game's current record is its
    newest one so far; a game whose newest records differ counts for nothing until a later load
    settles it. A load replaces a game's record by taking the old one off its totals and adding
    the new one to the totals it belongs to, which may be another season's or game type's.
    """
    loaded = facts.select(*GAME_KEY, F.to_date("fetched_at").alias("load_day"), *[c for c in facts.columns if c not in GAME_KEY])
    by_load = Window.partitionBy(*GAME_KEY).orderBy("load_day")
    states = newest_row_per_key(loaded, [*GAME_KEY, "load_day"]).select(
        *GAME_KEY,
        "load_day",
        F.when(F.col("row").isNotNull(), F.struct("row.seasonId", "row.gameTypeId", *[f"row.{m}" for m in MEASURES])).alias("new"),
    )
    replaced = states.withColumn("old", F.lag("new").over(by_load)).where(~F.col("new").eqNullSafe(F.col("old")))
    sides = F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("game")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("game"))))
    signed = replaced.select("playerId", "load_day", sides.alias("side")).where(F.col("side.game").isNotNull())
    changes = signed.groupBy("side.game.seasonId", "side.game.gameTypeId", "playerId", "load_day").agg(
        F.sum("side.sign").alias("games"),
        *[F.sum(F.col("side.sign") * F.coalesce(F.col(f"side.game.{m}"), F.lit(0))).alias(m) for m in MEASURES],
    )
    changed = changes.where(" OR ".join(f"{c} <> 0" for c in ["games", *MEASURES]))
    so_far = Window.partitionBy(*TOTALS_KEY).orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    return changed.select(
        "load_day",
        *TOTALS_KEY,
        *[F.sum(c).over(so_far).alias(c) for c in ["games", *MEASURES]],
        F.col("points").alias("points_change"),
    )


# ---------------------------------------------------------------- jobs


def season_totals_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each skater's season totals moved with every load, so that past reports can be reproduced."""
    return totals_by_load(skater_facts(spark, data_dir))


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

# The totals after every load, each computed anew from all rows fetched until then.
TOTALS_HISTORY_SQL = f"""
WITH {SKATER_FACTS_CTE},
facts AS (SELECT DISTINCT * FROM skater_facts),
loads AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS load_day FROM facts),
newest AS (SELECT l.load_day, f.* FROM loads l JOIN facts f ON CAST(f.fetched_at AS DATE) <= l.load_day
           QUALIFY f.fetched_at = max(f.fetched_at) OVER (PARTITION BY l.load_day, f.gameDate, f.gameId, f.playerId)),
current AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY load_day, gameDate, gameId, playerId) = 1),
totals AS (SELECT load_day, seasonId, gameTypeId, playerId, count(*) AS games, coalesce(sum(goals), 0) AS goals,
                  coalesce(sum(assists), 0) AS assists, coalesce(sum(points), 0) AS points FROM current GROUP BY ALL),
players AS (SELECT DISTINCT seasonId, gameTypeId, playerId FROM totals),
every_day AS (SELECT load_day, seasonId, gameTypeId, playerId, coalesce(games, 0) AS games, coalesce(goals, 0) AS goals,
                     coalesce(assists, 0) AS assists, coalesce(points, 0) AS points
              FROM (SELECT * FROM loads, players) LEFT JOIN totals USING (load_day, seasonId, gameTypeId, playerId)),
steps AS (SELECT *, lag((games, goals, assists, points), 1, (0, 0, 0, 0)) OVER w AS before, points - lag(points, 1, 0) OVER w AS points_change
          FROM every_day WINDOW w AS (PARTITION BY seasonId, gameTypeId, playerId ORDER BY load_day))
SELECT load_day, seasonId, gameTypeId, playerId, games, CAST(goals AS BIGINT) AS goals, CAST(assists AS BIGINT) AS assists,
       CAST(points AS BIGINT) AS points, CAST(points_change AS BIGINT) AS points_change
FROM steps WHERE (games, goals, assists, points) <> before
"""
