"""Game-log feeds: typing, quarantine, latest records and season summaries.

Raw game records arrive as the per-player game-log request returns them: dates as text
(sometimes unpadded, empty or invalid), time on ice as ``MM:SS`` or ``H:MM:SS`` text, exact
repeated landings and late corrections. Typing splits each table into facts and a
quarantine with a reason, so one bad record never discards the player's other games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.parse import duration_seconds, iso_date
from tablewright.operators.profile import approx_numeric_summary
from tablewright.operators.relational import join_single_rows, latest_per_key, top_k_per_group, union_all_by_name
from tablewright.plans.rosters import ROSTER_CTE, roster_entries
from tablewright.session import run_folder
from tablewright.sources.tables import read_table

GAME_KEY = ["gameDate", "gameId", "playerId"]
DROPPED_RAW = {"opponentCommonName"}
QUARANTINE_COLUMNS = ["source", "playerId", "seasonId", "gameId", "fetched_at", "gameDate", "toi", "error"]


def type_game_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw game records into typed facts and quarantined rows.

    Facts keep every row whose date and time on ice parse (repeats kept): ``gameDate``
    becomes a date, ``toi`` becomes ``toiInSeconds`` in its place, the display name is
    dropped and every other column passes unchanged. The quarantine keeps the request tags,
    the raw text and ``error`` ('bad_date' first, else 'bad_toi').
    """
    day = iso_date("gameDate")
    secs = duration_seconds("toi")
    cols = []
    for c in raw.columns:
        if c in DROPPED_RAW:
            continue
        if c == "gameDate":
            cols.append(day.alias("gameDate"))
        elif c == "toi":
            cols.append(secs.alias("toiInSeconds"))
        else:
            cols.append(F.col(c))
    facts = raw.where(day.isNotNull() & secs.isNotNull()).select(*cols)
    bad = raw.where(day.isNull() | secs.isNull()).select(
        "playerId",
        "seasonId",
        "gameId",
        "fetched_at",
        "gameDate",
        "toi",
        F.when(day.isNull(), F.lit("bad_date")).otherwise(F.lit("bad_toi")).alias("error"),
    )
    return facts, bad


def tag_quarantine(bad: DataFrame, source: str) -> DataFrame:
    return bad.select(F.lit(source).alias("source"), *[c for c in QUARANTINE_COLUMNS if c != "source"])


def skater_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_game_records(read_table(spark, data_dir, "skater_logs"))[0]


def goalie_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_game_records(read_table(spark, data_dir, "goalie_logs"))[0]


def latest_records(facts: DataFrame) -> DataFrame:
    """One current record per player game (key gameDate, gameId, playerId).

    The latest fetch replaces earlier ones, repeated landings collapse, and a key whose
    latest fetches still disagree is left out as a conflict.
    """
    return latest_per_key(facts, GAME_KEY, "fetched_at")


def latest_skater_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_records(skater_facts(spark, data_dir))


def latest_goalie_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_records(goalie_facts(spark, data_dir))


def combine_facts(skaters: DataFrame, goalies: DataFrame) -> DataFrame:
    """Skater then goalie facts by column name; goalie-only columns follow, then ``source``."""
    combined = union_all_by_name(
        [skaters.withColumn("source", F.lit("skater")), goalies.withColumn("source", F.lit("goalie"))]
    )
    goalie_only = [c for c in goalies.columns if c not in skaters.columns]
    return combined.select(*skaters.columns, *goalie_only, "source")


# ---------------------------------------------------------------- jobs


def skater_game_facts(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed skater game records; rows that cannot be typed are written to a quarantine folder
    (a fresh run folder unless one is given) with the reason."""
    facts, bad = type_game_records(read_table(spark, data_dir, "skater_logs"))
    target = quarantine_dir or f"{run_folder(spark, 'skater_game_facts')}/quarantine"
    tag_quarantine(bad, "skater").write.mode("overwrite").parquet(target)
    return facts


def goalie_game_facts(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed goalie game records, by the same rules as skater records, with their quarantine."""
    facts, bad = type_game_records(read_table(spark, data_dir, "goalie_logs"))
    target = quarantine_dir or f"{run_folder(spark, 'goalie_game_facts')}/quarantine"
    tag_quarantine(bad, "goalie").write.mode("overwrite").parquet(target)
    return facts


def game_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of either game-log table that cannot be typed, with the reason."""
    skaters = tag_quarantine(type_game_records(read_table(spark, data_dir, "skater_logs"))[1], "skater")
    goalies = tag_quarantine(type_game_records(read_table(spark, data_dir, "goalie_logs"))[1], "goalie")
    return skaters.unionByName(goalies)


def toi_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time-on-ice text of either table with its seconds (NULL when unparsable)."""
    texts = (
        read_table(spark, data_dir, "skater_logs")
        .select("toi")
        .unionByName(read_table(spark, data_dir, "goalie_logs").select("toi"))
        .where(F.col("toi").isNotNull())
        .distinct()
    )
    return texts.select("toi", duration_seconds("toi").alias("seconds"))


def latest_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current skater record per player game."""
    return latest_skater_games(spark, data_dir)


def combined_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed skater and goalie facts in one table, matched by column name."""
    return combine_facts(skater_facts(spark, data_dir), goalie_facts(spark, data_dir))


def season_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last game date and row count per season and game type, over both tables."""
    cols = ["seasonId", "gameTypeId", "gameDate"]
    both = skater_facts(spark, data_dir).select(*cols).unionByName(goalie_facts(spark, data_dir).select(*cols))
    return both.groupBy("seasonId", "gameTypeId").agg(
        F.min("gameDate").alias("first_date"),
        F.max("gameDate").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, season and game type: distinct games, skater games and summed measures.

    Distinct games are counted by grouping on (team, game) first, so a busy team's rows are
    reduced map-side instead of collecting its game ids in one buffer.
    """
    latest = latest_skater_games(spark, data_dir)
    keys = ["seasonId", "gameTypeId", "teamAbbrev"]
    measures = ["goals", "assists", "points", "shots"]
    per_game = latest.groupBy(*keys, "gameId").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(m).alias(m) for m in measures]
    )
    return per_game.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("_rows").cast("long").alias("skater_games"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m) for m in measures],
    )


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each skater's five most recent games, the latest first."""
    latest = latest_skater_games(spark, data_dir)
    top = top_k_per_group(
        latest, ["playerId"], [F.col("gameDate").desc(), F.col("gameId").desc()], 5, "recency"
    )
    return top.select(
        "playerId", "recency", "gameId", "gameDate", "teamAbbrev", "goals", "assists", "points"
    )


def skater_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (rank error 0.001) with exact count, min and max of skater measures."""
    facts = skater_facts(spark, data_dir)
    return approx_numeric_summary(facts, ["goals", "assists", "points", "shots", "toiInSeconds", "pim"])


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players (HyperLogLog++, 1% standard error) and exact rows per season and team."""
    cols = ["seasonId", "teamAbbrev", "playerId"]
    both = read_table(spark, data_dir, "skater_logs").select(*cols).unionByName(
        read_table(spark, data_dir, "goalie_logs").select(*cols)
    )
    return both.groupBy("seasonId", "teamAbbrev").agg(
        F.approx_count_distinct("playerId", rsd=0.01).alias("players"),
        F.count(F.lit(1)).alias("rows"),
    )


def export_type_of(data_type: str) -> str:
    """Export type for an engine type name: INT64, FLOAT, DATETIME or STRING."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return "INT64"
    if data_type in ("float", "double") or data_type.startswith("decimal"):
        return "FLOAT"
    if data_type in ("date", "timestamp", "timestamp_ntz"):
        return "DATETIME"
    return "STRING"


def export_types(df: DataFrame) -> DataFrame:
    """One row per column: engine type name and export type. Integer columns stay INT64."""
    rows = [(f.name, f.dataType.simpleString(), export_type_of(f.dataType.simpleString())) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, source_type string, export_type string")


def export_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export type of each column of the typed goalie facts."""
    return export_types(goalie_facts(spark, data_dir))


def key_report(facts: DataFrame, player_ids: DataFrame, source: str) -> DataFrame:
    """Duplicate natural keys and orphan players of one fact table, as one report row.

    Facts are first reduced to one row per key and one row per player, so the check against
    the player list joins a table of players, not of games.
    """
    per_key = facts.groupBy(*GAME_KEY).agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
    )
    per_player = facts.groupBy("playerId").agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_player.join(player_ids, per_player["playerId"] == player_ids["_id"], "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_players"),
    )
    return join_single_rows(keys, orphans).select(
        F.lit(source).alias("source"), "rows", "duplicate_keys", "orphan_rows", "orphan_players"
    )


def game_log_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys and orphan players in the typed skater and goalie facts."""
    ids = (
        roster_entries(read_table(spark, data_dir, "roster_docs"))
        .where(F.col("id").isNotNull())
        .select(F.col("id").alias("_id"))
        .distinct()
    )
    return key_report(skater_facts(spark, data_dir), ids, "skater").unionByName(
        key_report(goalie_facts(spark, data_dir), ids, "goalie")
    )


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

# Date text 'y-M-d' and time-on-ice text as DuckDB expressions over a raw game-log row.
_DATE_SQL = (
    "CASE WHEN regexp_full_match(gameDate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN CAST(try_strptime(gameDate, '%Y-%m-%d') AS DATE) END"
)
_TOI_SQL = (
    "CASE WHEN regexp_full_match(toi, '[0-9]+:[0-9]+') "
    "THEN CAST(split_part(toi, ':', 1) AS BIGINT) * 60 + CAST(split_part(toi, ':', 2) AS BIGINT) "
    "WHEN regexp_full_match(toi, '[0-9]+:[0-9]+:[0-9]+') "
    "THEN CAST(split_part(toi, ':', 1) AS BIGINT) * 3600 + CAST(split_part(toi, ':', 2) AS BIGINT) * 60 "
    "+ CAST(split_part(toi, ':', 3) AS BIGINT) END"
)
_SKATER_COLUMNS = (
    "playerId, seasonId, gameTypeId, gameId, teamAbbrev, homeRoadFlag, gameDate, opponentAbbrev, toiInSeconds, "
    "goals, assists, points, plusMinus, powerPlayGoals, powerPlayPoints, gameWinningGoals, otGoals, shots, shifts, "
    "shorthandedGoals, shorthandedPoints, pim, fetched_at"
)
_GOALIE_COLUMNS = (
    "playerId, seasonId, gameTypeId, gameId, teamAbbrev, homeRoadFlag, gameDate, opponentAbbrev, toiInSeconds, "
    "gamesStarted, decision, shotsAgainst, goalsAgainst, savePctg, shutouts, goals, assists, pim, fetched_at"
)


def _typed_cte(name: str, table: str, columns: str) -> str:
    return (
        f"{name}_raw AS (SELECT *, {_DATE_SQL} AS _d, {_TOI_SQL} AS toiInSeconds FROM {table}),\n"
        f"{name} AS (SELECT {columns.replace('gameDate', '_d AS gameDate')} FROM {name}_raw "
        "WHERE _d IS NOT NULL AND toiInSeconds IS NOT NULL)"
    )


def latest_records_cte(name: str, facts: str) -> str:
    """DuckDB CTEs giving the current record per game key of ``facts`` as ``name``."""
    return (
        f"{name}_d AS (SELECT DISTINCT * FROM {facts}),\n"
        f"{name}_m AS (SELECT *, max(fetched_at) OVER (PARTITION BY gameDate, gameId, playerId) AS _mx FROM {name}_d),\n"
        f"{name}_w AS (SELECT * EXCLUDE (_mx), count(*) OVER (PARTITION BY gameDate, gameId, playerId) AS _n "
        f"FROM {name}_m WHERE fetched_at = _mx),\n"
        f"{name} AS (SELECT * EXCLUDE (_n) FROM {name}_w WHERE _n = 1)"
    )


SKATER_FACTS_CTE = _typed_cte("skater_facts", "skater_logs", _SKATER_COLUMNS)
GOALIE_FACTS_CTE = _typed_cte("goalie_facts", "goalie_logs", _GOALIE_COLUMNS)
LATEST_SKATERS_CTE = SKATER_FACTS_CTE + ",\n" + latest_records_cte("latest_skaters", "skater_facts")
LATEST_GOALIES_CTE = GOALIE_FACTS_CTE + ",\n" + latest_records_cte("latest_goalies", "goalie_facts")

# Typed skater and goalie records.
SKATER_FACTS_SQL = f"WITH {SKATER_FACTS_CTE} SELECT * FROM skater_facts"
GOALIE_FACTS_SQL = f"WITH {GOALIE_FACTS_CTE} SELECT * FROM goalie_facts"

# Untypable rows of both game-log tables with the reason.
QUARANTINE_SQL = f"""
WITH s AS (SELECT 'skater' AS source, playerId, seasonId, gameId, fetched_at, gameDate, toi,
                  {_DATE_SQL} AS _d, {_TOI_SQL} AS _t FROM skater_logs),
g AS (SELECT 'goalie' AS source, playerId, seasonId, gameId, fetched_at, gameDate, toi,
             {_DATE_SQL} AS _d, {_TOI_SQL} AS _t FROM goalie_logs)
SELECT source, playerId, seasonId, gameId, fetched_at, gameDate, toi,
       CASE WHEN _d IS NULL THEN 'bad_date' ELSE 'bad_toi' END AS error
FROM (SELECT * FROM s UNION ALL SELECT * FROM g) WHERE _d IS NULL OR _t IS NULL
"""

# Seconds of each distinct time-on-ice text.
TOI_SECONDS_SQL = f"""
SELECT toi, {_TOI_SQL} AS seconds
FROM (SELECT toi FROM skater_logs UNION SELECT toi FROM goalie_logs) WHERE toi IS NOT NULL
"""

# Current skater records.
LATEST_RECORDS_SQL = f"WITH {LATEST_SKATERS_CTE} SELECT * FROM latest_skaters"

# Skater then goalie facts by column name.
COMBINED_SQL = f"""
WITH {SKATER_FACTS_CTE}, {GOALIE_FACTS_CTE}
SELECT {_SKATER_COLUMNS}, NULL::BIGINT AS gamesStarted, NULL::VARCHAR AS decision, NULL::BIGINT AS shotsAgainst,
       NULL::BIGINT AS goalsAgainst, NULL::DOUBLE AS savePctg, NULL::BIGINT AS shutouts, 'skater' AS source
FROM skater_facts
UNION ALL
SELECT playerId, seasonId, gameTypeId, gameId, teamAbbrev, homeRoadFlag, gameDate, opponentAbbrev, toiInSeconds,
       goals, assists, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, pim, fetched_at,
       gamesStarted, decision, shotsAgainst, goalsAgainst, savePctg, shutouts, 'goalie'
FROM goalie_facts
"""

# First and last game day per season and game type over both tables.
SEASON_BOUNDS_SQL = f"""
WITH {SKATER_FACTS_CTE}, {GOALIE_FACTS_CTE}
SELECT seasonId, gameTypeId, min(gameDate) AS first_date, max(gameDate) AS last_date, count(*) AS rows
FROM (SELECT seasonId, gameTypeId, gameDate FROM skater_facts UNION ALL
      SELECT seasonId, gameTypeId, gameDate FROM goalie_facts)
GROUP BY seasonId, gameTypeId
"""

# Per team, season and game type totals of current skater records.
TEAM_TOTALS_SQL = f"""
WITH {LATEST_SKATERS_CTE}
SELECT seasonId, gameTypeId, teamAbbrev, count(DISTINCT gameId) AS games, count(*) AS skater_games,
       CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals, CAST(coalesce(sum(assists), 0) AS BIGINT) AS assists,
       CAST(coalesce(sum(points), 0) AS BIGINT) AS points, CAST(coalesce(sum(shots), 0) AS BIGINT) AS shots
FROM latest_skaters GROUP BY seasonId, gameTypeId, teamAbbrev
"""

# Each skater's five latest games.
RECENT_FORM_SQL = f"""
WITH {LATEST_SKATERS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY playerId ORDER BY gameDate DESC, gameId DESC) AS recency
      FROM latest_skaters)
SELECT playerId, recency, gameId, gameDate, teamAbbrev, goals, assists, points FROM r WHERE recency <= 5
"""


def _key_report_sql(source: str, facts: str) -> str:
    return f"""SELECT '{source}' AS source, (SELECT count(*) FROM {facts}) AS rows,
  (SELECT count(*) FROM (SELECT gameDate, gameId, playerId FROM {facts} GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT count(*) FROM {facts} WHERE playerId NOT IN (SELECT id FROM entries WHERE id IS NOT NULL)) AS orphan_rows,
  (SELECT count(DISTINCT playerId) FROM {facts} WHERE playerId NOT IN (SELECT id FROM entries WHERE id IS NOT NULL)) AS orphan_players"""


# Duplicate keys and orphan players of both fact tables.
KEY_CHECK_SQL = f"""
WITH {SKATER_FACTS_CTE}, {GOALIE_FACTS_CTE}, {ROSTER_CTE}
{_key_report_sql("skater", "skater_facts")}
UNION ALL
{_key_report_sql("goalie", "goalie_facts")}
"""
