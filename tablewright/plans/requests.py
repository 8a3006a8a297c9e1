"""Answers of per-player game-log requests: the games they hold and the players still missing.

``game_log_payloads`` holds one row per request with the answer as it landed. An answer is
readable when its status is 200 and its text is a JSON array; an empty array is one too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.json import parse_json_text, unwrap_localized
from tablewright.plans.game_logs import tag_quarantine, type_game_records
from tablewright.plans.rosters import ROSTER_CTE, roster_entries
from tablewright.session import run_folder
from tablewright.sources.fetch import fetch_by_key
from tablewright.sources.tables import read_table

SEASON, GAME_TYPE = 20242025, 2
FETCH_TASKS = 4
REQUEST_TAGS = ["playerId", "seasonId", "gameTypeId", "fetched_at"]
LOCALIZED = {"commonName", "opponentCommonName"}


def requested_players(docs: DataFrame, season: int) -> DataFrame:
    """Players on any team's roster of the season, whose game logs are due."""
    return roster_entries(docs.where(F.col("season_id") == season)).where(F.col("id").isNotNull()).select(F.col("id").alias("playerId")).distinct()


def is_readable() -> Column:
    array = F.col("payload").rlike(r"\A[ \t\n\r]*\[") & parse_json_text("payload").isNotNull()
    return F.coalesce((F.col("http_status") == 200) & array, F.lit(False))


def missing_game_logs(players: DataFrame, answers: DataFrame) -> DataFrame:
    """Players without any readable answer, with their requests and why the last one failed."""
    last = F.max_by(F.struct("fetched_at", "http_status"), F.struct("fetched_at", "response_id"))
    per_player = answers.groupBy("playerId").agg(F.count(F.lit(1)).alias("requests"), last.alias("_last"), F.max(is_readable()).alias("_read"))
    status = F.col("_last.http_status")
    reason = (
        F.when(F.col("requests").isNull(), "not_requested").when(status.isNull(), "no_answer").when(status != 200, "refused").otherwise("unreadable")
    )
    missing = players.join(per_player, "playerId", "left").where(~F.coalesce("_read", F.lit(False)))
    return missing.select(
        "playerId",
        F.coalesce("requests", F.lit(0).cast("long")).alias("requests"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        status.alias("last_status"),
        reason.alias("reason"),
    )


def newest_answers(answers: DataFrame) -> DataFrame:
    """Each player's newest readable answer, with the request's tags."""
    newest = F.max_by(F.struct("fetched_at", "payload"), F.struct("fetched_at", "response_id")).alias("_a")
    return answers.where(is_readable()).groupBy(*REQUEST_TAGS[:3]).agg(newest).select(*REQUEST_TAGS[:3], "_a.*")


def games_in_answers(answers: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per game of every answer, with the raw ``fields`` by name and type."""
    games = answers.select(*REQUEST_TAGS, F.explode(F.try_variant_get(F.try_parse_json("payload"), "$", "array<variant>")).alias("_game"))
    values = [
        (unwrap_localized(F.col("_game"), f"$.{name}") if name in LOCALIZED else F.try_variant_get(F.col("_game"), f"$.{name}", kind)).alias(name)
        for name, kind in fields.items()
    ]
    return games.select(*REQUEST_TAGS, *values)


def _landed_answer(request: dict) -> str:
    """What the service answered to a request."""
    if request["landed"] is None:
        raise LookupError("no readable answer")
    return request["landed"]


# ---------------------------------------------------------------- jobs


def _answers(spark: SparkSession, data_dir: str, season: int, game_type: int) -> DataFrame:
    return read_table(spark, data_dir, "game_log_payloads").where((F.col("seasonId") == season) & (F.col("gameTypeId") == game_type))


def game_log_refetch_list(spark: SparkSession, data_dir: str, season: int = SEASON, game_type: int = GAME_TYPE) -> DataFrame:
    """Rostered players whose game log is still missing after the fetch, so that only they are requested again."""
    players = requested_players(read_table(spark, data_dir, "roster_docs"), season)
    return missing_game_logs(players, _answers(spark, data_dir, season, game_type))


def fetch_game_logs_by_player(
    spark: SparkSession,
    data_dir: str,
    season: int = SEASON,
    game_type: int = GAME_TYPE,
    requests_per_second: float = 500.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Typed game records of the rostered players whose request was answered.

    Requests every player once at the given overall pace and lands the answers. The service is
    not called: ``game_log_payloads`` holds what it answered. Players without a readable answer
    are written to ``failed`` and game records that cannot be typed to ``quarantine``; neither
    costs another game.
    """
    out = out_dir or run_folder(spark, "fetch_game_logs_by_player")
    players = requested_players(read_table(spark, data_dir, "roster_docs"), season)
    landed = newest_answers(_answers(spark, data_dir, season, game_type)).withColumnRenamed("payload", "landed")
    requests = players.join(landed, "playerId", "left")
    fetch_by_key(requests, requests.columns, _landed_answer, requests_per_second, FETCH_TASKS).drop("landed").write.parquet(f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    answers.where("error IS NOT NULL").select("playerId", "error").write.parquet(f"{out}/failed")

    kinds = {table: dict(read_table(spark, data_dir, table).dtypes) for table in ("skater_logs", "goalie_logs")}
    fields = {c: kind for of in kinds.values() for c, kind in of.items() if c not in REQUEST_TAGS}
    facts, bad = type_game_records(games_in_answers(answers.where("error IS NULL"), fields))
    tag_quarantine(bad, "fetched").write.parquet(f"{out}/quarantine")
    order = type_game_records(read_table(spark, data_dir, "skater_logs"))[0].columns
    return facts.select(*order, *[c for c in facts.columns if c not in order])


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

# Rostered players of the season without a readable answer.
REFETCH_LIST_SQL = f"""
WITH {ROSTER_CTE},
players AS (SELECT DISTINCT id AS playerId FROM entries WHERE season_id = {SEASON} AND id IS NOT NULL),
answers AS (SELECT *, coalesce(http_status = 200 AND json_valid(payload) AND regexp_matches(payload, '^[ \\t\\n\\r]*\\['), false) AS readable
            FROM game_log_payloads WHERE seasonId = {SEASON} AND gameTypeId = {GAME_TYPE}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY playerId ORDER BY fetched_at DESC, response_id DESC) AS rn,
                  count(*) OVER (PARTITION BY playerId) AS requests FROM answers)
SELECT p.playerId, coalesce(r.requests, 0) AS requests, r.fetched_at AS last_fetched_at, r.http_status AS last_status,
       CASE WHEN r.requests IS NULL THEN 'not_requested' WHEN r.http_status IS NULL THEN 'no_answer'
            WHEN r.http_status <> 200 THEN 'refused' ELSE 'unreadable' END AS reason
FROM players p LEFT JOIN ranked r ON p.playerId = r.playerId AND r.rn = 1
WHERE p.playerId NOT IN (SELECT playerId FROM answers WHERE readable)
"""
