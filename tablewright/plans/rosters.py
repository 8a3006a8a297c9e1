"""Team and roster feeds: flat team table, roster entries and the player dimension.

A roster fetch is one JSON document per team and season with three arrays of player
objects. Localized names are objects with a ``default`` key (sometimes plain strings),
arrays may be absent, and a few payloads are NULL, truncated or not objects. The document
is parsed once into a VARIANT; unreadable documents are quarantined instead of stopping
the other teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.json import json_object_status, parse_json_text, unwrap_localized
from tablewright.operators.relational import rows_at_extreme
from tablewright.sources.tables import read_table

ROSTER_ARRAYS = ["forwards", "defensemen", "goalies"]

# Player fields kept as they are, with their types; the rest of the record is dropped.
PLAYER_FIELDS = [
    ("id", "bigint"),
    ("headshot", "string"),
    ("firstName", None),
    ("lastName", None),
    ("sweaterNumber", "bigint"),
    ("positionCode", "string"),
    ("shootsCatches", "string"),
    ("heightInCentimeters", "bigint"),
    ("weightInKilograms", "bigint"),
    ("birthDate", "string"),
    ("birthCountry", "string"),
]

PLAYER_COLUMNS = ["id", "season_id", "fetched_at", "currentTeam"] + [
    f for f, _ in PLAYER_FIELDS if f != "id"
]


def team_table(feed: DataFrame) -> DataFrame:
    """Team feed records as a flat team table with conference and division names."""
    return feed.select(
        F.col("franchise_id").alias("id"),
        "abbr",
        "name",
        "logo",
        F.col("conference.name").alias("conference"),
        F.col("division.name").alias("division"),
    )


def roster_entries(docs: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per player listed in a readable roster document.

    Arrays are read in the order forwards, defensemen, goalies; an absent or null array
    counts as empty. With ``keep_order`` the entry's place in the document is kept in
    ``_pos`` so later steps can break ties by payload order.
    """
    doc = parse_json_text("payload")

    def array_of(key: str):
        return F.coalesce(
            F.try_variant_get(doc, f"$.{key}", "array<variant>"), F.array().cast("array<variant>")
        )

    exploded = docs.where(json_object_status("payload", blank_is_missing=False) == "ok").select(
        "fetch_id",
        "season_id",
        "fetched_at",
        F.col("team_abbr").alias("currentTeam"),
        F.posexplode(F.concat(*[array_of(k) for k in ROSTER_ARRAYS])).alias("_pos", "_p"),
    )
    fields = {}
    for name, kind in PLAYER_FIELDS:
        if kind is None:
            fields[name] = unwrap_localized(F.col("_p"), f"$.{name}")
        else:
            fields[name] = F.try_variant_get(F.col("_p"), f"$.{name}", kind)
    out = exploded.withColumns(fields)
    cols = ["fetch_id", "season_id", "fetched_at", "currentTeam"] + [n for n, _ in PLAYER_FIELDS]
    return out.select(*cols, "_pos") if keep_order else out.select(*cols)


def roster_errors(docs: DataFrame) -> DataFrame:
    """Roster documents that cannot be read, with 'missing', 'malformed' or 'not_object'."""
    status = json_object_status("payload", blank_is_missing=False)
    return docs.select("fetch_id", "team_abbr", "season_id", "fetched_at", status.alias("error")).where(
        F.col("error") != "ok"
    )


def current_players(entries: DataFrame) -> DataFrame:
    """One current record per player id: the latest fetch wins, then the later fetch id,
    then the later place in the document. The whole record replaces earlier ones.

    This is an aggregation with a map-side partial step, so a player listed in many
    fetches is reduced before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in PLAYER_COLUMNS if c != "id"])
    order = F.struct("fetched_at", "fetch_id", "_pos")
    latest = (
        entries.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(payload, order).alias("_r"))
    )
    return latest.select("id", *[F.col(f"_r.{c}").alias(c) for c in PLAYER_COLUMNS if c != "id"])


# What a player's history keeps: a new version begins when one of these changes.
HISTORY_COLUMNS = [c for c in PLAYER_COLUMNS if c not in ("id", "season_id", "fetched_at", "headshot")]


def player_versions(entries: DataFrame) -> DataFrame:
    """Every version of each player's attributes, with the period in which it was current.

    Consecutive fetches with equal attributes are one version; values that return later begin
    a new one. A version ends where the player's next one begins.
    """
    attributes = F.struct(*HISTORY_COLUMNS)
    fetched = (
        entries.where(F.col("id").isNotNull())
        .groupBy("id", "fetched_at", "fetch_id")
        .agg(F.max_by(attributes, "_pos").alias("_now"))
    )
    by_fetch = Window.partitionBy("id").orderBy("fetched_at", "fetch_id")
    begins = fetched.withColumn("_before", F.lag("_now").over(by_fetch)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return begins.select(
        "id",
        F.row_number().over(by_fetch).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_fetch).alias("valid_to"),
        "_now.*",
    )


def player_dimension_of(docs: DataFrame) -> DataFrame:
    """The player dimension built from raw roster documents."""
    return current_players(roster_entries(docs, keep_order=True))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_docs")


def load_player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_dimension_of(_docs(spark, data_dir))


# ---------------------------------------------------------------- jobs


def team_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team feed as a flat team table."""
    return team_table(read_table(spark, data_dir, "team_feed"))


def roster_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster documents flattened to one row per listed player."""
    return roster_entries(_docs(spark, data_dir))


def roster_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster documents quarantined because they cannot be read."""
    return roster_errors(_docs(spark, data_dir))


def player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per player."""
    return load_player_dimension(spark, data_dir)


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each player's attributes, to join games to the team of their time."""
    return player_versions(roster_entries(_docs(spark, data_dir), keep_order=True))


def tallest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player whose height equals the league maximum, ties included."""
    dim = load_player_dimension(spark, data_dir)
    return rows_at_extreme(dim, "heightInCentimeters").select(
        "id", "firstName", "lastName", "currentTeam", "heightInCentimeters"
    )


def oldest_goalies(dim: DataFrame, country: str = "CAN") -> DataFrame:
    """Oldest goalies born in ``country``, by two rules.

    'global_first' takes the oldest birth date over all players and then keeps matching
    goalies (often empty); 'filter_first' keeps matching goalies first and takes the
    oldest among them. Birth dates are ISO text, so text order is date order.
    """
    match = (F.upper(F.col("birthCountry")) == F.lit(country.upper())) & (
        F.upper(F.col("positionCode")) == F.lit("G")
    )
    cols = ["id", "firstName", "lastName", "currentTeam", "birthDate", "birthCountry"]
    global_first = rows_at_extreme(dim, "birthDate", use_max=False).where(match)
    filter_first = rows_at_extreme(dim.where(match), "birthDate", use_max=False)
    return global_first.select(F.lit("global_first").alias("rule"), *cols).unionByName(
        filter_first.select(F.lit("filter_first").alias("rule"), *cols)
    )


def oldest_goalie_by_country(spark: SparkSession, data_dir: str, country: str = "CAN") -> DataFrame:
    """Oldest goalies born in one country, by both rules."""
    return oldest_goalies(load_player_dimension(spark, data_dir), country)


def position_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct position codes with how many players hold each (NULL is its own code)."""
    dim = load_player_dimension(spark, data_dir)
    return dim.groupBy("positionCode").agg(F.count(F.lit(1)).alias("players"))


def multi_team_players(entries: DataFrame) -> DataFrame:
    """Per season, players listed on the rosters of more than one team.

    ``teams`` counts the teams; ``team_list`` names them in order of their first listing
    (ties by team code); first and last listing times bound the moves. Entries are first
    reduced to one row per (season, player, team), so each player's list holds at most one
    entry per team.
    """
    per_team = (
        entries.where(F.col("id").isNotNull() & F.col("currentTeam").isNotNull())
        .groupBy("season_id", "id", "currentTeam")
        .agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"))
    )
    per_player = per_team.groupBy("season_id", "id").agg(
        F.count(F.lit(1)).alias("teams"),
        F.array_sort(F.collect_list(F.struct(F.col("_first").alias("t"), F.col("currentTeam").alias("team")))).alias("_moves"),
        F.min("_first").alias("first_listed"),
        F.max("_last").alias("last_listed"),
    )
    return per_player.where(F.col("teams") > 1).select(
        "season_id",
        "id",
        "teams",
        F.concat_ws(",", F.transform("_moves", lambda m: m["team"])).alias("team_list"),
        "first_listed",
        "last_listed",
    )


def player_groups(dim: DataFrame) -> DataFrame:
    """Players split into 'goalie' (code exactly 'G') and 'skater' (everything else, NULL too)."""
    return dim.select(
        "id",
        "positionCode",
        F.when(F.col("positionCode").eqNullSafe(F.lit("G")), F.lit("goalie"))
        .otherwise(F.lit("skater"))
        .alias("player_group"),
    )


def traded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who appear on more than one team's roster in a season, with the teams in order."""
    return multi_team_players(roster_entries(_docs(spark, data_dir)))


def split_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players split into goalies and skaters for separate game-log requests."""
    return player_groups(load_player_dimension(spark, data_dir))


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests


def _array_sql(key: str) -> str:
    return (
        f"coalesce(CASE WHEN json_type(payload, '$.{key}') = 'ARRAY' "
        f"THEN CAST(json_extract(payload, '$.{key}') AS JSON[]) END, []::JSON[])"
    )


def _name_sql(field: str) -> str:
    return (
        f"CASE json_type(p, '$.{field}') WHEN 'OBJECT' THEN p->>'$.{field}.default' "
        f"WHEN 'VARCHAR' THEN p->>'$.{field}' END AS {field}"
    )


# Roster documents with their read status, their entries, and the current player records.
ROSTER_CTE = f"""
docs AS (SELECT *, CASE WHEN payload IS NULL THEN 'missing' WHEN NOT json_valid(payload) THEN 'malformed'
                        WHEN json_type(payload) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status
         FROM roster_docs),
arrs AS (SELECT fetch_id, season_id, fetched_at, team_abbr,
                list_concat({_array_sql('forwards')}, {_array_sql('defensemen')}, {_array_sql('goalies')}) AS arr
         FROM docs WHERE status = 'ok'),
raw_entries AS (SELECT fetch_id, season_id, fetched_at, team_abbr AS currentTeam, unnest(arr) AS p,
                       generate_subscripts(arr, 1) AS _pos FROM arrs),
entries AS (SELECT fetch_id, season_id, fetched_at, currentTeam,
  CAST(json_extract(p, '$.id') AS BIGINT) AS id, p->>'$.headshot' AS headshot,
  {_name_sql('firstName')}, {_name_sql('lastName')},
  CAST(json_extract(p, '$.sweaterNumber') AS BIGINT) AS sweaterNumber, p->>'$.positionCode' AS positionCode,
  p->>'$.shootsCatches' AS shootsCatches, CAST(json_extract(p, '$.heightInCentimeters') AS BIGINT) AS heightInCentimeters,
  CAST(json_extract(p, '$.weightInKilograms') AS BIGINT) AS weightInKilograms, p->>'$.birthDate' AS birthDate,
  p->>'$.birthCountry' AS birthCountry, _pos
  FROM raw_entries),
dim AS (SELECT * EXCLUDE (_rn, fetch_id, _pos) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, _pos DESC) AS _rn
  FROM entries WHERE id IS NOT NULL) WHERE _rn = 1)
"""

# Team feed as a flat table.
TEAM_RECORDS_SQL = """
SELECT franchise_id AS id, abbr, name, logo, conference.name AS conference, division.name AS division FROM team_feed
"""

# One row per roster entry.
ROSTER_PLAYERS_SQL = f"WITH {ROSTER_CTE} SELECT * EXCLUDE (_pos) FROM entries"

# Unreadable roster documents.
ROSTER_ERRORS_SQL = f"""
WITH {ROSTER_CTE} SELECT fetch_id, team_abbr, season_id, fetched_at, status AS error FROM docs WHERE status <> 'ok'
"""

# Current record per player.
PLAYER_DIMENSION_SQL = f"""
WITH {ROSTER_CTE}
SELECT id, season_id, fetched_at, currentTeam, headshot, firstName, lastName, sweaterNumber, positionCode,
       shootsCatches, heightInCentimeters, weightInKilograms, birthDate, birthCountry FROM dim
"""

# Versions of player attributes: islands of equal rows in fetch order.
PLAYER_HISTORY_SQL = f"""
WITH {ROSTER_CTE},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, fetch_id ORDER BY _pos DESC) AS _rn
      FROM entries WHERE id IS NOT NULL) WHERE _rn = 1),
a AS (SELECT id, fetched_at, fetch_id, {{{", ".join(f"'{c}': {c}" for c in HISTORY_COLUMNS)}}} AS now FROM f),
b AS (SELECT *, lag(CAST(now AS VARCHAR)) OVER w AS before FROM a WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       {", ".join(f"now.{c}" for c in HISTORY_COLUMNS)}
FROM b WHERE before IS NULL OR before <> CAST(now AS VARCHAR)
WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
"""


# Players at the league's maximum height.
TALLEST_SQL = f"""
WITH {ROSTER_CTE}
SELECT id, firstName, lastName, currentTeam, heightInCentimeters FROM dim
WHERE heightInCentimeters = (SELECT max(heightInCentimeters) FROM dim)
"""

# Oldest Canadian goalies by both rules.
OLDEST_GOALIES_SQL = f"""
WITH {ROSTER_CTE},
m AS (SELECT * FROM dim WHERE upper(birthCountry) = 'CAN' AND upper(positionCode) = 'G')
SELECT 'global_first' AS rule, id, firstName, lastName, currentTeam, birthDate, birthCountry FROM m
WHERE birthDate = (SELECT min(birthDate) FROM dim)
UNION ALL
SELECT 'filter_first', id, firstName, lastName, currentTeam, birthDate, birthCountry FROM m
WHERE birthDate = (SELECT min(birthDate) FROM m)
"""

# Players per position code.
POSITION_CODES_SQL = f"WITH {ROSTER_CTE} SELECT positionCode, count(*) AS players FROM dim GROUP BY positionCode"

# Goalie or skater group per player.
SPLIT_BY_POSITION_SQL = f"""
WITH {ROSTER_CTE}
SELECT id, positionCode, CASE WHEN positionCode IS NOT DISTINCT FROM 'G' THEN 'goalie' ELSE 'skater' END AS player_group
FROM dim
"""

# Players listed by more than one team in a season.
TRADED_PLAYERS_SQL = f"""
WITH {ROSTER_CTE},
per_team AS (SELECT season_id, id, currentTeam, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
             FROM entries WHERE id IS NOT NULL AND currentTeam IS NOT NULL GROUP BY season_id, id, currentTeam)
SELECT season_id, id, count(*) AS teams, string_agg(currentTeam, ',' ORDER BY first_seen, currentTeam) AS team_list,
       min(first_seen) AS first_listed, max(last_seen) AS last_listed
FROM per_team GROUP BY season_id, id HAVING count(*) > 1
"""
