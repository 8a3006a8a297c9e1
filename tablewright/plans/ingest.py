"""Ingest jobs: staging, schema growth, keyed upserts and declared tables for game data.

Game facts are joined to player attributes, exported, staged per load, and upserted into
production tables partitioned by game day whose columns may grow over time. Each job
writes under a fresh run folder by default; pass a folder to maintain tables across runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.tables import (
    create_table_if_absent,
    current_version,
    declared_schema,
    evolve_table,
    land_loads,
    latest_by_key,
    load_is_valid,
    read_managed,
    replace_by_key,
    schema_rows,
    upsert_partitions,
    write_version,
)
from tablewright.plans.game_logs import (
    GAME_KEY,
    GOALIE_FACTS_CTE,
    SKATER_FACTS_CTE,
    export_type_of,
    goalie_facts,
    latest_records,
    latest_records_cte,
    skater_facts,
    type_game_records,
)
from tablewright.plans.rosters import ROSTER_CTE, load_player_dimension, roster_entries, team_table
from tablewright.session import new_run_id, reliable_checkpoint, run_folder, work_root
from tablewright.sources.files import read_csv, write_csv
from tablewright.sources.tables import read_table, table_path

MERGE_CUTOFF = dt.datetime(2020, 7, 1)
RETENTION_DAYS = 5


def with_player_attributes(facts: DataFrame, players: DataFrame) -> DataFrame:
    """Left join game facts to player attributes on ``playerId = id``, keeping both keys."""
    attrs = players.drop("season_id", "fetched_at")
    return facts.join(attrs, facts["playerId"] == attrs["id"], "left")


def conform_export_types(df: DataFrame) -> DataFrame:
    """Cast every column to its export type: integers to bigint, floats to double,
    dates and times kept, anything else to string."""
    out = []
    for f in df.schema.fields:
        kind = export_type_of(f.dataType.simpleString())
        if kind == "INT64":
            out.append(F.col(f.name).cast("bigint"))
        elif kind == "FLOAT":
            out.append(F.col(f.name).cast("double"))
        elif kind == "DATETIME":
            out.append(F.col(f.name))
        else:
            out.append(F.col(f.name).cast("string"))
    return df.select(*out)


# ---------------------------------------------------------------- jobs


def merge_upsert_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the records fetched after a cutoff into a production table built from those before.

    Production starts as the current records fetched before 2020-07-01, without ``shifts``
    and ``otGoals``, partitioned by game day. The batch (current records fetched from the
    cutoff on, all columns) adds its new columns and is merged by key: matched rows take the
    batch's values, new keys are inserted, nothing is deleted, and only the game days the
    batch touches are rewritten.
    """
    out = out_dir or run_folder(spark, "merge_upsert_batch")
    facts = skater_facts(spark, data_dir)
    # a wall-clock literal, so the cutoff does not move with the session time zone
    before = F.col("fetched_at") < F.lit(MERGE_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    target_rows = latest_records(facts.where(before)).drop("shifts", "otGoals")
    batch = latest_records(facts.where(~before))
    table = f"{out}/production"
    # each upsert reads its rows several times, so they are computed once before
    upsert_partitions(spark, table, reliable_checkpoint(target_rows), GAME_KEY, "gameDate")
    upsert_partitions(spark, table, reliable_checkpoint(batch), GAME_KEY, "gameDate")
    return read_managed(spark, table)


def schema_evolution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Widen a production table with the columns staging has and it lacks.

    Production holds the typed skater columns except ``shifts`` and ``otGoals``; staging has
    them all. Returns the widened column list with the columns added now flagged.
    """
    out = out_dir or run_folder(spark, "schema_evolution")
    staging = skater_facts(spark, data_dir)
    production = staging.drop("shifts", "otGoals")
    table = f"{out}/production"
    create_table_if_absent(spark, table, production.schema, ["gameDate"])
    added = evolve_table(spark, table, staging.schema)
    rows = schema_rows(declared_schema(spark, table), added)
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, added boolean")


def staging_retention(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land each day's load as a staging partition and list those that have not expired.

    A load is a calendar day of ``fetched_at``; it expires at the start of that day plus five
    days, judged against the newest landing time. Expired loads are not copied to staging,
    and those staged earlier are no longer read. Returns the valid loads with row counts.
    """
    out = out_dir or run_folder(spark, "staging_retention")
    raw = read_table(spark, data_dir, "skater_logs")
    as_of = raw.agg(F.max("fetched_at")).first()[0]
    staging = f"{out}/staging"
    land_loads(raw.where(load_is_valid(F.to_date("fetched_at"), RETENTION_DAYS, as_of)), staging, "fetched_at")
    staged = spark.read.schema(StructType(raw.schema.fields).add("load_day", "date")).parquet(staging)
    kept = staged.where(load_is_valid(F.col("load_day"), RETENTION_DAYS, as_of))
    return kept.groupBy("load_day").agg(F.count(F.lit(1)).alias("rows")).select(
        "load_day",
        "rows",
        (F.col("load_day").cast("timestamp_ntz") + F.expr(f"interval {RETENTION_DAYS} days")).alias("expires_at"),
    )


def load_effects(raw: DataFrame) -> DataFrame:
    """What each load of raw game records brings: rows staged and rejected, keys inserted and updated.

    A load is a calendar day of ``fetched_at``. A key is inserted by the first load that stages
    it and updated by every later one, so all loads are accounted for in one pass.
    """
    dated = raw.withColumn("load_day", F.to_date("fetched_at"))
    facts, _ = type_game_records(dated)
    loads = dated.groupBy("load_day").agg(F.count(F.lit(1)).alias("_rows"))
    keys = facts.groupBy(*GAME_KEY, "load_day").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("load_day").over(Window.partitionBy(*GAME_KEY))
    touched = keys.withColumn("_new", F.col("load_day") == first).groupBy("load_day").agg(
        F.sum("_n").alias("staged"), F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new")).alias("updated")
    )
    effects = loads.join(touched, "load_day", "left").fillna(0, ["staged", "inserted", "updated"])
    return effects.select("load_day", "staged", (F.col("_rows") - F.col("staged")).alias("rejected"), "inserted", "updated")


def ingest_load_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account for the ingest of both game-log tables load by load.

    Loads that have not expired at the newest landing time are staged by day, and production
    takes each key's last staged record. The report gives per load what it staged and changed,
    the rows in production after it and the loads then still live.
    """
    out, reports = out_dir or run_folder(spark, "ingest_load_report"), []
    by_load = Window.partitionBy("source").orderBy("load_day")
    live = Window.partitionBy("source").orderBy(F.unix_date("load_day")).rangeBetween(1 - RETENTION_DAYS, 0)
    for source in ("skater", "goalie"):
        raw = read_table(spark, data_dir, f"{source}_logs")
        facts, _ = type_game_records(raw)
        as_of = raw.agg(F.max("fetched_at")).first()[0]
        if as_of is not None:
            land_loads(facts.where(load_is_valid(F.to_date("fetched_at"), RETENTION_DAYS, as_of)), f"{out}/staging/{source}", "fetched_at")
        write_version(latest_by_key(facts, GAME_KEY, ["fetched_at", *[c for c in facts.columns if c != "fetched_at"]]), f"{out}/production/{source}")
        reports.append(load_effects(raw).withColumn("source", F.lit(source)))
    return reports[0].unionByName(reports[1]).select(
        "source",
        "load_day",
        "staged",
        "rejected",
        "inserted",
        "updated",
        F.sum("inserted").over(by_load).alias("production_rows"),
        (F.col("load_day").cast("timestamp_ntz") + F.expr(f"interval {RETENTION_DAYS} days")).alias("expires_at"),
        F.count(F.lit(1)).over(live).alias("live_loads"),
    )


def declared_tables_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the four typed tables if absent and load them by whole-row replace on their keys.

    Rows are applied in landing order (``fetched_at``, then fetch id or input order); a later
    row replaces an earlier one wholly, and rows with a NULL key are not loaded. Each load
    writes a new version of its table. Returns the rows per table after loading.
    """
    out = out_dir or run_folder(spark, "declared_tables_load")
    teams = team_table(read_table(spark, data_dir, "team_feed"))
    teams = teams.withColumn("_seq", F.struct(*teams.columns))
    players = roster_entries(read_table(spark, data_dir, "roster_docs"), keep_order=True)
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_seq")
    skaters, goalies = (
        type_game_records(read_table(spark, data_dir, t).select("*", place))[0] for t in ("skater_logs", "goalie_logs")
    )
    game_key = ["gameId", "playerId", "seasonId"]
    loads = [
        ("teams_info", teams, ["id"], ["_seq"]),
        ("players_info", players, ["id"], ["fetched_at", "fetch_id", "_pos"]),
        ("skater_game_logs", skaters, game_key, ["fetched_at", "_seq"]),
        ("goalie_game_logs", goalies, game_key, ["fetched_at", "_seq"]),
    ]
    report = []
    for name, rows, keys, order in loads:
        table = f"{out}/{name}"
        data_cols = [c for c in rows.columns if c not in ("_seq", "_pos")]
        schema = rows.select(*data_cols).schema
        version = current_version(spark, table)
        if version is None:
            version = write_version(spark.createDataFrame([], schema), table)
        target = spark.read.schema(schema).parquet(version)
        loaded = replace_by_key(target, rows, keys, order)
        path = write_version(loaded, table)
        report.append((name, path))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, path in report
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def performance_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Current skater and goalie game records with player attributes, in export types."""
    players = load_player_dimension(spark, data_dir)
    skaters = conform_export_types(with_player_attributes(latest_records(skater_facts(spark, data_dir)), players))
    goalies = conform_export_types(with_player_attributes(latest_records(goalie_facts(spark, data_dir)), players))
    return skaters, goalies


def performance_csv_stage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export skater performance rows as CSV, then load the CSV into a timestamped staging table.

    The namespace ``stats_staging`` is created if absent; the CSV is read under the export
    schema with a header and fails on any row that does not fit. Returns the staging table
    name and the rows loaded.
    """
    out = out_dir or run_folder(spark, "performance_csv_stage")
    skaters, _ = performance_rows(spark, data_dir)
    csv_path = f"{out}/export/skater_performance"
    write_csv(skaters, csv_path)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y_%m_%d_%H_%M_%S")
    name = f"skater_performance_{stamp}_{new_run_id()[-8:]}"
    location = f"{out}/staging/{name}"
    read_csv(spark, csv_path, skaters.schema).write.mode("overwrite").parquet(location)
    create_namespace(spark, "stats_staging")
    spark.sql(f"CREATE TABLE IF NOT EXISTS stats_staging.{name} USING parquet LOCATION '{location}'")
    return spark.table(f"stats_staging.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(f"stats_staging.{name}").alias("table_name"), "rows"
    )


def performance_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest: typed facts with player attributes, staged per load, upserted into
    day-partitioned production tables whose columns may grow.

    Returns, per production table, the rows staged by this run and the rows in production.
    """
    out = out_dir or run_folder(spark, "performance_upsert")
    skaters, goalies = performance_rows(spark, data_dir)
    results = []
    for name, rows in [("skater_performance", skaters), ("goalie_performance", goalies)]:
        staging = f"{out}/staging/{name}"
        load = new_run_id()
        rows.withColumn("load_id", F.lit(load)).write.mode("append").partitionBy("load_id").parquet(staging)
        staged = spark.read.parquet(staging).where(F.col("load_id") == load).drop("load_id")
        production = f"{out}/production/{name}"
        upsert_partitions(spark, production, staged, GAME_KEY, "gameDate")
        results.append(
            read_managed(spark, production)
            .agg(F.count(F.lit(1)).alias("production_rows"))
            .select(F.lit(name).alias("table_name"), "production_rows")
            .join(
                staged.agg(F.count(F.lit(1)).alias("staged_rows")).withColumn("table_name", F.lit(name)),
                "table_name",
            )
        )
    return results[0].unionByName(results[1]).select("table_name", "staged_rows", "production_rows")


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a catalog namespace if absent, located in the shared work folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_root(spark)}/catalog/{name}'")


def register_sources(spark: SparkSession, data_dir: str) -> None:
    """Register the raw tables as external tables in the ``stats`` and ``subscriber`` namespaces.

    A table that exists under such a name stays as it is.
    """
    namespaces = {
        "stats": ["team_feed", "roster_docs", "skater_logs", "goalie_logs"],
        "subscriber": ["subscribers", "career_paths", "job_roles"],
    }
    for ns, tables in namespaces.items():
        create_namespace(spark, ns)
        for t in tables:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{t} USING parquet LOCATION '{table_path(data_dir, t)}'")


def describe_catalog(spark: SparkSession, namespaces: list[str]) -> DataFrame:
    """Tables, columns and types of the given namespaces (catalog metadata, one row per column)."""
    rows = []
    for ns in namespaces:
        for t in spark.catalog.listTables(ns):
            for i, c in enumerate(spark.catalog.listColumns(f"{ns}.{t.name}")):
                rows.append((ns, t.name, i + 1, c.name, c.dataType, c.nullable))
    return spark.createDataFrame(
        rows,
        "namespace string, table_name string, position int, column_name string, data_type string, nullable boolean",
    )


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables, columns and types of the stats and subscriber namespaces."""
    register_sources(spark, data_dir)
    return describe_catalog(spark, ["stats", "subscriber"])




# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

_TARGET_COLUMNS = [
    "playerId", "seasonId", "gameTypeId", "gameId", "teamAbbrev", "homeRoadFlag", "gameDate", "opponentAbbrev",
    "toiInSeconds", "goals", "assists", "points", "plusMinus", "powerPlayGoals", "powerPlayPoints",
    "gameWinningGoals", "shots", "shorthandedGoals", "shorthandedPoints", "pim", "fetched_at",
]
_MERGE_SELECT = ", ".join(
    [f"coalesce(b.{c}, t.{c}) AS {c}" if c in GAME_KEY else f"CASE WHEN b.playerId IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}" for c in _TARGET_COLUMNS]
    + ["b.otGoals AS otGoals", "b.shifts AS shifts"]
)

# Production after merging the post-cutoff batch into the pre-cutoff records.
MERGE_BATCH_SQL = f"""
WITH {SKATER_FACTS_CTE},
tf AS (SELECT * FROM skater_facts WHERE fetched_at < TIMESTAMP '2020-07-01 00:00:00'),
bf AS (SELECT * FROM skater_facts WHERE fetched_at >= TIMESTAMP '2020-07-01 00:00:00'),
{latest_records_cte("t_latest", "tf")},
{latest_records_cte("b_latest", "bf")}
SELECT {_MERGE_SELECT}
FROM t_latest t FULL OUTER JOIN b_latest b
  ON t.gameDate = b.gameDate AND t.gameId = b.gameId AND t.playerId = b.playerId
"""

# Loads kept five days after their landing day, judged at the newest landing time.
RETENTION_SQL = """
WITH m AS (SELECT max(fetched_at) AS as_of FROM skater_logs)
SELECT CAST(fetched_at AS DATE) AS load_day, count(*) AS rows,
       CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) + INTERVAL 5 DAY AS expires_at
FROM skater_logs, m
WHERE CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) + INTERVAL 5 DAY > m.as_of
GROUP BY CAST(fetched_at AS DATE)
"""

# Rows per declared table after replace-by-key loading: one per distinct non-NULL key.
DECLARED_TABLES_SQL = f"""
WITH {SKATER_FACTS_CTE}, {ROSTER_CTE},
goalie_raw AS (SELECT gameId, playerId, seasonId, gameDate, toi FROM goalie_logs)
SELECT 'teams_info' AS table_name, count(DISTINCT franchise_id) AS rows FROM team_feed
UNION ALL SELECT 'players_info', count(DISTINCT id) FROM entries
UNION ALL SELECT 'skater_game_logs', count(*) FROM (SELECT DISTINCT gameId, playerId, seasonId FROM skater_facts)
UNION ALL SELECT 'goalie_game_logs', count(*) FROM (
  SELECT DISTINCT gameId, playerId, seasonId FROM goalie_raw
  WHERE regexp_full_match(gameDate, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
    AND try_strptime(gameDate, '%Y-%m-%d') IS NOT NULL
    AND (regexp_full_match(toi, '[0-9]+:[0-9]+') OR regexp_full_match(toi, '[0-9]+:[0-9]+:[0-9]+')))
"""

# Every load of both tables with what it changed, by looking at all loads up to it.
LOAD_REPORT_SQL = f"""
WITH {SKATER_FACTS_CTE}, {GOALIE_FACTS_CTE},
facts AS (SELECT 'skater' AS source, CAST(fetched_at AS DATE) AS load_day, gameDate, gameId, playerId FROM skater_facts
          UNION ALL SELECT 'goalie', CAST(fetched_at AS DATE), gameDate, gameId, playerId FROM goalie_facts),
loads AS (SELECT source, load_day, count(*) AS n FROM (
            SELECT 'skater' AS source, CAST(fetched_at AS DATE) AS load_day FROM skater_logs
            UNION ALL SELECT 'goalie', CAST(fetched_at AS DATE) FROM goalie_logs) GROUP BY ALL),
staged AS (SELECT source, load_day, count(*) AS n, count(DISTINCT (gameDate, gameId, playerId)) AS keys FROM facts GROUP BY ALL),
firsts AS (SELECT source, load_day, count(*) AS n FROM (
             SELECT source, min(load_day) AS load_day FROM facts GROUP BY source, gameDate, gameId, playerId) GROUP BY ALL)
SELECT l.source, l.load_day, coalesce(s.n, 0) AS staged, l.n - coalesce(s.n, 0) AS rejected, coalesce(f.n, 0) AS inserted,
       coalesce(s.keys, 0) - coalesce(f.n, 0) AS updated,
       CAST(sum(coalesce(f.n, 0)) OVER (PARTITION BY l.source ORDER BY l.load_day) AS BIGINT) AS production_rows,
       CAST(l.load_day AS TIMESTAMP) + INTERVAL 5 DAY AS expires_at,
       (SELECT count(*) FROM loads e WHERE e.source = l.source AND e.load_day <= l.load_day AND e.load_day + 5 > l.load_day) AS live_loads
FROM loads l LEFT JOIN staged s USING (source, load_day) LEFT JOIN firsts f USING (source, load_day)
"""
