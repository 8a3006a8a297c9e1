"""Run bookkeeping jobs: change detection per poll, run-log audit and the publish gate.

``run_log_lines`` holds the refresh job's log, one line per row; ``source_checks`` one
row per poll of a source's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.runlog import audit_runs, parse_log_lines, publish_decisions, refresh_decisions_of
from tablewright.session import new_run_id, path_exists, run_folder
from tablewright.sources.tables import read_table

DECISION_SCHEMA = (
    "check_id bigint, source_id bigint, checked_at timestamp_ntz, action string, "
    "published boolean, mark_after timestamp_ntz"
)


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per run of the refresh log, failed when any of its lines is an error."""
    return audit_runs(parse_log_lines(read_table(spark, data_dir, "run_log_lines"))).select(
        "run_id", "lines", "errors", "warnings", "first_at", "last_at", "status"
    )


def publish_gate(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Decide per run whether its exported output may be promoted, and record the decisions.

    Each run's status is added to ``<state>/run_status``, and ``<state>/promoted`` lists the
    runs whose output is promoted. A failed run is recorded but never promoted, so outputs
    promoted before it, also by an earlier log, stay current.
    """
    state = state_dir or run_folder(spark, "publish_gate")
    decisions = publish_decisions(parse_log_lines(read_table(spark, data_dir, "run_log_lines")))
    load = new_run_id()
    decisions.write.parquet(f"{state}/run_status/load={load}")
    recorded = spark.read.schema(decisions.schema).parquet(f"{state}/run_status/load={load}")
    recorded.where(F.col("published")).select("run_id").write.parquet(f"{state}/promoted/load={load}")
    return recorded.select("run_id", "exported", "errors", "published")


def refresh_decisions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Decide at each poll whether the refresh runs, keeping the mark only after a publish.

    The run history in ``<state>/history`` is read first: its newest published source time
    per source is the starting mark, and checks already decided there are not decided again.
    One history record per new check is appended.
    """
    state = state_dir or run_folder(spark, "refresh_decisions")
    history_path = f"{state}/history"
    checks = read_table(spark, data_dir, "source_checks")
    initial = None
    if path_exists(spark, history_path):
        history = spark.read.parquet(history_path)
        initial = history.where(F.col("published")).groupBy("source_id").agg(F.max("mark_after").alias("mark"))
        checks = checks.join(history.select("check_id"), "check_id", "left_anti")
    batch = f"{history_path}/batch={new_run_id()}"
    refresh_decisions_of(checks, initial).write.mode("overwrite").parquet(batch)
    return spark.read.schema(DECISION_SCHEMA).parquet(batch)


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

_PARSED_CTE = r"""
p AS (SELECT line_no, value,
        regexp_matches(value, '^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) - ([A-Z]+) - (.*)$', 's') AS m FROM run_log_lines),
parsed AS (SELECT line_no,
  CASE WHEN m THEN try_strptime(substr(value, 1, 19), '%m/%d/%Y %H:%M:%S') END AS logged_at,
  CASE WHEN m THEN regexp_extract(value, '^\S+ \S+ - ([A-Z]+) - ', 1) END AS level,
  CASE WHEN m THEN regexp_extract(value, '^\S+ \S+ - [A-Z]+ - (.*)$', 1, 's') END AS message
  FROM p),
runs AS (SELECT *, CASE WHEN regexp_matches(message, '^Version [0-9]+:')
                        THEN TRY_CAST(regexp_extract(message, '^Version ([0-9]+):', 1) AS BIGINT) END AS run_id FROM parsed)
"""

# Per-run status of the refresh log.
RUN_AUDIT_SQL = "WITH " + _PARSED_CTE + """
SELECT run_id, count(*) AS lines, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE level = 'WARNING') AS warnings, min(logged_at) AS first_at, max(logged_at) AS last_at,
       CASE WHEN count(*) FILTER (WHERE level = 'ERROR') > 0 THEN 'failed' ELSE 'ok' END AS status
FROM runs GROUP BY run_id
"""

# Publish decision per run.
PUBLISH_GATE_SQL = "WITH " + _PARSED_CTE + """
SELECT run_id, coalesce(bool_or(regexp_matches(message, '^Version [0-9]+: Exporting file to')), false) AS exported,
       count(*) FILTER (WHERE level = 'ERROR') AS errors,
       coalesce(bool_or(regexp_matches(message, '^Version [0-9]+: Exporting file to')), false)
         AND count(*) FILTER (WHERE level = 'ERROR') = 0 AS published
FROM runs WHERE run_id IS NOT NULL GROUP BY run_id
"""

# Refresh decision per poll (the mark is the running maximum of passing source times).
REFRESH_DECISIONS_SQL = """
WITH c AS (SELECT *, max(CASE WHEN publish_ok THEN source_modified END) OVER (
             PARTITION BY source_id ORDER BY check_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
           FROM source_checks),
a AS (SELECT *, CASE WHEN source_modified IS NULL THEN 'missing'
                     WHEN mark IS NULL OR source_modified > mark THEN 'run' ELSE 'skip' END AS action FROM c)
SELECT check_id, source_id, checked_at, action, action = 'run' AND publish_ok AS published,
       CASE WHEN action = 'run' AND publish_ok THEN source_modified ELSE mark END AS mark_after
FROM a
"""
