"""Run bookkeeping: log-line parsing, per-run audit, publish decisions, change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.timeseries import running_max_before

# One log line: 'MM/dd/yyyy HH:mm:ss - LEVEL - message'.
LOG_LINE = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) - ([A-Z]+) - (.*)$"
# A message that belongs to a numbered run starts with 'Version N:'.
RUN_PREFIX = r"^Version ([0-9]+):"
EXPORT_MESSAGE = r"^Version [0-9]+: Exporting file to"


def parse_log_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Split log lines into ``logged_at``, ``level``, ``message`` and ``run_id``.

    Lines that do not follow the pattern keep NULL time, level, message and run id.
    ``run_id`` is the exact number after 'Version ' (so 2 and 27 differ).
    """
    text = F.col(text_col)
    matched = text.rlike("(?s)" + LOG_LINE)

    def part(i: int):
        return F.regexp_extract(text, "(?s)" + LOG_LINE, i)

    stamp = F.try_make_timestamp_ntz(
        part(3).try_cast("int"),
        part(1).try_cast("int"),
        part(2).try_cast("int"),
        part(4).try_cast("int"),
        part(5).try_cast("int"),
        part(6).try_cast("int"),
    )
    message = F.when(matched, part(8))
    run_id = F.when(
        message.rlike(RUN_PREFIX), F.regexp_extract(message, RUN_PREFIX, 1).try_cast("long")
    )
    return lines.select(
        "*",
        F.when(matched, stamp).alias("logged_at"),
        F.when(matched, part(7)).alias("level"),
        message.alias("message"),
        run_id.alias("run_id"),
    )


def audit_runs(parsed: DataFrame) -> DataFrame:
    """One status row per run id (lines without one form a NULL group).

    ``status`` is 'failed' when any line of the run is an ERROR. A single aggregation with
    a partial step per task, so a run with very many lines is reduced before the shuffle.
    """
    return parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    ).withColumn("status", F.when(F.col("errors") > 0, F.lit("failed")).otherwise(F.lit("ok")))


def publish_decisions(parsed: DataFrame) -> DataFrame:
    """Per run id: exported, error count, and whether its output may be published."""
    runs = parsed.where(F.col("run_id").isNotNull())
    return runs.groupBy("run_id").agg(
        F.coalesce(F.bool_or(F.col("message").rlike(EXPORT_MESSAGE)), F.lit(False)).alias("exported"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
    ).withColumn("published", F.col("exported") & (F.col("errors") == 0))


def refresh_decisions_of(checks: DataFrame, initial_marks: DataFrame | None = None, block_size: int = 100_000) -> DataFrame:
    """Decide at each poll of a source whether the refresh runs.

    The change mark before a check is the newest source time of an earlier published run of
    that source (or of ``initial_marks``, one row per source from earlier history). A check
    runs when the mark is NULL or the source is strictly newer; it is 'missing' when the
    source time is NULL, else 'skip'. A run publishes when its checks pass, and only then
    moves the mark, so a failed run is retried at the next check.

    Because a run publishes only when the source is newer than the mark, the mark equals
    the running maximum of source times over earlier checks that would pass. That running
    maximum is computed by a two-level scan, so one busy source never sits in one task.
    """
    passing = F.when(F.col("publish_ok"), F.col("source_modified"))
    marked = running_max_before(checks, ["source_id"], "check_id", passing, "_mark", block_size)
    if initial_marks is not None:
        marked = marked.join(initial_marks.withColumnRenamed("mark", "_initial"), "source_id", "left").withColumn(
            "_mark", F.greatest(F.col("_mark"), F.col("_initial"))
        ).drop("_initial")
    sm = F.col("source_modified")
    action = (
        F.when(sm.isNull(), F.lit("missing"))
        .when(F.col("_mark").isNull() | (sm > F.col("_mark")), F.lit("run"))
        .otherwise(F.lit("skip"))
    )
    decided = marked.withColumn("action", action).withColumn(
        "published", (F.col("action") == "run") & F.col("publish_ok")
    )
    return decided.withColumn(
        "mark_after", F.when(F.col("published"), sm).otherwise(F.col("_mark"))
    ).select("check_id", "source_id", "checked_at", "action", "published", "mark_after")
