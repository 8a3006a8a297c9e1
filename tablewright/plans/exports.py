"""Refreshes over time from the exports of many learner databases.

``source_exports`` holds every exported file. Each export is a full copy of one database, so
two exports in a row show what changed, and a refresh is worth its cost only when something did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.clean import drop_exact_duplicates
from tablewright.operators.tables import write_version
from tablewright.plans.subscribers import WIDE_COLUMNS, build_wide_table
from tablewright.session import run_folder
from tablewright.sources.exports import EXPORT_KEY, exported_rows
from tablewright.sources.tables import read_table


def exports_of(files: DataFrame) -> DataFrame:
    """One row per export with the time its source last changed."""
    return files.groupBy(*EXPORT_KEY).agg(F.max("source_modified").alias("source_modified"))


def changes_between_exports(files: DataFrame) -> DataFrame:
    """Learners that differ from the export before: 'added', 'removed' or 'changed'.

    A learner is the set of its distinct rows, compared as exact text. Every row is looked at
    twice, as the newer side of its own export and as the older side of the next one, so one
    grouping by learner compares both sides.
    """
    by_time = Window.partitionBy("source_id").orderBy("exported_at")
    order = exports_of(files).select(
        *EXPORT_KEY, F.lag("exported_at").over(by_time).alias("_previous"), F.lead("exported_at").over(by_time).alias("_next")
    )
    learners = exported_rows(files, "learners")
    columns = [c for c in learners.columns if c not in EXPORT_KEY]
    own = F.struct(F.when(F.col("_previous").isNotNull(), F.col("exported_at")).alias("at"), F.lit(True).alias("newer"))
    sides = F.array(own, F.struct(F.col("_next").alias("at"), F.lit(False).alias("newer")))
    rows = learners.join(order, EXPORT_KEY).select("source_id", "uuid", F.struct(*columns).alias("row"), F.explode(sides).alias("side"))
    both = (
        rows.where(F.col("side.at").isNotNull())
        .groupBy("source_id", F.col("side.at").alias("exported_at"), "uuid")
        .agg(
            F.sort_array(F.collect_set(F.when(~F.col("side.newer"), F.col("row")))).alias("old"),
            F.sort_array(F.collect_set(F.when(F.col("side.newer"), F.col("row")))).alias("new"),
        )
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )

    def values(side: str, column: str):
        return F.sort_array(F.array_distinct(F.transform(side, lambda r: F.struct(r[column]))))

    changed = [F.when(~values("old", c).eqNullSafe(values("new", c)), F.lit(c)) for c in columns]
    change = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").otherwise("changed")
    return both.select(
        *EXPORT_KEY,
        "uuid",
        change.alias("change"),
        F.when(change == "changed", F.array_compact(F.array(*changed))).alias("changed_columns"),
    )


def wide_tables(files: DataFrame) -> DataFrame:
    """The wide learner table of every export, each built from that export's tables alone."""
    return build_wide_table(*(exported_rows(files, t) for t in ("learners", "career_paths", "job_roles")), within=EXPORT_KEY)


def lifecycles(files: DataFrame, wide: DataFrame) -> DataFrame:
    """Each learner of each source over all its exports: first and last seen, completed, left.

    A learner left with the source's first export after the last one that held it; one who was
    absent for a while and came back has not left. ``wide`` holds the exports' wide tables.
    """
    by_time = Window.partitionBy("source_id").orderBy("exported_at")
    following = exports_of(files).select("source_id", F.col("exported_at").alias("last_seen"), F.lead("exported_at").over(by_time).alias("left_at"))
    # a learner's rows in one export become one first, so that exports are counted without collecting them
    seen = wide.where(F.col("uuid").isNotNull()).groupBy(*EXPORT_KEY, "uuid").agg(F.max("_completed_path").alias("_completed"))
    learners = seen.groupBy("source_id", "uuid").agg(
        F.min("exported_at").alias("first_seen"),
        F.max("exported_at").alias("last_seen"),
        F.count(F.lit(1)).alias("exports"),
        F.min(F.when(F.col("_completed"), F.col("exported_at"))).alias("completed_at"),
    )
    outcome = F.when(F.col("completed_at").isNotNull(), "completed").when(F.col("left_at").isNotNull(), "left").otherwise("active")
    return learners.join(following, ["source_id", "last_seen"], "left").select(
        "source_id", "uuid", "first_seen", "last_seen", "exports", "completed_at", "left_at", outcome.alias("outcome")
    )


# ---------------------------------------------------------------- jobs


def learner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners added, changed or removed between consecutive exports of each database."""
    return changes_between_exports(read_table(spark, data_dir, "source_exports"))


def learner_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each learner joined, first completed a path and left, to measure completion and churn."""
    files = read_table(spark, data_dir, "source_exports")
    return lifecycles(files, wide_tables(files))


def relational_source_copy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the newest export of every learner database and replace the published wide table."""
    files = read_table(spark, data_dir, "source_exports")
    newest = files.groupBy("source_id").agg(F.max("exported_at").alias("exported_at"))
    table = f"{out_dir or run_folder(spark, 'relational_source_copy')}/wide"
    return spark.read.parquet(write_version(wide_tables(files.join(newest, EXPORT_KEY)), table)).select("source_id", *WIDE_COLUMNS)


def changed_source_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each export led to: a refresh when its source changed since the last published one.

    A run is published when the joins kept the row count and no cell is missing. Whether an
    export runs depends on how earlier ones ended, so all are built and checked in one pass
    as candidates; a source's mark before an export is then the newest change among its
    earlier exports that pass, as one that passes is either published or no newer than the mark.

    Writes the candidates, and after the checks ``published``: the exports whose candidate rows
    became the source's current table, with their marks. Failed and skipped exports add
    nothing, so the table published before them stays.
    """
    out = out_dir or run_folder(spark, "changed_source_refresh")
    files = read_table(spark, data_dir, "source_exports")
    candidates = spark.read.parquet(write_version(wide_tables(files), f"{out}/candidates"))
    missing = sum((F.col(c).isNull().cast("long") for c in WIDE_COLUMNS), F.lit(0).cast("long"))
    after = candidates.groupBy(*EXPORT_KEY).agg(F.count(F.lit(1)).alias("_after"), F.sum(missing).alias("_nulls"))
    before = drop_exact_duplicates(exported_rows(files, "learners")).groupBy(*EXPORT_KEY).agg(F.count(F.lit(1)).alias("_before"))
    checked = exports_of(files).join(before, EXPORT_KEY, "left").join(after, EXPORT_KEY, "left").fillna(0, ["_before", "_after", "_nulls"])

    passes = (F.col("_before") == F.col("_after")) & (F.col("_nulls") == 0)
    earlier = Window.partitionBy("source_id").orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1)
    marked = checked.withColumn("_mark", F.max(F.when(passes, F.col("source_modified"))).over(earlier))
    runs = F.col("_mark").isNull() | (F.col("source_modified") > F.col("_mark"))
    decided = marked.select(
        *EXPORT_KEY,
        "source_modified",
        F.when(runs, "run").otherwise("skip").alias("action"),
        *[F.when(runs, F.col(c)).alias(name) for c, name in [("_before", "rows_before_join"), ("_after", "rows_after_join"), ("_nulls", "null_cells")]],
        (runs & passes).alias("published"),
        F.when(runs & passes, F.col("source_modified")).otherwise(F.col("_mark")).alias("mark_after"),
    )
    report = spark.read.parquet(write_version(decided, f"{out}/report"))
    write_version(report.where("published").select(*EXPORT_KEY, F.col("mark_after").alias("mark")), f"{out}/published")
    return report
