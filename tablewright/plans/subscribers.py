"""Subscriber refresh: three dirty learner tables to one analysis-ready wide table.

The raw learner table holds every value as text: contact details as JSON text, ids and
hours as numbers in text (``'7.0'``, ``' 12 '``), exact repeated rows, and ids with no
dimension row. The jobs here clean it, enrich it with career paths and job roles, profile
and check it, and publish it only when the checks pass.

Job functions take ``(spark, data_dir)``; ``data_dir`` holds ``subscribers``,
``career_paths`` and ``job_roles`` as Parquet datasets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.json import json_object_fields, json_object_status
from tablewright.operators.clean import coerce_numeric, drop_exact_duplicates, exceeds_flag, fill_nulls
from tablewright.operators.profile import (
    column_info,
    duplicate_summary,
    null_cells_per_column,
    null_profile,
    numeric_summary,
)
from tablewright.operators.publish import last_published, record_run
from tablewright.operators.relational import join_single_rows, left_enrich
from tablewright.session import new_run_id, run_folder, work_root
from tablewright.sources.files import read_csv, write_csv
from tablewright.sources.tables import read_table

WIDE_COLUMNS = [
    "uuid",
    "name",
    "dob",
    "sex",
    "mailing_address",
    "email",
    "job_id",
    "num_course_taken",
    "career_path_id",
    "time_spent_hrs",
    "career_path_name",
    "hours_to_complete",
    "job_category",
    "avg_salary",
    "_completed_path",
]

NUMERIC_WIDE_COLUMNS = [
    "uuid",
    "job_id",
    "num_course_taken",
    "career_path_id",
    "time_spent_hrs",
    "hours_to_complete",
    "avg_salary",
]


# ---------------------------------------------------------------- DataFrame-level steps


def with_contact_fields(learners: DataFrame) -> DataFrame:
    """Add ``mailing_address``, ``email`` and ``contact_status`` from the contact JSON text."""
    fields = json_object_fields("contact_info", ["mailing_address", "email"])
    return learners.withColumns({**fields, "contact_status": json_object_status("contact_info")})


def build_wide_table(learners: DataFrame, paths: DataFrame, jobs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per distinct learner row, enriched with its career path and job role.

    Columns named in ``within`` tell separate sets of the three tables apart; rows meet only
    rows of their own set.

    Numbers in text become longs (truncated) or a double, and fail the job when not
    numeric; missing ids and hours become 0 before the joins, so they match a dimension
    row with key 0 if one exists. Unmatched paths and jobs read 'Unknown' and 0. The
    completion flag is strict: hours spent must exceed the hours the path requires.
    """
    distinct = drop_exact_duplicates(learners)
    typed = (
        with_contact_fields(distinct)
        .withColumnRenamed("current_career_path_id", "career_path_id")
        .transform(
            lambda d: coerce_numeric(
                d, to_long=["job_id", "num_course_taken", "career_path_id"], to_double=["time_spent_hrs"]
            )
        )
        .transform(
            lambda d: fill_nulls(
                d, {"job_id": 0, "num_course_taken": 0, "career_path_id": 0, "time_spent_hrs": 0.0}
            )
        )
    )
    enriched = left_enrich(
        typed,
        drop_exact_duplicates(paths),
        [*within, "career_path_id"],
        {"career_path_name": "Unknown", "hours_to_complete": 0},
    )
    enriched = left_enrich(
        enriched, drop_exact_duplicates(jobs), [*within, "job_id"], {"job_category": "Unknown", "avg_salary": 0}
    )
    return enriched.withColumn(
        "_completed_path", exceeds_flag("time_spent_hrs", "hours_to_complete")
    ).select(*within, *WIDE_COLUMNS)


def wide_schema(spark: SparkSession) -> StructType:
    """Schema of the wide table (used to read exported CSV back)."""
    empty = spark.createDataFrame(
        [],
        "uuid bigint, name string, dob string, sex string, mailing_address string, email string, "
        "job_id bigint, num_course_taken bigint, career_path_id bigint, time_spent_hrs double, "
        "career_path_name string, hours_to_complete bigint, job_category string, avg_salary bigint, "
        "_completed_path boolean",
    )
    return empty.schema


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "career_paths"),
        read_table(spark, data_dir, "job_roles"),
    )


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_wide_table(*_sources(spark, data_dir))


# ---------------------------------------------------------------- jobs


def subscriber_wide_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the wide learner table, write it and its CSV export, and publish it.

    Each run writes its own snapshot under ``out_dir`` with a CSV copy beside it; publishing
    replaces the current table by moving the pointer, so a failed run leaves it as it was.
    Returns the table as written.
    """
    out, run = out_dir or f"{work_root(spark)}/subscriber_wide_table", new_run_id()
    table_path, csv_path = f"{out}/snapshots/{run}/table", f"{out}/snapshots/{run}/csv"
    _wide(spark, data_dir).write.parquet(table_path)
    written = spark.read.parquet(table_path)
    write_csv(written, csv_path)
    record_run(spark, f"{out}/state", run, "published", table_path, None)
    return written


def contact_info_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact JSON of each distinct learner row expanded into address and email, with a status."""
    learners = drop_exact_duplicates(read_table(spark, data_dir, "subscribers"))
    return with_contact_fields(learners).select(
        "uuid", "contact_info", "mailing_address", "email", "contact_status"
    )


def subscriber_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus exact copies in each raw source table."""
    reports = [
        duplicate_summary(df).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "surplus_copies")
        for name, df in zip(["subscribers", "career_paths", "job_roles"], _sources(spark, data_dir))
    ]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def identity_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct learner rows and how many repeat an earlier identity (name, birth date, email).

    The identity is the three values joined by spaces; a missing part makes it missing, and
    all missing identities count as one.
    """
    learners = with_contact_fields(drop_exact_duplicates(read_table(spark, data_dir, "subscribers")))
    ident = F.concat(F.col("name"), F.lit(" "), F.col("dob"), F.lit(" "), F.col("email"))
    per_identity = learners.groupBy(ident.alias("_identity")).agg(F.count(F.lit(1)).alias("_n"))
    return per_identity.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("identities"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated"),
    )


def subscriber_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value count and percentage per column of the raw learner table."""
    return null_profile(read_table(spark, data_dir, "subscribers"))


def subscriber_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count per column of the raw learner table."""
    return column_info(read_table(spark, data_dir, "subscribers"))


def subscriber_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the wide table's numbers."""
    return numeric_summary(_wide(spark, data_dir), NUMERIC_WIDE_COLUMNS)


def join_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does enriching learners with paths and jobs keep the row count?"""
    learners, paths, jobs = _sources(spark, data_dir)
    before = drop_exact_duplicates(learners).agg(F.count(F.lit(1)).alias("rows_before"))
    after = build_wide_table(learners, paths, jobs).agg(F.count(F.lit(1)).alias("rows_after"))
    return join_single_rows(before, after).select(
        "rows_before",
        "rows_after",
        (F.col("rows_after") - F.col("rows_before")).alias("extra_rows"),
        (F.col("rows_before") == F.col("rows_after")).alias("passed"),
    )


def no_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per column of the wide table; the check passes when every column passes."""
    return null_cells_per_column(_wide(spark, data_dir))


def missing_path_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw learner rows with no career path, flagging those also missing hours."""
    learners = drop_exact_duplicates(read_table(spark, data_dir, "subscribers"))
    return learners.where(F.col("current_career_path_id").isNull()).withColumn(
        "hours_missing_too", F.col("time_spent_hrs").isNull()
    )


def path_completion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per career path: learners, completions, completion rate and mean hours spent."""
    wide = _wide(spark, data_dir)
    return wide.groupBy("career_path_id", "career_path_name").agg(
        F.count(F.lit(1)).alias("learners"),
        F.count_if(F.col("_completed_path")).alias("completed"),
        (F.count_if(F.col("_completed_path")) / F.count(F.lit(1))).alias("completion_rate"),
        F.avg("time_spent_hrs").alias("avg_time_spent_hrs"),
    )


def subscriber_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the wide table as CSV with a header, then read it back under the wide schema."""
    out = out_dir or run_folder(spark, "subscriber_csv_export")
    write_csv(_wide(spark, data_dir), f"{out}/csv")
    return read_csv(spark, f"{out}/csv", wide_schema(spark))


def _source_modified(frames: list[DataFrame]) -> dt.datetime | None:
    """Newest modification time of the files behind the given scans."""
    stamps = [f.select(F.max("_metadata.file_modification_time").alias("m")) for f in frames]
    union = stamps[0]
    for s in stamps[1:]:
        union = union.unionByName(s)
    row = union.agg(F.max("m").cast("timestamp_ntz").alias("m")).collect()[0]
    return row["m"]


def subscriber_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One refresh run: build the wide table, export it, check it and publish only a clean result.

    The run writes the table as a candidate snapshot and its CSV export, checks that the
    joins kept the row count and that no cell is missing, and moves the publish pointer only
    when both pass. Each run appends a record with its status; the source's modification
    mark is recorded with published runs only, so a failed run is retried next time.
    Returns one report row.
    """
    state = state_dir or run_folder(spark, "subscriber_refresh")
    run_id = new_run_id()
    learners, paths, jobs = _sources(spark, data_dir)
    modified = _source_modified([learners, paths, jobs])
    candidate = f"{state}/snapshots/{run_id}"

    build_wide_table(learners, paths, jobs).write.mode("overwrite").parquet(f"{candidate}/table")
    wide = spark.read.parquet(f"{candidate}/table")
    write_csv(wide, f"{candidate}/csv")

    null_any = [F.count_if(F.col(c).isNull()) for c in wide.columns]
    after = wide.agg(
        F.count(F.lit(1)).alias("rows_after_join"),
        sum(null_any[1:], null_any[0]).alias("null_cells"),
    ).collect()[0]
    status = json_object_status("contact_info")
    raw = (
        learners.groupBy(*learners.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_in"),
            F.count(F.lit(1)).alias("rows_before_join"),
            F.count_if(F.col("contact_info").isNotNull() & (status != "ok")).alias("malformed_contacts"),
        )
        .collect()[0]
    )
    rows_in, before = int(raw["rows_in"]), int(raw["rows_before_join"])
    rows_after, null_cells = int(after["rows_after_join"]), int(after["null_cells"])
    row_count_ok = before == rows_after
    published = row_count_ok and null_cells == 0
    record_run(
        spark,
        state,
        run_id,
        "published" if published else "failed",
        f"{candidate}/table" if published else None,
        modified if published else None,
        rows_in,
        rows_after,
    )
    report = [
        (
            rows_in,
            rows_in - before,
            int(raw["malformed_contacts"]),
            before,
            rows_after,
            row_count_ok,
            null_cells,
            published,
        )
    ]
    return spark.createDataFrame(
        report,
        "rows_in bigint, duplicates_removed bigint, malformed_contacts bigint, rows_before_join bigint, "
        "rows_after_join bigint, row_count_ok boolean, null_cells bigint, published boolean",
    )


def refresh_if_changed(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame | None:
    """Run the refresh only when there is no published mark yet or the sources are newer.

    Returns the run's report, or None when the sources did not change since the last
    published run.
    """
    if not source_changed(spark, data_dir, state_dir):
        return None
    return subscriber_refresh(spark, data_dir, state_dir)


def source_changed(spark: SparkSession, data_dir: str, state_dir: str) -> bool:
    """True when nothing was published yet or the sources are strictly newer than the mark."""
    rec = last_published(spark, state_dir)
    modified = _source_modified(list(_sources(spark, data_dir)))
    return rec is None or rec["source_modified"] is None or (modified is not None and modified > rec["source_modified"])


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

# The wide learner table stated in SQL over the raw tables, used to test build_wide_table.
WIDE_TABLE_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM subscribers),
p AS (SELECT DISTINCT * FROM career_paths),
j AS (SELECT DISTINCT * FROM job_roles),
t AS (
  SELECT uuid, name, dob, sex,
    CASE WHEN contact_info IS NOT NULL AND NOT regexp_matches(contact_info, '^\s*$')
          AND json_valid(contact_info) AND regexp_matches(contact_info, '^[ \t\n\r]*\{')
         THEN json_extract_string(contact_info, '$.mailing_address') END AS mailing_address,
    CASE WHEN contact_info IS NOT NULL AND NOT regexp_matches(contact_info, '^\s*$')
          AND json_valid(contact_info) AND regexp_matches(contact_info, '^[ \t\n\r]*\{')
         THEN json_extract_string(contact_info, '$.email') END AS email,
    coalesce(CAST(trunc(CAST(trim(job_id) AS DOUBLE)) AS BIGINT), 0) AS job_id,
    coalesce(CAST(trunc(CAST(trim(num_course_taken) AS DOUBLE)) AS BIGINT), 0) AS num_course_taken,
    coalesce(CAST(trunc(CAST(trim(current_career_path_id) AS DOUBLE)) AS BIGINT), 0) AS career_path_id,
    coalesce(CAST(trim(time_spent_hrs) AS DOUBLE), 0.0) AS time_spent_hrs
  FROM s)
SELECT t.uuid, t.name, t.dob, t.sex, t.mailing_address, t.email, t.job_id, t.num_course_taken,
  t.career_path_id, t.time_spent_hrs,
  coalesce(p.career_path_name, 'Unknown') AS career_path_name,
  coalesce(p.hours_to_complete, 0) AS hours_to_complete,
  coalesce(j.job_category, 'Unknown') AS job_category,
  coalesce(j.avg_salary, 0) AS avg_salary,
  t.time_spent_hrs > coalesce(p.hours_to_complete, 0) AS _completed_path
FROM t LEFT JOIN p ON t.career_path_id = p.career_path_id
LEFT JOIN j ON t.job_id = j.job_id
"""

# Distinct learner rows with the contact fields and status, as a reusable DuckDB fragment.
_CONTACTS_SQL = r"""
contacts AS (
  SELECT *,
    CASE WHEN contact_info IS NULL OR regexp_matches(contact_info, '^\s*$') THEN 'missing'
         WHEN NOT json_valid(contact_info) THEN 'malformed'
         WHEN NOT regexp_matches(contact_info, '^[ \t\n\r]*\{') THEN 'not_object'
         ELSE 'ok' END AS contact_status
  FROM (SELECT DISTINCT * FROM subscribers)),
contact_fields AS (
  SELECT *,
    CASE WHEN contact_status = 'ok' THEN json_extract_string(contact_info, '$.mailing_address') END AS mailing_address,
    CASE WHEN contact_status = 'ok' THEN json_extract_string(contact_info, '$.email') END AS email
  FROM contacts)
"""

# Contact fields of each distinct learner row.
CONTACT_FIELDS_SQL = "WITH " + _CONTACTS_SQL + """
SELECT uuid, contact_info, mailing_address, email, contact_status FROM contact_fields
"""

# Surplus exact copies per raw source table.
DUPLICATE_REPORT_SQL = """
SELECT 'subscribers' AS table_name, (SELECT count(*) FROM subscribers) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS distinct_rows,
       (SELECT count(*) FROM subscribers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS surplus_copies
UNION ALL
SELECT 'career_paths', (SELECT count(*) FROM career_paths), (SELECT count(*) FROM (SELECT DISTINCT * FROM career_paths)),
       (SELECT count(*) FROM career_paths) - (SELECT count(*) FROM (SELECT DISTINCT * FROM career_paths))
UNION ALL
SELECT 'job_roles', (SELECT count(*) FROM job_roles), (SELECT count(*) FROM (SELECT DISTINCT * FROM job_roles)),
       (SELECT count(*) FROM job_roles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_roles))
"""

# Repeated identities among distinct learner rows (all NULL identities count as one).
IDENTITY_DUPLICATES_SQL = "WITH " + _CONTACTS_SQL + """,
ident AS (SELECT name || ' ' || dob || ' ' || email AS identity FROM contact_fields)
SELECT count(*) AS identities,
       count(*) - (count(DISTINCT identity) + CASE WHEN count(*) > count(identity) THEN 1 ELSE 0 END) AS repeated
FROM ident
"""

# Missing cells per column of the raw learner table.
NULL_PROFILE_SQL = """
WITH c AS (SELECT count(*) AS n,
  count(*) - count(uuid) AS uuid, count(*) - count(name) AS name, count(*) - count(dob) AS dob,
  count(*) - count(sex) AS sex, count(*) - count(contact_info) AS contact_info, count(*) - count(job_id) AS job_id,
  count(*) - count(num_course_taken) AS num_course_taken,
  count(*) - count(current_career_path_id) AS current_career_path_id,
  count(*) - count(time_spent_hrs) AS time_spent_hrs FROM subscribers)
SELECT column_name, missing, n AS total_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE missing * 100.0 / n END AS pct_missing
FROM c UNPIVOT (missing FOR column_name IN (uuid, name, dob, sex, contact_info, job_id, num_course_taken,
                                            current_career_path_id, time_spent_hrs))
"""

_WIDE_CTE = "wide AS (" + WIDE_TABLE_SQL + ")"

# Count, mean, sample deviation, min, exact quartiles and max of the wide table's numbers.
NUMERIC_SUMMARY_SQL = "WITH " + _WIDE_CTE + ",\nlong AS (SELECT column_name, CAST(v AS DOUBLE) AS v FROM (SELECT uuid, job_id, num_course_taken, career_path_id, time_spent_hrs, hours_to_complete, avg_salary FROM wide) UNPIVOT (v FOR column_name IN (uuid, job_id, num_course_taken, career_path_id, time_spent_hrs, hours_to_complete, avg_salary)))" + """
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY column_name
"""

# Row counts around the joins.
JOIN_ROW_CHECK_SQL = "WITH " + _WIDE_CTE + """
SELECT b.n AS rows_before, a.n AS rows_after, a.n - b.n AS extra_rows, a.n = b.n AS passed
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM subscribers)) b, (SELECT count(*) AS n FROM wide) a
"""

# NULL cells per column of the wide table.
NO_NULL_CHECK_SQL = "WITH " + _WIDE_CTE + """,
c AS (SELECT count(*) - count(uuid) AS uuid, count(*) - count(name) AS name, count(*) - count(dob) AS dob,
  count(*) - count(sex) AS sex, count(*) - count(mailing_address) AS mailing_address, count(*) - count(email) AS email,
  count(*) - count(job_id) AS job_id, count(*) - count(num_course_taken) AS num_course_taken,
  count(*) - count(career_path_id) AS career_path_id, count(*) - count(time_spent_hrs) AS time_spent_hrs,
  count(*) - count(career_path_name) AS career_path_name, count(*) - count(hours_to_complete) AS hours_to_complete,
  count(*) - count(job_category) AS job_category, count(*) - count(avg_salary) AS avg_salary,
  count(*) - count(_completed_path) AS _completed_path FROM wide)
SELECT column_name, null_cells, null_cells = 0 AS passed
FROM c UNPIVOT (null_cells FOR column_name IN (uuid, name, dob, sex, mailing_address, email, job_id, num_course_taken,
  career_path_id, time_spent_hrs, career_path_name, hours_to_complete, job_category, avg_salary, _completed_path))
"""

# Distinct learner rows with no career path.
MISSING_PATH_SQL = """
SELECT *, time_spent_hrs IS NULL AS hours_missing_too
FROM (SELECT DISTINCT * FROM subscribers) WHERE current_career_path_id IS NULL
"""

# Learners, completions and rate per career path.
PATH_COMPLETION_SQL = "WITH " + _WIDE_CTE + """
SELECT career_path_id, career_path_name, count(*) AS learners, count(*) FILTER (WHERE _completed_path) AS completed,
       count(*) FILTER (WHERE _completed_path) / count(*) AS completion_rate, avg(time_spent_hrs) AS avg_time_spent_hrs
FROM wide GROUP BY career_path_id, career_path_name
"""

# The report row of one refresh run over the three tables.
REFRESH_REPORT_SQL = "WITH " + _WIDE_CTE + ", " + _CONTACTS_SQL + """,
w AS (SELECT count(*) AS rows_after,
  (count(*) - count(mailing_address)) + (count(*) - count(email)) + (count(*) - count(dob))
  + (count(*) - count(name)) + (count(*) - count(sex)) + (count(*) - count(uuid)) AS null_cells FROM wide)
SELECT (SELECT count(*) FROM subscribers) AS rows_in,
       (SELECT count(*) FROM subscribers) - (SELECT count(*) FROM contacts) AS duplicates_removed,
       (SELECT count(*) FROM contacts WHERE contact_info IS NOT NULL AND contact_status <> 'ok') AS malformed_contacts,
       (SELECT count(*) FROM contacts) AS rows_before_join, w.rows_after AS rows_after_join,
       (SELECT count(*) FROM contacts) = w.rows_after AS row_count_ok, w.null_cells AS null_cells,
       (SELECT count(*) FROM contacts) = w.rows_after AND w.null_cells = 0 AS published
FROM w
"""
