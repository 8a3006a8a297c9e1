"""Jobs over exported database files, on small exports made up for the tests."""

import datetime as dt

from tablewright.plans.exports import changed_source_refresh, changes_between_exports, learner_lifecycle, relational_source_copy
from tablewright.sources.exports import exported_rows

HEADER = "uuid,name,dob,sex,contact_info,job_id,num_course_taken,current_career_path_id,time_spent_hrs\n"
CONTACT = '"{""mailing_address"": ""1 Elm St, Ames"", ""email"": ""a@b.c""}"'
SCHEMA = "file_id long, source_id long, exported_at timestamp_ntz, source_modified timestamp_ntz, table_name string, content string"


def day(n):
    return dt.datetime(2024, 1, n)


def learner(uuid, name="Ann", hours="5.0"):
    return f"{uuid},{name},2000-01-01,F,{CONTACT},1.0,2,1,{hours}\n"


def exports(spark, *contents):
    """One source; each item is (day exported, day modified, learner lines)."""
    rows = []
    for exported, modified, lines in contents:
        tables = {
            "learners": HEADER + "".join(lines),
            "career_paths": "career_path_id,career_path_name,hours_to_complete\n1,data,20\n",
            "job_roles": "job_id,job_category,avg_salary\n1,analytics,10\n",
        }
        rows += [(len(rows) + i, 7, day(exported), day(modified), t, c) for i, (t, c) in enumerate(tables.items())]
    return spark.createDataFrame(rows, SCHEMA)


def test_records_keep_quotes_line_feeds_and_missing_values(spark):
    lines = ['1,"a ""b"", c\nd",,"",x,1,2,3,\n', "2, e ,,,,,,,\n"]
    rows = exported_rows(exports(spark, (1, 1, lines)), "learners").orderBy("uuid").collect()
    assert [tuple(r)[2:7] for r in rows] == [(1, 'a "b", c\nd', None, "", "x"), (2, " e ", None, None, None)]


def test_changes_between_exports(spark):
    first = [learner(1), learner(2), learner(3), learner(3)]
    second = [learner(3), learner(4), learner(2, hours="5")]
    files = exports(spark, (1, 1, first), (2, 2, second), (3, 2, list(reversed(second))))
    found = {(r.exported_at, r.uuid): (r.change, r.changed_columns) for r in changes_between_exports(files).collect()}
    assert found == {(day(2), 1): ("removed", None), (day(2), 4): ("added", None), (day(2), 2): ("changed", ["time_spent_hrs"])}


def test_failed_runs_are_tried_again_and_unchanged_sources_are_skipped(spark, tmp_path):
    good, bad = [learner(1)], [learner(1, name="")]
    files = exports(spark, (1, 1, bad), (2, 1, good), (3, 1, good), (4, 4, bad), (5, 4, bad), (6, 6, good))
    files.write.parquet(f"{tmp_path}/source_exports.parquet")
    report = changed_source_refresh(spark, str(tmp_path), f"{tmp_path}/out").orderBy("exported_at").collect()
    assert [(r.action, r.published, r.null_cells, r.mark_after) for r in report] == [
        ("run", False, 1, None),
        ("run", True, 0, day(1)),
        ("skip", False, None, day(1)),
        ("run", False, 1, day(1)),
        ("run", False, 1, day(1)),
        ("run", True, 0, day(6)),
    ]
    published = spark.read.parquet(f"{tmp_path}/out/published/v=1").collect()
    assert sorted(r.exported_at for r in published) == [day(2), day(6)]


def test_copy_holds_the_newest_export_whole(spark, tmp_path):
    files = exports(spark, (1, 1, [learner(1), learner(2)]), (3, 3, [learner(2), learner(3, name="Bo")]), (2, 2, [learner(4)]))
    files.write.parquet(f"{tmp_path}/source_exports.parquet")
    copy = relational_source_copy(spark, str(tmp_path), f"{tmp_path}/copy")
    assert copy.columns[:3] == ["source_id", "uuid", "name"] and "exported_at" not in copy.columns
    assert sorted((r.source_id, r.uuid, r.name) for r in copy.collect()) == [(7, 2, "Ann"), (7, 3, "Bo")]


def test_lifecycles_follow_learners_through_absence_and_completion(spark, tmp_path):
    files = exports(
        spark,
        (1, 1, [learner(1), learner(2), learner(2, name="Bo"), learner(3, hours="20.0"), learner(4, hours="20.5")]),
        (2, 2, [learner(2), learner(3, hours="21"), learner("")]),
        (3, 3, [learner(1), learner(3)]),
        (4, 4, []),
    )
    other = files.where("exported_at = '2024-01-01'").selectExpr("file_id + 100 AS file_id", "8L AS source_id", *files.columns[2:])
    # the last export has no learners file, which is an empty table
    files.where("NOT (exported_at = '2024-01-04' AND table_name = 'learners')").unionAll(other).write.parquet(f"{tmp_path}/source_exports.parquet")
    rows = learner_lifecycle(spark, str(tmp_path)).collect()
    found = {r.uuid: tuple(r)[2:] for r in rows if r.source_id == 7}
    assert found == {
        1: (day(1), day(3), 2, None, day(4), "left"),
        2: (day(1), day(2), 2, None, day(3), "left"),
        3: (day(1), day(3), 3, day(2), day(4), "completed"),
        4: (day(1), day(1), 1, day(1), day(2), "completed"),
    }
    assert {r.uuid: (r.left_at, r.outcome) for r in rows if r.source_id == 8} == {1: (None, "active"), 2: (None, "active"), 3: (None, "active"), 4: (None, "completed")}
