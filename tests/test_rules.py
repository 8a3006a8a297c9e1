"""Rules of each operator on small rows built here, including odd ones (NULLs, repeats, ties)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from tablewright.functions.json import json_object_fields, json_object_status, unwrap_localized
from tablewright.functions.parse import duration_seconds, iso_date, text_to_long
from tablewright.operators.clean import exceeds_flag
from tablewright.operators.profile import duplicate_summary, exact_quantiles
from tablewright.operators.ranking import with_global_positions
from tablewright.operators.relational import latest_per_key, rows_at_extreme
from tablewright.operators.runlog import audit_runs, parse_log_lines, refresh_decisions_of
from tablewright.operators.timeseries import interpolate_inside, rolling_mean, running_max_before
from tablewright.operators.wordgame import (
    corpus_tokens,
    counted_guesses,
    latest_marks,
    outcomes,
    plain_words,
    score_guesses,
    validate_guesses,
)
from tablewright.plans.game_logs import export_type_of
from tablewright.plans.leaderboards import games_thresholds
from tablewright.plans.rosters import player_groups
from tablewright.plans.subscribers import build_wide_table


def test_completion_flag_is_strict_and_missing_is_false(spark):
    df = spark.createDataFrame([(20.0, 20), (20.5, 20), (3.0, 0), (None, 0)], "s double, r bigint")
    got = [r[0] for r in df.select(exceeds_flag("s", "r")).collect()]
    assert got == [False, True, True, False]


def test_numbers_in_text_truncate_and_reject_non_numbers(spark):
    df = spark.createDataFrame([("7.0",), ("7.9",), ("-7.9",), (" 12 ",), (None,)], "t string")
    assert [r[0] for r in df.select(text_to_long("t")).collect()] == [7, 7, -7, 12, None]
    bad = spark.createDataFrame([("x",)], "t string")
    assert bad.select(text_to_long("t", strict=False)).collect()[0][0] is None
    with pytest.raises(Exception):
        bad.select(text_to_long("t")).collect()


def test_wide_table_fills_before_joining_and_keeps_dimension_repeats(spark):
    # made-up learners for the test
    learners = spark.createDataFrame(
        [
            (1, "A", "2000-01-01", "F", '{"mailing_address": "x", "email": "a@e"}', None, "1.0", "7.0", "8.0"),
            (1, "A", "2000-01-01", "F", '{"mailing_address": "x", "email": "a@e"}', None, "1.0", "7.0", "8.0"),
            (2, "B", None, "M", "{'email': 'b@e'}", "5.9", None, None, None),
        ],
        "uuid bigint, name string, dob string, sex string, contact_info string, job_id string, "
        "num_course_taken string, current_career_path_id string, time_spent_hrs string",
    )
    paths = spark.createDataFrame([(7, "p7", 8), (7, "p7", 8), (0, "none", 0)], "career_path_id bigint, career_path_name string, hours_to_complete bigint")
    jobs = spark.createDataFrame([(0, "zero", 1), (5, "five", 2), (5, "five bis", 3)], "job_id bigint, job_category string, avg_salary bigint")
    rows = sorted(rows_of_spark(build_wide_table(learners, paths, jobs)), key=lambda r: (r[0], r[12]))
    assert rows == [
        (1, "A", "2000-01-01", "F", "x", "a@e", 0, 1, 7, 8.0, "p7", 8, "zero", 1, False),
        (2, "B", None, "M", None, None, 5, 0, 0, 0.0, "none", 0, "five", 2, False),
        (2, "B", None, "M", None, None, 5, 0, 0, 0.0, "none", 0, "five bis", 3, False),
    ]


def test_duplicate_count_counts_surplus_copies(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a bigint, b string")
    assert duplicate_summary(df).collect()[0].asDict() == {"rows": 4, "distinct_rows": 2, "surplus_copies": 2}


def test_contact_json_status_and_fields(spark):
    texts = ['{"email":"a"}', "{}", "{bad", "[1]", "{'email':'a'}", None, "", "   ", '{"email": " A "}']
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    fields = json_object_fields("c", ["email"])
    got = [(r[0], r[1]) for r in df.select(fields["email"], json_object_status("c")).collect()]
    assert got == [
        ("a", "ok"),
        (None, "ok"),
        (None, "malformed"),
        (None, "not_object"),
        (None, "malformed"),
        (None, "missing"),
        (None, "missing"),
        (None, "missing"),
        (" A ", "ok"),
    ]


def test_unwrap_localized_names(spark):
    df = spark.createDataFrame([('{"n": {"default": "A"}}',), ('{"n": {"fr": "B"}}',), ('{"n": "C"}',), ('{"n": 5}',), ("{}",)], "j string")
    got = [r[0] for r in df.select(unwrap_localized(F.try_parse_json("j"), "$.n")).collect()]
    assert got == ["A", None, "C", None, None]


def test_position_split_is_null_safe(spark):
    dim = spark.createDataFrame([(1, "G"), (2, "C"), (3, None), (4, "g")], "id bigint, positionCode string")
    got = {r["id"]: r["player_group"] for r in player_groups(dim).collect()}
    assert got == {1: "goalie", 2: "skater", 3: "skater", 4: "skater"}


def test_threshold_rounds_half_to_even(spark):
    # 30 appearances per team on average: 30 * 0.35 = 10.5 -> 10
    games = spark.createDataFrame(
        [(1, 2, p, g) for p, n in [(10, 30), (11, 30)] for g in range(n)],
        "seasonId bigint, gameTypeId bigint, playerId bigint, gameId bigint",
    )
    players = spark.createDataFrame([(10, "AAA"), (11, "BBB")], "id bigint, currentTeam string")
    row = games_thresholds(games, players, share=0.35).collect()[0]
    assert row["mean_rows_per_team"] == 30.0 and row["threshold"] == 10


def test_rolling_mean_skips_nulls_but_keeps_their_place(spark):
    ratios = [1.0, None, 0.5, 0.5, 1.0, 0.0]
    df = spark.createDataFrame([(1, i, r) for i, r in enumerate(ratios)], "p bigint, i bigint, ratio double")
    got = [r["rolling"] for r in rolling_mean(df, ["p"], ["i"], "ratio").orderBy("i").collect()]
    assert got == pytest.approx([1.0, 1.0, 0.75, 2 / 3, 0.75, 0.5])


def test_interpolation_fills_only_inside(spark):
    base = dt.date(2024, 1, 1)
    vals = {2: 1.0, 5: 4.0}
    df = spark.createDataFrame(
        [(1, base + dt.timedelta(days=d - 1), vals.get(d)) for d in range(1, 7)], "p bigint, day date, v double"
    )
    got = [r["v"] for r in interpolate_inside(df, ["p"], "day", "v").orderBy("day").collect()]
    assert got == [None, 1.0, 2.0, 3.0, 4.0, None]


def test_durations_and_dates(spark):
    toi = ["18:30", "65:00", "1:02:03", "90", "x:10", "12:3a", "1:02:03:04", "", None]
    df = spark.createDataFrame([(t,) for t in toi], "t string")
    assert [r[0] for r in df.select(duration_seconds("t")).collect()] == [1110, 3900, 3723, None, None, None, None, None, None]
    dates = ["2021-3-7", "2024-02-30", "TBD", "", None, "2020-02-29", "20-1-1"]
    df = spark.createDataFrame([(t,) for t in dates], "t string")
    got = [r[0] for r in df.select(iso_date("t")).collect()]
    assert got == [dt.date(2021, 3, 7), None, None, None, None, dt.date(2020, 2, 29), None]


def test_latest_record_per_key_drops_conflicts(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (1, 1, t1), (1, 2, t2), (1, 2, t2),  # later fetch wins, repeats collapse
        (2, 5, t2), (2, 6, t2),  # two different rows at the latest time: conflict
        (3, None, t1),
        (4, None, t2), (4, None, t2), (4, 9, t1),  # copies with a NULL field still collapse
        (5, 1, None), (5, 2, t1),  # a row without a fetch time is never the newest
        (6, 1, None),
    ]
    df = spark.createDataFrame(rows, "k bigint, v bigint, fetched_at timestamp_ntz")
    got = sorted(rows_of_spark(latest_per_key(df, ["k"])))
    assert got == [(1, 2, t2), (3, None, t1), (4, None, t2), (5, 2, t1)]


def test_latest_record_order_ignores_the_session_time_zone(spark):
    # 02:30 does not exist in New York on 2024-03-10; wall-clock order must still hold
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, "a", dt.datetime(2024, 3, 10, 2, 30)), (1, "b", dt.datetime(2024, 3, 10, 3, 30))]
        df = spark.createDataFrame(rows, "k bigint, v string, fetched_at timestamp_ntz")
        assert [r["v"] for r in latest_per_key(df, ["k"]).collect()] == ["b"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rows_at_extreme_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1, 190), (2, 190), (3, None), (4, 180)], "id bigint, h bigint")
    assert sorted(r["id"] for r in rows_at_extreme(df, "h").collect()) == [1, 2]


def test_tokens_split_on_unicode_whitespace_and_keep_ascii_words(spark):
    line = "The the cat, a café Dog x1 Zed yo　ok\x1cfs end\n"
    df = spark.createDataFrame([(1, line), (2, "")], "line_id bigint, value string")
    words = sorted({r["word"] for r in plain_words(corpus_tokens(df)).collect()})
    assert words == ["a", "dog", "end", "fs", "ok", "the", "yo", "zed"]


def _attempts(spark, rows):
    return spark.createDataFrame(
        [(s, n, g, sec, dt.datetime(2024, 1, 1, 0, 0, n)) for s, n, g, sec in rows],
        "session_id bigint, attempt_no bigint, guess string, secret string, attempted_at timestamp_ntz",
    )


def test_scoring_ignores_letter_counts(spark):
    turns = counted_guesses(_attempts(spark, [(1, 1, "ALLEE", "APPLE")]))
    marks = [r["mark"] for r in score_guesses(turns).orderBy("pos").collect()]
    assert marks == ["exact", "present", "present", "present", "exact"]


def test_later_worse_mark_overwrites(spark):
    turns = counted_guesses(_attempts(spark, [(1, 1, "ANGRY", "APPLE"), (1, 2, "CRANK", "APPLE")]))
    state = {r["letter"]: r["mark"] for r in latest_marks(score_guesses(turns)).collect()}
    assert state["A"] == "present"


@pytest.mark.parametrize("block", [2, 100_000])
def test_validation_order_of_rules_and_outcome(spark, block):
    rows = [
        (1, 1, "abc", "CRANE"),  # length
        (1, 2, "sl4te", "CRANE"),  # non_letter
        (1, 3, "slate", "CRANE"),  # accepted, turn 1
        (1, 4, "SLATE", "CRANE"),  # repeat of an accepted guess
        (1, 5, "sl4te", "CRANE"),  # non_letter again: it was never accepted
        (1, 6, "crane", "crane"),  # accepted, turn 2, wins
        (1, 7, "zzzzz", "CRANE"),  # after the game: not counted
        (1, 7, "zzzzz", "CRANE"),  # an exact repeat counts once
        (2, 1, None, "ABCDE"),  # length
    ]
    validated = validate_guesses(_attempts(spark, rows), block)
    status = [(r["seq"], r["status"]) for r in validated.where("session_id = 1").orderBy("seq").collect()]
    assert status == [(1, "length"), (2, "non_letter"), (3, "accepted"), (4, "repeat"), (5, "non_letter"), (6, "accepted"), (7, "accepted")]
    out = {r["session_id"]: r.asDict() for r in outcomes(_attempts(spark, rows)).collect()}
    assert out[1] == {"session_id": 1, "secret": "CRANE", "turns": 2, "rejected": 4, "won": True, "turns_to_win": 2}
    assert out[2] == {"session_id": 2, "secret": "ABCDE", "turns": 0, "rejected": 1, "won": False, "turns_to_win": None}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(4.0,), (2.0,), (3.0,), (1.0,), (None,)], "x double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}


def test_global_positions_match_a_plain_row_number(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50), f"w{rnd.randint(0, 10**6)}") for _ in range(3000)]
    df = spark.createDataFrame(rows, "length bigint, word string").distinct()
    got = sorted((r["length"], r["word"], r["_end"]) for r in with_global_positions(df, ["length", "word"], partitions=7).collect())
    expected = [(length, word, i + 1) for i, (length, word) in enumerate(sorted(set(rows)))]
    assert got == expected


def test_export_types():
    assert export_type_of("bigint") == "INT64"
    assert export_type_of("double") == "FLOAT"
    assert export_type_of("date") == "DATETIME"
    assert export_type_of("timestamp_ntz") == "DATETIME"
    assert export_type_of("boolean") == "STRING"


def test_run_log_audit_distinguishes_run_numbers(spark):
    # made-up log lines for the test
    lines = [
        "01/02/2024 10:00:00 - INFO - Version 2: Connected to the database",
        "01/02/2024 10:00:01 - INFO - Version 27: Exporting file to x.csv",
        "01/02/2024 10:00:02 - ERROR - Version 27: something failed",
        "01/02/2024 10:00:03 - INFO - last_modified_time.txt has been updated",
        "not a log line",
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, value string")
    got = {r["run_id"]: (r["lines"], r["errors"], r["status"]) for r in audit_runs(parse_log_lines(df)).collect()}
    assert got == {2: (1, 0, "ok"), 27: (2, 1, "failed"), None: (2, 0, "ok")}


def _simulate_refresh(rows):
    """Step through the polls one at a time, as the refresh job would."""
    marks, out = {}, {}
    for check_id, source_id, _, modified, ok in sorted(rows):
        mark = marks.get(source_id)
        if modified is None:
            action = "missing"
        elif mark is None or modified > mark:
            action = "run"
        else:
            action = "skip"
        published = action == "run" and ok
        if published:
            marks[source_id] = modified
        out[check_id] = (action, published, marks.get(source_id))
    return out


def test_refresh_decisions_match_a_step_by_step_run(spark):
    import random

    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for check_id in range(400):
        source = rnd.choice([0, 0, 0, 1, 2])  # source 0 is the busy one
        modified = None if rnd.random() < 0.1 else base + dt.timedelta(hours=rnd.randint(0, 60))
        rows.append((check_id, source, base, modified, rnd.random() < 0.8))
    df = spark.createDataFrame(rows, "check_id bigint, source_id bigint, checked_at timestamp_ntz, source_modified timestamp_ntz, publish_ok boolean")
    got = {r["check_id"]: (r["action"], r["published"], r["mark_after"]) for r in refresh_decisions_of(df, block_size=16).collect()}
    assert got == _simulate_refresh(rows)


def test_refresh_rules_by_hand(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, 0, t1, t1, True), (2, 0, t1, t1, True), (3, 0, t1, t2, False), (4, 0, t1, t2, True), (5, 0, t1, None, True)]
    df = spark.createDataFrame(rows, "check_id bigint, source_id bigint, checked_at timestamp_ntz, source_modified timestamp_ntz, publish_ok boolean")
    got = [r["action"] for r in refresh_decisions_of(df).orderBy("check_id").collect()]
    assert got == ["run", "skip", "run", "run", "missing"]


def test_running_max_before_matches_a_plain_window(spark):
    import random

    from pyspark.sql import Window

    rnd = random.Random(5)
    rows = [(i, rnd.choice([0, 0, 1]), rnd.choice([None, rnd.randint(0, 1000)])) for i in range(500)]
    df = spark.createDataFrame(rows, "o bigint, k bigint, v bigint")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    expected = rows_of_spark(df.withColumn("m", F.max("v").over(w)))
    got = rows_of_spark(running_max_before(df, ["k"], "o", F.col("v"), "m", block_size=13))
    assert_same_rows(got, expected, "running max")


def test_head_tail_and_first_present(spark):
    from tablewright.operators.relational import first_present, head_rows, tail_rows

    df = spark.createDataFrame([(1, 1, None), (1, 2, "b"), (1, 3, "c"), (2, 1, None)], "k bigint, o bigint, v string")
    assert [r["o"] for r in head_rows(df, [F.col("o"), F.col("k")], 2).collect()] == [1, 1]
    assert [r["o"] for r in tail_rows(df, [F.col("o")], 1).collect()] == [3]
    got = {r["k"]: r["v"] for r in first_present(df, ["k"], "v", "o").collect()}
    assert got == {1: "b", 2: None}


def test_block_size_does_not_change_real_sessions(spark, sf_dir):
    attempts = spark.read.parquet(f"{sf_dir}/guess_attempts.parquet")
    whole = validate_guesses(attempts)
    in_blocks = validate_guesses(attempts, 2)
    assert_same_rows(rows_of_spark(in_blocks), rows_of_spark(whole), "numbering in blocks")


def test_roster_documents_flatten_and_pick_the_current_entry(spark):
    from tablewright.plans.rosters import current_players, roster_entries, roster_errors

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    # made-up roster documents for the test
    docs = [
        (1, "AAA", 2024, t1, '{"forwards": [{"id": 7, "firstName": {"default": "Al", "cs": "Ál"}, "lastName": "Bo", "heightInCentimeters": 180}], "goalies": null}'),
        (2, "BBB", 2024, t2, '{"defensemen": [{"id": 7, "firstName": {"cs": "X"}, "lastName": {"default": "Co"}}], "goalies": [{"id": 7, "lastName": {"default": "Do"}, "sweaterNumber": 30}, {"id": null}]}'),
        (3, "CCC", 2024, t2, '{"forwards": [{"id": 8, "firstName": 5}]}'),
        (4, "DDD", 2024, t2, '{"forwards": [{"id": 9'),
        (5, "EEE", 2024, t2, "[1, 2]"),
        (6, "FFF", 2024, t2, None),
    ]
    df = spark.createDataFrame(docs, "fetch_id bigint, team_abbr string, season_id bigint, fetched_at timestamp_ntz, payload string")
    entries = roster_entries(df, keep_order=True)
    got = sorted(
        ((r["fetch_id"], r["id"], r["firstName"], r["lastName"]) for r in entries.collect()),
        key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[3] or ""),
    )
    assert got == [(1, 7, "Al", "Bo"), (2, None, None, None), (2, 7, None, "Co"), (2, 7, None, "Do"), (3, 8, None, None)]
    current = {r["id"]: r for r in current_players(entries).collect()}
    # fetch 2 is the latest and lists player 7 twice: the later entry (goalies) wins wholly
    assert current[7]["lastName"] == "Do" and current[7]["sweaterNumber"] == 30 and current[7]["firstName"] is None
    assert current[7]["currentTeam"] == "BBB" and current[7]["heightInCentimeters"] is None
    assert set(current) == {7, 8}
    errors = {r["fetch_id"]: r["error"] for r in roster_errors(df).collect()}
    assert errors == {4: "malformed", 5: "not_object", 6: "missing"}


def test_word_game_jobs_scan_the_guesses_few_times(spark, sf_dir):
    from tablewright.plans import words

    for job in (words.validate_attempts, words.score_attempts, words.latest_letter_state, words.session_outcomes, words.guess_distribution):
        plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [session_id") <= 2, job.__name__


def test_candidates_do_not_depend_on_the_blocks(spark, monkeypatch):
    from tablewright.operators import wordgame

    listed = ["APPLE", "ANGLE", "CRANE", "AMPLE", "MAPLE", "SLATE", "PLATE"]
    words = spark.createDataFrame([(w,) for w in listed], "word string")
    guesses = [(1, 1, "ANGLE", "APPLE"), (1, 2, "APPLE", "APPLE"), (2, 1, "zzzzz", "QUEUE"), (3, 1, "SLATE", "plate"), (3, 2, "crane", "PLATE")]
    marks = lambda guess, secret: ["=" if a == b else "+" if a in secret else "-" for a, b in zip(guess, secret)]
    expected = []
    for s, turn, _, secret in guesses:
        so_far = [g.upper() for t, n, g, _ in guesses if t == s and n <= turn]
        fits = [[w for w in listed if all(marks(g, w) == marks(g, secret.upper()) for g in so_far[:n])] for n in (turn - 1, turn)]
        expected.append((s, turn, so_far[-1], len(fits[0]), len(fits[1]), secret.upper() in listed))
    for size in (2, 1000):
        monkeypatch.setattr(wordgame, "BLOCK_WORDS", size)
        monkeypatch.setattr(wordgame, "BLOCK_STATES", size)
        found = wordgame.with_candidates(counted_guesses(_attempts(spark, guesses)), words)
        assert sorted(tuple(r) for r in found.collect()) == expected
