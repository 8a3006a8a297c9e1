"""Each job against SQL that states its result, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, rows_of_duck, rows_of_spark
from tablewright.plans import game_logs, ingest, leaderboards, requests, rosters, runs, subscribers, totals_history, words
from tablewright.streaming import attempt_outcomes, game_log_upsert, run_log_audit

CASES = [
    ("subscriber_wide_table", subscribers.subscriber_wide_table, subscribers.WIDE_TABLE_SQL),
    ("contact_info_fields", subscribers.contact_info_fields, subscribers.CONTACT_FIELDS_SQL),
    ("subscriber_duplicate_report", subscribers.subscriber_duplicate_report, subscribers.DUPLICATE_REPORT_SQL),
    ("identity_duplicates", subscribers.identity_duplicates, subscribers.IDENTITY_DUPLICATES_SQL),
    ("subscriber_null_profile", subscribers.subscriber_null_profile, subscribers.NULL_PROFILE_SQL),
    ("subscriber_numeric_summary", subscribers.subscriber_numeric_summary, subscribers.NUMERIC_SUMMARY_SQL),
    ("join_row_check", subscribers.join_row_check, subscribers.JOIN_ROW_CHECK_SQL),
    ("no_null_check", subscribers.no_null_check, subscribers.NO_NULL_CHECK_SQL),
    ("missing_path_learners", subscribers.missing_path_learners, subscribers.MISSING_PATH_SQL),
    ("path_completion_summary", subscribers.path_completion_summary, subscribers.PATH_COMPLETION_SQL),
    ("subscriber_csv_export", subscribers.subscriber_csv_export, subscribers.WIDE_TABLE_SQL),
    ("subscriber_refresh", subscribers.subscriber_refresh, subscribers.REFRESH_REPORT_SQL),
    ("team_records", rosters.team_records, rosters.TEAM_RECORDS_SQL),
    ("roster_players", rosters.roster_players, rosters.ROSTER_PLAYERS_SQL),
    ("roster_parse_errors", rosters.roster_parse_errors, rosters.ROSTER_ERRORS_SQL),
    ("player_dimension", rosters.player_dimension, rosters.PLAYER_DIMENSION_SQL),
    ("player_history", rosters.player_history, rosters.PLAYER_HISTORY_SQL),
    ("game_log_refetch_list", requests.game_log_refetch_list, requests.REFETCH_LIST_SQL),
    ("tallest_players", rosters.tallest_players, rosters.TALLEST_SQL),
    ("oldest_goalie_by_country", rosters.oldest_goalie_by_country, rosters.OLDEST_GOALIES_SQL),
    ("position_codes", rosters.position_codes, rosters.POSITION_CODES_SQL),
    ("split_by_position", rosters.split_by_position, rosters.SPLIT_BY_POSITION_SQL),
    ("traded_players", rosters.traded_players, rosters.TRADED_PLAYERS_SQL),
    ("skater_game_facts", game_logs.skater_game_facts, game_logs.SKATER_FACTS_SQL),
    ("goalie_game_facts", game_logs.goalie_game_facts, game_logs.GOALIE_FACTS_SQL),
    ("game_log_quarantine", game_logs.game_log_quarantine, game_logs.QUARANTINE_SQL),
    ("toi_seconds", game_logs.toi_seconds, game_logs.TOI_SECONDS_SQL),
    ("latest_game_records", game_logs.latest_game_records, game_logs.LATEST_RECORDS_SQL),
    ("combined_game_logs", game_logs.combined_game_logs, game_logs.COMBINED_SQL),
    ("season_totals_history", totals_history.season_totals_history, totals_history.TOTALS_HISTORY_SQL),
    ("season_date_bounds", game_logs.season_date_bounds, game_logs.SEASON_BOUNDS_SQL),
    ("team_season_totals", game_logs.team_season_totals, game_logs.TEAM_TOTALS_SQL),
    ("recent_form", game_logs.recent_form, game_logs.RECENT_FORM_SQL),
    ("game_log_key_check", game_logs.game_log_key_check, game_logs.KEY_CHECK_SQL),
    ("top_scorers", leaderboards.top_scorers, leaderboards.TOP_SCORERS_SQL),
    ("goalie_season_totals", leaderboards.goalie_season_totals, leaderboards.GOALIE_TOTALS_SQL),
    ("min_games_threshold", leaderboards.min_games_threshold, leaderboards.THRESHOLD_SQL),
    ("qualified_save_leaders", leaderboards.qualified_save_leaders, leaderboards.SAVE_LEADERS_SQL),
    ("rolling_save_pct", leaderboards.rolling_save_pct, leaderboards.ROLLING_SAVE_SQL),
    ("daily_goalie_calendar", leaderboards.daily_goalie_calendar, leaderboards.DAILY_CALENDAR_SQL),
    ("leader_rolling_trend", leaderboards.leader_rolling_trend, leaderboards.LEADER_TREND_SQL),
    ("goalie_decision_record", leaderboards.goalie_decision_record, leaderboards.DECISION_RECORD_SQL),
    ("skater_rolling_points", leaderboards.skater_rolling_points, leaderboards.SKATER_ROLLING_POINTS_SQL),
    ("merge_upsert_batch", ingest.merge_upsert_batch, ingest.MERGE_BATCH_SQL),
    ("staging_retention", ingest.staging_retention, ingest.RETENTION_SQL),
    ("ingest_load_report", ingest.ingest_load_report, ingest.LOAD_REPORT_SQL),
    ("declared_tables_load", ingest.declared_tables_load, ingest.DECLARED_TABLES_SQL),
    ("vocabulary_build", words.vocabulary_build, words.VOCABULARY_SQL),
    ("five_letter_words", words.five_letter_words, words.FIVE_LETTER_SQL),
    ("secret_pick", words.secret_pick, words.SECRET_PICK_SQL),
    ("word_frequency", words.word_frequency, words.WORD_FREQUENCY_SQL),
    ("validate_attempts", words.validate_attempts, words.VALIDATE_SQL),
    ("score_attempts", words.score_attempts, words.SCORE_SQL),
    ("opening_words", words.opening_words, words.OPENING_SQL),
    ("remaining_candidates", words.remaining_candidates, words.REMAINING_SQL),
    ("latest_letter_state", words.latest_letter_state, words.LETTER_STATE_SQL),
    ("session_outcomes", words.session_outcomes, words.OUTCOMES_SQL),
    ("guess_distribution", words.guess_distribution, words.DISTRIBUTION_SQL),
    ("run_log_audit", runs.run_log_audit, runs.RUN_AUDIT_SQL),
    ("publish_gate", runs.publish_gate, runs.PUBLISH_GATE_SQL),
    ("refresh_decisions", runs.refresh_decisions, runs.REFRESH_DECISIONS_SQL),
    ("run_log_stream_audit", run_log_audit.run_log_stream_audit, runs.RUN_AUDIT_SQL),
    ("attempt_stream_outcomes", attempt_outcomes.attempt_stream_outcomes, words.OUTCOMES_SQL),
    ("game_log_stream_upsert", game_log_upsert.game_log_stream_upsert, game_logs.LATEST_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_result_sql(spark, sf_dir, duck, name, job, sql):
    actual = rows_of_spark(job(spark, sf_dir))
    expected = rows_of_duck(duck, sql)
    assert_same_rows(actual, expected, name)


SLOW = {"merge_upsert_batch", "staging_retention", "game_log_stream_upsert"}
ODD_CASES = [c for c in CASES if c[0] not in SLOW]


@pytest.fixture(scope="session")
def odd_duck(data_root):
    import os

    import duckdb

    from helpers import PROJECT_TABLES

    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, 'odd', t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_job_matches_result_sql_on_odd_rows(spark, data_root, odd_duck, name, job, sql):
    """The same comparison over a small copy of the tables with NULLs, repeats and repeated keys."""
    import os

    actual = rows_of_spark(job(spark, os.path.join(data_root, "odd")))
    expected = rows_of_duck(odd_duck, sql)
    assert_same_rows(actual, expected, name)
