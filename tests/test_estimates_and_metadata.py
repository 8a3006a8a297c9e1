"""Jobs whose output SQL cannot state exactly: estimates within their error, and metadata."""

from __future__ import annotations

from tablewright.plans import game_logs, ingest, subscribers, words


def test_distinct_players_within_five_percent(spark, sf_dir, duck):
    got = {(r["seasonId"], r["teamAbbrev"]): (r["players"], r["rows"]) for r in game_logs.approx_distinct_players(spark, sf_dir).collect()}
    exact = duck.execute(
        """SELECT seasonId, teamAbbrev, count(DISTINCT playerId), count(*) FROM
           (SELECT seasonId, teamAbbrev, playerId FROM skater_logs UNION ALL SELECT seasonId, teamAbbrev, playerId FROM goalie_logs)
           GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for season, team, players, rows in exact:
        est, n = got[(season, team)]
        assert n == rows
        assert abs(est - players) <= 0.05 * players


def test_vocabulary_size_estimate(spark, sf_dir, duck):
    row = words.approx_vocabulary_size(spark, sf_dir).collect()[0]
    exact = duck.execute(
        "WITH " + words._WORDS_CTE + " SELECT count(*), count(DISTINCT word) FROM words"
    ).fetchall()[0]
    assert row["tokens"] == exact[0]
    assert abs(row["words"] - exact[1]) <= 0.05 * exact[1]


def test_quartile_estimates_are_within_the_rank_error(spark, sf_dir):
    facts = game_logs.skater_facts(spark, sf_dir)
    summary = {r["column_name"]: r for r in game_logs.skater_measure_summary(spark, sf_dir).collect()}
    for column in ["goals", "assists", "points", "shots", "toiInSeconds", "pim"]:
        values = sorted(r[0] for r in facts.select(column).collect() if r[0] is not None)
        n = len(values)
        s = summary[column]
        assert s["n"] == n and s["min"] == values[0] and s["max"] == values[-1]
        for q, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            v = s[q]
            # ranks the value occupies among the sorted values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (column, q, v)


def test_schema_evolution_adds_missing_columns_at_the_end(spark, sf_dir):
    rows = ingest.schema_evolution(spark, sf_dir).orderBy("position").collect()
    names = [r["column_name"] for r in rows]
    assert names[-2:] == ["otGoals", "shifts"]
    assert [r["added"] for r in rows] == [False] * (len(rows) - 2) + [True, True]
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["gameDate"] == "date" and types["toiInSeconds"] == "bigint" and types["fetched_at"] == "timestamp_ntz"
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_column_info_and_export_types(spark, sf_dir, duck):
    info = {r["column_name"]: r for r in subscribers.subscriber_column_info(spark, sf_dir).collect()}
    counts = duck.execute("SELECT count(*), count(dob), count(contact_info) FROM subscribers").fetchall()[0]
    assert info["uuid"]["data_type"] == "bigint" and info["dob"]["data_type"] == "string"
    assert info["dob"]["non_null"] == counts[1] and info["contact_info"]["non_null"] == counts[2]
    assert {r["rows"] for r in info.values()} == {counts[0]}
    assert [info[c]["position"] for c in ["uuid", "name", "time_spent_hrs"]] == [1, 2, 9]
    export = {r["column_name"]: r["export_type"] for r in game_logs.export_type_map(spark, sf_dir).collect()}
    assert export["savePctg"] == "FLOAT" and export["gameDate"] == "DATETIME"
    assert export["decision"] == "STRING" and export["shotsAgainst"] == "INT64"


def test_catalog_lists_both_namespaces(spark, sf_dir):
    rows = ingest.catalog_listing(spark, sf_dir).collect()
    tables = {(r["namespace"], r["table_name"]) for r in rows}
    assert ("stats", "skater_logs") in tables and ("subscriber", "subscribers") in tables
    cols = [r["column_name"] for r in rows if r["table_name"] == "job_roles"]
    assert cols == ["job_id", "job_category", "avg_salary"]
