"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

PROJECT_TABLES = [
    "subscribers",
    "career_paths",
    "job_roles",
    "team_feed",
    "roster_docs",
    "skater_logs",
    "goalie_logs",
    "word_corpus",
    "guess_attempts",
    "run_log_lines",
    "source_checks",
    "source_exports",
    "game_log_payloads",
]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, label: str = ""):
    """Multiset equality of row tuples, with a short diff on failure."""
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}"
        )


def spark_rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
