"""Text that only looks like a value is not read as one."""

import pytest

from tablewright.functions.json import json_object_status
from tablewright.functions.parse import duration_seconds, iso_date, text_to_double, text_to_long
from tablewright.operators.wordgame import validate_guesses


def _each(spark, texts, column):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(column).collect()]


def test_text_after_json_makes_it_malformed(spark):
    texts = ['{"email":"a"}', ' {"email":"a"}\n', '{"email":"a"} trailing', '{"email":"a"}}', '{"a":1},{"b":2}', '{"a":1},"v":2', "[1]", "1,2"]
    assert _each(spark, texts, json_object_status("t")) == ["ok", "ok", *["malformed"] * 4, "not_object", "malformed"]


def test_durations_are_whole_and_fit(spark):
    texts = ["18:30", "1:00:05", "999999999999999999:10", "9999999999999999999999:10", "18:30\n", "x:10", "1:2:3:4"]
    assert _each(spark, texts, duration_seconds("t")) == [1110, 3605, None, None, None, None, None]


def test_dates_end_with_the_text(spark):
    assert [d is None for d in _each(spark, ["2024-1-2", "2024-1-2\n"], iso_date("t"))] == [False, True]


def test_numbers_keep_their_digits(spark):
    texts = ["7.0", " 12 ", "-7.9", "9007199254740993", "1e3", ".5", None]
    assert _each(spark, texts, text_to_long("t")) == [7, 12, -7, 9007199254740993, 1000, 0, None]
    assert _each(spark, ["7d", "0x1p3", "NaN", "1.5"], text_to_double("t", strict=False)) == [None, None, None, 1.5]


@pytest.mark.parametrize("text", ["7d", "0x1p3", "Infinity", "7\n"])
def test_other_text_fails_the_job(spark, text):
    with pytest.raises(Exception, match="non-numeric"):
        _each(spark, [text], text_to_long("t"))


def test_guess_with_a_line_feed_is_no_word(spark):
    row = [(1, 1, "ABCD\n", "ABCDE", None)]
    attempts = spark.createDataFrame(row, "session_id bigint, attempt_no bigint, guess string, secret string, attempted_at timestamp_ntz")
    assert validate_guesses(attempts).first().status == "non_letter"
