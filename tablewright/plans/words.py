"""Word-game jobs: vocabulary from a text corpus and summaries of guess logs.

``word_corpus`` holds one line of text per row; ``guess_attempts`` one submitted guess per
row for many game sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ranking import with_global_positions
from tablewright.operators.wordgame import (
    corpus_tokens,
    counted_guesses,
    distribution,
    first_guess_values,
    latest_marks,
    outcomes,
    pick_by_hash,
    plain_words,
    score_guesses,
    validate_guesses,
    vocabulary,
    with_candidates,
    words_of_length,
)
from tablewright.session import reliable_checkpoint, run_folder
from tablewright.sources.files import write_lines
from tablewright.sources.tables import read_table


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return plain_words(corpus_tokens(read_table(spark, data_dir, "word_corpus")))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted_guesses(read_table(spark, data_dir, "guess_attempts"))


def ranked_vocabulary(words: DataFrame) -> DataFrame:
    """Distinct words with ``length`` and ``position``: 1-based rank by length, then word.

    The rank comes from a range-partitioned sort with per-partition offsets, never from a
    window over the whole vocabulary in one task.
    """
    vocab = vocabulary(words)
    ranked = with_global_positions(vocab, [F.col("length"), F.col("word")])
    return ranked.select("word", F.col("length").cast("int").alias("length"), F.col("_end").alias("position"))


def vocabulary_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the sorted vocabulary of plain ASCII-letter words and write it one word per line."""
    out = out_dir or run_folder(spark, "vocabulary_build")
    ranked = ranked_vocabulary(_words(spark, data_dir))
    write_lines(ranked, "word", [F.col("position")], f"{out}/words")
    return ranked


def five_letter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate secret words: five-letter vocabulary words, upper-cased."""
    return words_of_length(_words(spark, data_dir), 5)


def secret_pick(spark: SparkSession, data_dir: str, seed: str = "42") -> DataFrame:
    """One repeatable, uniformly chosen secret word for ``seed``."""
    return pick_by_hash(words_of_length(_words(spark, data_dir), 5), seed)


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each vocabulary word and the number of distinct lines holding it.

    Counting first per (word, line) reduces a very common word map-side before the second
    aggregation, instead of collecting its line ids in one buffer.
    """
    per_line = _words(spark, data_dir).groupBy("word", "line_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("word").agg(
        F.sum("_n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("lines")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact kept-token count and a HyperLogLog++ estimate (1% standard error) of distinct words."""
    return _words(spark, data_dir).agg(
        F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("word", rsd=0.01).alias("words")
    )


def validate_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct submitted guess with its place in the session and its status."""
    return validate_guesses(read_table(spark, data_dir, "guess_attempts")).select(
        "session_id", "seq", "attempt_no", "guess", "normalized", "status"
    )


def score_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every letter of every counted guess marked exact, present or absent."""
    return score_guesses(_counted(spark, data_dir))


def remaining_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each counted guess narrowed down the words that could still be the secret."""
    return with_candidates(_counted(spark, data_dir), words_of_length(_words(spark, data_dir), 5))


def opening_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate word ranked as a first guess by how many words would still fit after it."""
    words = reliable_checkpoint(words_of_length(_words(spark, data_dir), 5))
    ranked = with_global_positions(first_guess_values(words), [F.col("squares"), F.col("word")])
    return ranked.select("word", "patterns", "worst_left", (F.col("squares") / words.count()).alias("mean_left"), F.col("_end").alias("rank"))


def latest_letter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the last mark each letter received."""
    return latest_marks(score_guesses(_counted(spark, data_dir)))


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: counted and rejected guesses, whether it was won and in how many turns."""
    return outcomes(read_table(spark, data_dir, "guess_attempts"))


def guess_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions won in each number of turns, and lost, with their share."""
    return distribution(outcomes(read_table(spark, data_dir, "guess_attempts")))


# ---------------------------------------------------------------- result SQL (DuckDB dialect), used by the tests

# Kept tokens of the corpus, lower-cased. RE2's \pZ plus \s, \x0b and \x85 is the same
# separator set as Java's Unicode whitespace class used by the job.
_WORDS_CTE = r"""
tokens AS (SELECT line_id, unnest(string_split_regex(value, '[\s\pZ\x0b\x1c-\x1f\x85]+')) AS token FROM word_corpus),
words AS (SELECT line_id, lower(token) AS word FROM tokens WHERE regexp_full_match(token, '[A-Za-z]+'))
"""

# The ranked vocabulary.
VOCABULARY_SQL = "WITH " + _WORDS_CTE + """
SELECT word, CAST(length(word) AS INTEGER) AS length, row_number() OVER (ORDER BY length(word), word) AS position
FROM (SELECT DISTINCT word FROM words)
"""

# Five-letter words, upper-cased.
FIVE_LETTER_SQL = "WITH " + _WORDS_CTE + "SELECT DISTINCT upper(word) AS word FROM words WHERE length(word) = 5"

# The secret word for seed '42'.
SECRET_PICK_SQL = "WITH " + _WORDS_CTE + """,
five AS (SELECT DISTINCT upper(word) AS word FROM words WHERE length(word) = 5)
SELECT arg_min(word, md5('42' || word)) AS word FROM five
"""

# Occurrences and lines per word.
WORD_FREQUENCY_SQL = "WITH " + _WORDS_CTE + """
SELECT word, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM words GROUP BY word
"""

_VALIDATED_CTE = """
d AS (SELECT DISTINCT * FROM guess_attempts),
v AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY attempt_no, attempted_at, guess NULLS FIRST) AS seq,
             upper(guess) AS normalized FROM d),
v2 AS (SELECT *, coalesce(length(normalized) = 5, false) AS len_ok, regexp_full_match(normalized, '[A-Z]+') AS letters FROM v),
v3 AS (SELECT *, min(CASE WHEN len_ok AND letters THEN seq END) OVER (PARTITION BY session_id, normalized) AS first_valid FROM v2),
validated AS (SELECT session_id, seq, attempt_no, guess, normalized, secret,
  CASE WHEN NOT len_ok THEN 'length' WHEN letters AND seq > first_valid THEN 'repeat'
       WHEN NOT letters THEN 'non_letter' ELSE 'accepted' END AS status FROM v3),
t1 AS (SELECT *, upper(secret) AS sec,
  CASE WHEN status = 'accepted' THEN count(CASE WHEN status = 'accepted' THEN 1 END) OVER (
    PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS turn FROM validated),
t2 AS (SELECT *, min(CASE WHEN status = 'accepted' AND normalized = sec THEN turn END) OVER (PARTITION BY session_id) AS win,
  count(CASE WHEN status = 'accepted' THEN 1 END) OVER (PARTITION BY session_id) AS n_acc FROM t1),
t3 AS (SELECT *, CASE WHEN win <= 6 THEN win WHEN n_acc >= 6 THEN 6 END AS end_turn FROM t2),
turns AS (SELECT *, min(CASE WHEN turn = end_turn THEN seq END) OVER (PARTITION BY session_id) AS end_seq,
  CASE WHEN win <= 6 THEN win END AS win_turn,
  status = 'accepted' AND turn <= coalesce(end_turn, 6) AS counted FROM t3),
scores AS (SELECT session_id, CAST(turn AS INTEGER) AS turn, CAST(pos AS INTEGER) AS pos, substr(normalized, pos, 1) AS letter,
  CASE WHEN substr(normalized, pos, 1) = substr(sec, pos, 1) THEN 'exact'
       WHEN instr(sec, substr(normalized, pos, 1)) > 0 THEN 'present' ELSE 'absent' END AS mark
  FROM (SELECT *, unnest(range(1, 6)) AS pos FROM turns WHERE counted)),
outcomes AS (SELECT session_id, max(sec) AS secret, CAST(count(*) FILTER (WHERE counted) AS INTEGER) AS turns,
  count(*) FILTER (WHERE status <> 'accepted' AND (end_seq IS NULL OR seq < end_seq)) AS rejected,
  min(win_turn) IS NOT NULL AS won, CAST(min(win_turn) AS INTEGER) AS turns_to_win
  FROM turns GROUP BY session_id)
"""

# Status of each distinct submitted guess.
VALIDATE_SQL = "WITH " + _VALIDATED_CTE + "SELECT session_id, seq, attempt_no, guess, normalized, status FROM validated"
# Letter marks of counted guesses.
SCORE_SQL = "WITH " + _VALIDATED_CTE + "SELECT * FROM scores"
# Words that fit the marks of every turn so far, by trying each word as the secret.
REMAINING_SQL = "WITH " + _WORDS_CTE + "," + _VALIDATED_CTE + """,
five AS (SELECT DISTINCT upper(word) AS word FROM words WHERE length(word) = 5),
wanted AS (SELECT session_id, turn, string_agg(letter, '' ORDER BY pos) AS guess, string_agg(mark, ',' ORDER BY pos) AS marks
           FROM scores GROUP BY session_id, turn),
pairs AS (SELECT DISTINCT guess, marks FROM wanted),
fits AS (SELECT guess, marks, word FROM pairs, five WHERE marks = array_to_string([
  CASE WHEN guess[i] = word[i] THEN 'exact' WHEN contains(word, guess[i]) THEN 'present' ELSE 'absent' END FOR i IN range(1, 6)], ',')),
alive AS (SELECT w.session_id, w.turn, f.word FROM wanted w JOIN wanted e ON e.session_id = w.session_id AND e.turn <= w.turn
          JOIN fits f ON f.guess = e.guess AND f.marks = e.marks GROUP BY ALL HAVING count(*) = w.turn),
left_over AS (SELECT w.session_id, w.turn, w.guess, count(a.word) AS n FROM wanted w LEFT JOIN alive a USING (session_id, turn) GROUP BY ALL)
SELECT l.session_id, l.turn, l.guess,
       coalesce(lag(n) OVER (PARTITION BY l.session_id ORDER BY l.turn), (SELECT count(*) FROM five)) AS candidates_before,
       n AS candidates_after, t.sec IN (SELECT word FROM five) AS secret_listed
FROM left_over l JOIN turns t ON t.session_id = l.session_id AND t.turn = l.turn AND t.counted
"""
# Every word tried as the first guess against every word.
OPENING_SQL = "WITH " + _WORDS_CTE + """,
five AS (SELECT DISTINCT upper(word) AS word FROM words WHERE length(word) = 5),
marked AS (SELECT g.word, [CASE WHEN g.word[i] = s.word[i] THEN 2 WHEN contains(s.word, g.word[i]) THEN 1 ELSE 0 END FOR i IN range(1, 6)] AS marks
           FROM five g, five s),
alike AS (SELECT word, marks, count(*) AS n FROM marked GROUP BY word, marks),
guesses AS (SELECT word, count(*) AS patterns, max(n) AS worst_left, sum(n * n) AS squares, sum(n) AS total FROM alike GROUP BY word)
SELECT word, patterns, worst_left, squares / total AS mean_left, row_number() OVER (ORDER BY squares, word) AS rank FROM guesses
"""
# Last mark per session and letter.
LETTER_STATE_SQL = "WITH " + _VALIDATED_CTE + """
SELECT session_id, letter, arg_max(mark, turn * 100 + pos) AS mark FROM scores GROUP BY session_id, letter
"""
# Per-session outcome.
OUTCOMES_SQL = "WITH " + _VALIDATED_CTE + "SELECT * FROM outcomes"
# Sessions won per number of turns.
DISTRIBUTION_SQL = "WITH " + _VALIDATED_CTE + """
SELECT turns_to_win, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share FROM outcomes GROUP BY turns_to_win
"""
