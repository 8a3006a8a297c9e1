"""Word-game operators: corpus tokens, vocabulary, and the rules applied to guess logs.

The game's rules are applied to a table of submitted guesses covering many sessions. A guess
is accepted where its word first occurs in a session, so accepted guesses are one aggregation,
and only the first six of a session can count. Places are numbered in two levels, within
blocks of a session and then across its blocks, so no session ever has to fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.clean import drop_exact_duplicates
from tablewright.session import reliable_checkpoint

# Runs of Unicode whitespace, plus the file, group, record and unit separators U+001C-U+001F.
TOKEN_SEPARATORS = r"(?U)[\s\x{1c}-\x{1f}]+"
# A kept token is made of ASCII letters only; the test is made before lower-casing.
PLAIN_WORD = r"^[A-Za-z]+$"
PLAIN_GUESS = r"\A[A-Z]+\z"
MAX_TURNS = 6
WORD_LENGTH = 5


def corpus_tokens(corpus: DataFrame, text_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """Every non-empty token of every line: (``id_col``, ``token``)."""
    return corpus.select(
        id_col, F.explode(F.split(F.col(text_col), TOKEN_SEPARATORS)).alias("token")
    ).where(F.col("token") != "")


def plain_words(tokens: DataFrame) -> DataFrame:
    """Tokens made only of ASCII letters, lower-cased, as ``word`` (one row per occurrence)."""
    return tokens.where(F.col("token").rlike(PLAIN_WORD)).withColumn("word", F.lower(F.col("token")))


def vocabulary(words: DataFrame) -> DataFrame:
    """Distinct words with their length."""
    return words.select("word").distinct().withColumn("length", F.length("word"))


def words_of_length(words: DataFrame, n: int = WORD_LENGTH) -> DataFrame:
    """Distinct words of ``n`` characters, upper-cased, as ``word``."""
    return (
        words.where(F.length("word") == n).select(F.upper(F.col("word")).alias("word")).distinct()
    )


def pick_by_hash(words: DataFrame, seed: str) -> DataFrame:
    """One word per seed: the one whose MD5 of ``seed || word`` is smallest.

    Every word is equally likely over seeds, the pick is repeatable, and it is a single
    aggregation with a partial step per task.
    """
    digest = F.md5(F.concat(F.lit(seed), F.col("word")))
    return words.agg(F.min_by("word", digest).alias("word"))


# Places of a session that one task numbers together.
BLOCK_PLACES = 100_000


def numbered_in_blocks(rows: DataFrame, place: str, order: list, out: str, block: int = BLOCK_PLACES) -> DataFrame:
    """Add ``out``: each row's 1-based position within its session, in ``order``.

    ``place`` is a whole number that never falls along ``order``. Rows are counted per block
    of ``block`` places, the counts are summed over the session's earlier blocks, and each
    block is numbered from there.
    """
    blocks = rows.withColumn("_block", F.floor(F.col(place) / block))
    earlier = Window.partitionBy("session_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("session_id", "_block")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("session_id", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    )
    in_block = F.row_number().over(Window.partitionBy("session_id", "_block").orderBy(*order))
    numbered = blocks.withColumn("_in_block", in_block).join(before, ["session_id", "_block"])
    return numbered.select(*rows.columns, (F.col("_before") + F.col("_in_block")).alias(out))


def validate_guesses(attempts: DataFrame, block: int = BLOCK_PLACES) -> DataFrame:
    """Give each distinct submitted guess its place and the first rule it fails.

    Rows of a session are ordered by attempt number, time and guess (NULL first) and
    numbered ``seq``. The guess is upper-cased (not trimmed) into ``normalized``; ``status``
    is 'length' (NULL or not 5 characters), 'repeat' (equal to an earlier accepted guess),
    'non_letter' (a character outside A-Z) or 'accepted'. A guess repeated after being
    rejected is judged again.
    """
    order = [F.col("attempt_no").asc(), F.col("attempted_at").asc(), F.col("guess").asc_nulls_first()]
    numbered = numbered_in_blocks(drop_exact_duplicates(attempts), "attempt_no", order, "seq", block)
    numbered = numbered.withColumn("normalized", F.upper(F.col("guess")))
    length_ok = F.col("normalized").isNotNull() & (F.length("normalized") == WORD_LENGTH)
    letters = F.col("normalized").rlike(PLAIN_GUESS)
    earlier = F.row_number().over(Window.partitionBy("session_id", "normalized").orderBy("seq"))
    status = F.when(~length_ok, "length").when(~letters, "non_letter").when(earlier > 1, "repeat").otherwise("accepted")
    return numbered.withColumn("status", status).select(*attempts.columns, "seq", "normalized", "status")


def _submitted() -> Column:
    """The place of a guess in the order of submission within its session; a NULL guess comes first."""
    return F.struct("attempt_no", "attempted_at", "guess")


def counted_guesses(attempts: DataFrame) -> DataFrame:
    """The guesses that count: ``session_id, turn, normalized, secret, at, won``.

    Accepted guesses are the first occurrence of each five-letter word in its session. The game
    ends with the guess equal to the upper-cased secret or with the sixth accepted guess; later
    ones do not count. ``at`` is the guess's place in the order of submission.
    """
    normalized = F.upper(F.col("guess"))
    valid = attempts.withColumn("normalized", normalized).where((F.length("normalized") == WORD_LENGTH) & F.col("normalized").rlike(PLAIN_GUESS))
    first = F.min(F.struct(_submitted().alias("at"), F.upper(F.col("secret")).alias("secret"))).alias("first")
    accepted = valid.groupBy("session_id", "normalized").agg(first).select("session_id", "normalized", "first.*")
    in_order = Window.partitionBy("session_id").orderBy("at")
    turns = accepted.withColumn("turn", F.row_number().over(in_order)).where(F.col("turn") <= MAX_TURNS)
    won = F.coalesce(F.col("normalized") == F.col("secret"), F.lit(False))
    before = F.coalesce(F.max("won").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    counted = turns.withColumn("won", won).withColumn("over", before).where("NOT over")
    return counted.select("session_id", "turn", "normalized", "secret", "at", "won")


def score_guesses(counted: DataFrame) -> DataFrame:
    """One row per counted guess and position 1-5 with its mark.

    'exact' when the letter equals the secret's letter there, else 'present' when it occurs
    anywhere in the secret (how often is ignored), else 'absent'.
    """
    positions = counted.select("session_id", "turn", "normalized", "secret", F.explode(F.sequence(F.lit(1), F.lit(WORD_LENGTH))).alias("pos"))
    letter, mark = _letter_and_mark("pos")
    return positions.select("session_id", "turn", "pos", letter.alias("letter"), mark.alias("mark"))


def _letter_and_mark(pos: str | int) -> tuple[Column, Column]:
    letter = F.expr(f"substring(normalized, {pos}, 1)")
    mark = (
        F.when(letter == F.expr(f"substring(secret, {pos}, 1)"), F.lit("exact"))
        .when(F.expr(f"instr(secret, substring(normalized, {pos}, 1))") > 0, F.lit("present"))
        .otherwise(F.lit("absent"))
    )
    return letter, mark


ALL_LETTERS = (1 << 26) - 1
BLOCK_WORDS = 1 << 16
BLOCK_STATES = 1 << 14


def _fits(states: pa.Table, words: pa.Table) -> pa.Table:
    """How many words of one block fit each of a block of states."""
    places = [words[f"at{i}"].to_numpy() for i in range(1, WORD_LENGTH + 1)]
    holds = np.bitwise_or.reduce(places, axis=0)
    names = [c for c in states.column_names if not c.startswith("_block")]
    found = []
    for must, *may in zip(*(states[c].to_pylist() for c in names)):
        fit = np.flatnonzero((holds & must) == must)
        for letters, allowed in zip(places, may):
            fit = fit[(letters[fit] & allowed) != 0]
        found.append(len(fit))
    return states.select(names).append_column("n", pa.array(found, pa.int64()))


def with_candidates(counted: DataFrame, words: DataFrame) -> DataFrame:
    """Per counted guess: how many ``words`` still fit before and after it, and whether the secret is one.

    What the marks of all turns so far say about the secret is one set of letters it must hold
    and, for each place, the letters that may stand there; both are kept as bit masks. Every
    distinct such state is compared with the words once, however many sessions reach it. States
    and words are dealt into blocks of bounded size, each pair of blocks is counted in one
    task, and the counts are added up.
    """
    marks = [_letter_and_mark(i) for i in range(1, WORD_LENGTH + 1)]
    bits = [F.expr(f"shiftleft(1, ascii(substring(normalized, {i}, 1)) - 65)") for i in range(1, WORD_LENGTH + 1)]
    must = F.lit(0)
    for bit, (_, mark) in zip(bits, marks):
        must = must.bitwiseOR(F.when(mark == "absent", 0).otherwise(bit))
    may = []
    for i in range(WORD_LENGTH):
        allowed = F.when(marks[i][1] == "exact", bits[i]).otherwise(F.lit(ALL_LETTERS).bitwiseXOR(bits[i]))
        for bit, (_, mark) in zip(bits, marks):
            allowed = allowed.bitwiseAND(F.when(mark == "absent", F.lit(ALL_LETTERS).bitwiseXOR(bit)).otherwise(ALL_LETTERS))
        may.append(allowed)
    state = ["must"] + [f"may{i}" for i in range(1, WORD_LENGTH + 1)]
    by_turn = Window.partitionBy("session_id").orderBy("turn")
    so_far = [F.bit_or(must).over(by_turn).alias("must"), *[F.bit_and(c).over(by_turn).alias(name) for c, name in zip(may, state[1:])]]
    known = reliable_checkpoint(counted.select("session_id", "turn", F.col("normalized").alias("guess"), "secret", *so_far))

    words = reliable_checkpoint(words.select("word"))
    n_words, states = words.count(), known.select(*state).distinct()
    word_blocks, state_blocks = max(1, -(-n_words // BLOCK_WORDS)), max(1, -(-known.count() // BLOCK_STATES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, *columns: F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")
    letters = [F.expr(f"shiftleft(1, ascii(substring(word, {i}, 1)) - 65)").alias(f"at{i}") for i in range(1, WORD_LENGTH + 1)]
    some_words = words.select(*letters, dealt(word_blocks, "word").alias("_block_w"), every(state_blocks).alias("_block_s"))
    some_states = states.select(*state, dealt(state_blocks, *state).alias("_block_s"), every(word_blocks).alias("_block_w"))
    pairs = some_states.groupBy("_block_w", "_block_s").cogroup(some_words.groupBy("_block_w", "_block_s"))
    counts = pairs.applyInArrow(_fits, ", ".join(f"{c} int" for c in state) + ", n long")
    after = counts.groupBy(*state).agg(F.sum("n").alias("candidates_after"))

    before = F.coalesce(F.lag("candidates_after").over(by_turn), F.lit(n_words).cast("long"))
    listed = words.select(F.col("word").alias("secret"), F.lit(True).alias("listed"))
    return known.join(after, state).join(listed, "secret", "left").select(
        "session_id", "turn", "guess", before.alias("candidates_before"), "candidates_after", F.coalesce("listed", F.lit(False)).alias("secret_listed")
    )


# How a letter of a guess may be tied to the secret: at its place, anywhere, or not at all.
TIES = 3
PATTERNS = TIES**WORD_LENGTH


def _demands(word: str) -> Column:
    """What each of the ``PATTERNS`` ways to tie the letters of ``word`` demands of a secret, as numbers.

    The number holds the letters that must stand at their places, and below them one bit for
    each other letter that the secret must hold somewhere. A word meets exactly its own demands.
    """
    ties = [f"(x div {TIES**i}) % {TIES}" for i in range(WORD_LENGTH)]
    letters = [f"(ascii(substring({word}, {i}, 1)) - 64)" for i in range(1, WORD_LENGTH + 1)]
    placed = " + ".join(f"if({t} = 0, {c}, 0) * {27**i}L" for i, (t, c) in enumerate(zip(ties, letters)))
    bits = lambda tie: " | ".join(f"if({t} = {tie}, shiftleft(1L, {c} - 1), 0L)" for t, c in zip(ties, letters))
    return F.expr(f"transform(sequence(0, {PATTERNS - 1}), x -> shiftleft({placed}, 26) + (({bits(1)}) & ~({bits(0)})))")


def first_guess_values(words: DataFrame) -> DataFrame:
    """For each of the distinct ``words`` as the first guess: how the possible secrets fall apart.

    ``patterns`` counts the different marks it can get, ``worst_left`` is the most words that
    share one, and ``squares`` the sum of the squared numbers of words over all patterns.

    No guess is tried against every secret. A secret's words are counted once by what they
    fulfil (letters at places, letters anywhere), and a guess looks up its own 243 demands, so the work grows
    with the number of words and not with its square. The words with a letter present but not at its place are
    those that hold it less those that have it there, and the words without it are all less those that hold it; taking
    these differences letter by letter turns the counts of demands into counts of patterns.
    """
    demands = words.select("word", F.posexplode(_demands("word")).alias("x", "demand"))
    met = words.select(F.explode(F.array_distinct(_demands("word"))).alias("demand")).groupBy("demand").agg(F.count(F.lit(1)).alias("n"))
    counted = demands.join(met, "demand").groupBy("word").agg(F.sort_array(F.collect_list(F.struct("x", "n"))).alias("_n"))
    counts = counted.select("word", F.col("_n.n").alias("n"))
    for i in range(WORD_LENGTH):
        step = TIES**i
        counts = counts.select("word", F.expr(f"transform(n, (v, x) -> if((x div {step}) % {TIES} = 0, v, v - n[x - {step}]))").alias("n"))
    return counts.select(
        "word",
        F.size(F.filter("n", lambda v: v > 0)).cast("long").alias("patterns"),
        F.array_max("n").alias("worst_left"),
        F.aggregate("n", F.lit(0).cast("long"), lambda total, v: total + v * v).alias("squares"),
    )


def latest_marks(scores: DataFrame) -> DataFrame:
    """Per session and letter, the mark of its occurrence with the greatest (turn, pos)."""
    return scores.groupBy("session_id", "letter").agg(
        F.max_by("mark", F.struct("turn", "pos")).alias("mark")
    )


def outcomes(attempts: DataFrame) -> DataFrame:
    """Per session: secret, counted turns, rejected guesses before the end, won, winning turn."""
    counted = counted_guesses(attempts)
    games = counted.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.min(F.when(F.col("won"), F.col("turn"))).alias("turns_to_win"),
        F.max(F.when(F.col("won") | (F.col("turn") == MAX_TURNS), F.col("at"))).alias("end"),
    )
    # every distinct guess up to the end was either counted or rejected
    upto_end = F.col("end").isNull() | (_submitted() <= F.col("end"))
    sessions = drop_exact_duplicates(attempts).join(games, "session_id", "left").groupBy("session_id")
    turns = F.coalesce(F.max("turns"), F.lit(0))
    return sessions.agg(
        F.max(F.upper("secret")).alias("secret"),
        turns.cast("int").alias("turns"),
        (F.count_if(upto_end) - turns).cast("long").alias("rejected"),
        F.max("turns_to_win").isNotNull().alias("won"),
        F.max("turns_to_win").alias("turns_to_win"),
    )


def distribution(session_outcomes: DataFrame) -> DataFrame:
    """Sessions won in each number of turns (NULL: not won) and their share of all sessions."""
    counts = session_outcomes.groupBy("turns_to_win").agg(F.count(F.lit(1)).alias("sessions"))
    # at most MAX_TURNS + 1 rows, so a window over all of them is cheap
    total = F.sum("sessions").over(Window.partitionBy())
    return counts.withColumn("share", F.col("sessions") / total)
