"""Column expressions that type raw text: numbers, dates, durations, log stamps.

Each is a whole-column expression evaluated inside whole-stage code generation; bad input
gives NULL (or fails the job where a rule says so) instead of raising mid-row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal digits with an optional sign, point and exponent; no type suffixes, hexadecimals or names.
NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def text_to_double(c, strict: bool = True, name: str | None = None) -> Column:
    """Number held as text (``'7.0'``, ``' 12.5 '``) as a double.

    Surrounding blanks are ignored. With ``strict`` a non-numeric, non-NULL text fails the
    job; otherwise it gives NULL.
    """
    text = _col(c)
    plain = F.trim(text)
    parsed = F.when(plain.rlike(NUMBER), plain.try_cast("double"))
    if not strict:
        return parsed
    label = name or "value"
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"non-numeric {label}: "), text)),
    ).otherwise(parsed)


def text_to_long(c, strict: bool = True, name: str | None = None) -> Column:
    """Number held as text as a long, truncated toward zero (``'7.9'`` gives 7, ``'-7.9'`` -7).

    The whole part is read as it stands, so large numbers keep every digit.
    """
    number = text_to_double(c, strict, name)
    plain = F.trim(_col(c))
    whole = F.regexp_extract(plain, r"\A([+-]?[0-9]+)(?:\.[0-9]*)?\z", 1).try_cast("long")
    return F.when(number.isNotNull(), F.coalesce(whole, number.cast("long")))


def iso_date(c) -> Column:
    """Text ``y-M-d`` (4-digit year, 1- or 2-digit month and day) as a date.

    NULL when the text has another shape or names no real calendar day.
    """
    text = _col(c)
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(text, "y-M-d")
    )


def duration_seconds(c) -> Column:
    """``MM:SS`` or ``H:MM:SS`` text as whole seconds.

    Every part must be ASCII digits; minutes may exceed 59. Any other shape (NULL, empty,
    one part, four or more parts, non-digits, more seconds than a long holds) gives NULL.
    """
    text = _col(c)
    parts = F.split(text, ":")

    def part(i: int) -> Column:
        return parts.getItem(i).try_cast("long")

    def times(i: int, seconds: int) -> Column:
        return F.try_multiply(part(i), F.lit(seconds).cast("long"))

    return (
        F.when(text.rlike(r"\A[0-9]+:[0-9]+\z"), F.try_add(times(0, 60), part(1)))
        .when(text.rlike(r"\A[0-9]+:[0-9]+:[0-9]+\z"), F.try_add(F.try_add(times(0, 3600), times(1, 60)), part(2)))
    )


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def save_ratio(goals_against, shots_against) -> Column:
    """``1 - goals_against / shots_against``, NULL when no shots are known."""
    return F.lit(1.0) - safe_ratio(goals_against, shots_against)


def display_label(first, last, team) -> Column:
    """``First Last (TEAM)``; NULL when any part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last), F.lit(" ("), _col(team), F.lit(")"))
