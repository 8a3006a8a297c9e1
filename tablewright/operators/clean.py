"""Row cleaning operators: de-duplication, defaults, numeric coercion, flags, splits.

Each takes and returns a DataFrame, so they chain with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.parse import text_to_double, text_to_long


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (NULLs equal each other).

    This is a hash aggregation on all columns with a map-side partial step, so a
    heavily repeated row is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by its default, keeping the column's type."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def coerce_numeric(
    df: DataFrame,
    to_long: list[str] | tuple = (),
    to_double: list[str] | tuple = (),
    strict: bool = True,
) -> DataFrame:
    """Turn numbers held as text into longs (truncated toward zero) or doubles.

    ``strict`` fails the job on non-numeric text; otherwise such text becomes NULL.
    """
    cols = {c: text_to_long(c, strict, c) for c in to_long}
    cols.update({c: text_to_double(c, strict, c) for c in to_double})
    return df.withColumns(cols)


def exceeds_flag(spent, required, inclusive: bool = False) -> Column:
    """True when ``spent`` exceeds ``required`` (or equals it when ``inclusive``); missing is false."""
    s = F.col(spent) if isinstance(spent, str) else spent
    r = F.col(required) if isinstance(required, str) else required
    return F.coalesce(s >= r if inclusive else s > r, F.lit(False))
