"""Profiling operators: duplicates, missing values, column info, numeric summaries.

Every profile is computed in one aggregation pass over the table (plus a sort for exact
quantiles) and then unpivoted to one row per column with ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ranking import with_global_positions


def _stack(pairs: Sequence[tuple[str, str]], names: str) -> str:
    """A ``stack`` expression over (label, expression) pairs."""
    body = ", ".join(f"'{label}', {expr}" for label, expr in pairs)
    return f"stack({len(pairs)}, {body}) as ({names})"


def _q(name: str) -> str:
    return f"`{name}`"


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` and ``surplus_copies`` (three equal rows count 2).

    Rows are equal when every column is equal, NULLs included. Grouping on all columns
    collapses copies map-side before the shuffle.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("surplus_copies", F.col("rows") - F.col("distinct_rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: ``missing`` NULL cells, ``total_rows`` and ``pct_missing`` (0 when empty)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    pairs = [(c, f"_m{i}") for i, c in enumerate(df.columns)]
    return wide.select(F.col("_rows").alias("total_rows"), F.expr(_stack(pairs, "column_name, missing"))).select(
        "column_name",
        F.col("missing").cast("long").alias("missing"),
        "total_rows",
        F.when(F.col("total_rows") == 0, F.lit(0.0))
        .otherwise(F.col("missing") * 100.0 / F.col("total_rows"))
        .alias("pct_missing"),
    )


def column_info(df: DataFrame) -> DataFrame:
    """Per column in table order: ``position``, ``column_name``, ``data_type``, ``non_null``, ``rows``."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    body = ", ".join(
        f"{i + 1}, '{c}', '{df.schema[c].dataType.simpleString()}', _n{i}" for i, c in enumerate(df.columns)
    )
    return wide.select(
        F.col("_rows").alias("rows"),
        F.expr(f"stack({len(df.columns)}, {body}) as (position, column_name, data_type, non_null)"),
    ).select(
        F.col("position").cast("int").alias("position"),
        "column_name",
        "data_type",
        F.col("non_null").cast("long").alias("non_null"),
        F.col("rows").cast("long").alias("rows"),
    )


def null_cells_per_column(df: DataFrame) -> DataFrame:
    """Per column: ``null_cells`` and ``passed`` (no NULL cell)."""
    prof = null_profile(df)
    return prof.select(
        "column_name",
        F.col("missing").alias("null_cells"),
        (F.col("missing") == 0).alias("passed"),
    )


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = [(c, f"cast({_q(c)} as double)") for c in columns]
    return df.select(F.expr(_stack(pairs, "column_name, value"))).where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns one row per (column_name, p) with ``value``. For 1, 2, 3, 4 the quartiles are
    1.75, 2.5 and 3.25. Values are first counted per distinct value, then globally ranked by
    a range-partitioned sort, so no column's values ever sit in one task or buffer.
    """
    counts = _long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_w"))
    ranked = with_global_positions(counts, ["column_name", "value"], weight="_w")
    per_col = ranked.groupBy("column_name").agg(
        F.min("_start").alias("_col_start"), (F.max("_end") - F.min("_start")).alias("_n")
    )
    targets = per_col.select(
        F.col("column_name").alias("_t_col"),
        "_col_start",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
        ((F.col("_n") - 1).cast("double")).alias("_last"),
    ).select(
        "_t_col",
        "p",
        (F.col("_col_start") + F.floor(F.col("_last") * F.col("p"))).cast("long").alias("_lo"),
        (F.col("_col_start") + F.ceil(F.col("_last") * F.col("p"))).cast("long").alias("_hi"),
        (F.col("_last") * F.col("p") - F.floor(F.col("_last") * F.col("p"))).alias("_frac"),
    )
    at_lo = (F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_end"))
    at_hi = (F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_end"))
    # one row per column and probability: a small side with a proven bound
    hits = ranked.join(
        F.broadcast(targets), (F.col("column_name") == F.col("_t_col")) & (at_lo | at_hi), "inner"
    )
    return hits.groupBy("column_name", "p").agg(
        F.max(F.when(at_lo, F.col("value"))).alias("_x0"),
        F.max(F.when(at_hi, F.col("value"))).alias("_x1"),
        F.first("_frac").alias("_frac"),
    ).select(
        "column_name",
        "p",
        (F.col("_x0") + (F.col("_x1") - F.col("_x0")) * F.col("_frac")).alias("value"),
    )


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    body = ", ".join(f"'{c}', n{i}, mean{i}, sd{i}, min{i}, max{i}" for i, c in enumerate(columns))
    return wide.select(
        F.expr(f"stack({len(columns)}, {body}) as (column_name, n, mean, stddev, min, max)")
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum per column, as doubles."""
    moments = _moments(df, columns)
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    return moments.join(quart, "column_name", "left").select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        "mean",
        "stddev",
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def approx_numeric_summary(df: DataFrame, columns: Sequence[str], rank_error: float = 0.001) -> DataFrame:
    """Exact count, minimum and maximum, with quartiles from mergeable quantile sketches.

    Each quartile is a value whose rank is within ``rank_error * n`` of the exact rank;
    the sketches are fixed-size, so the work per task does not grow with the column.
    """
    accuracy = int(round(1.0 / rank_error))
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    body = ", ".join(
        f"'{c}', n{i}, min{i}, q{i}[0], q{i}[1], q{i}[2], max{i}" for i, c in enumerate(columns)
    )
    return wide.select(
        F.expr(f"stack({len(columns)}, {body}) as (column_name, n, min, q1, median, q3, max)")
    ).select(
        "column_name",
        F.col("n").cast("long").alias("n"),
        *[F.col(c).cast("double").alias(c) for c in ["min", "q1", "median", "q3", "max"]],
    )
