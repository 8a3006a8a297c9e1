"""Joins, latest-record selection, top-k and extremes.

No operator here forces a join strategy: Catalyst and adaptive execution choose broadcast
or sort-merge from measured sizes, and split skewed partitions at run time. The only
explicit broadcasts are of one-row aggregates, whose size is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def left_enrich(
    fact: DataFrame, dim: DataFrame, on: str | Sequence[str], defaults: dict | None = None
) -> DataFrame:
    """Left equi-join on same-named keys, one key column kept; unmatched attributes get defaults."""
    out = fact.join(dim, on=on, how="left")
    if defaults:
        out = out.withColumns(
            {c: F.coalesce(F.col(c), F.lit(v).cast(out.schema[c].dataType)) for c, v in defaults.items()}
        )
    return out


def _epoch_micros(name: str) -> Column:
    """Epoch microseconds of a timestamp column, from its wall-clock fields."""
    return F.expr(
        f"CAST(unix_date(to_date(`{name}`)) AS BIGINT) * 86400000000"
        f" + CAST(hour(`{name}`) AS BIGINT) * 3600000000"
        f" + CAST(minute(`{name}`) AS BIGINT) * 60000000"
        f" + CAST(extract(SECOND FROM `{name}`) * 1000000 AS BIGINT)"
    )


def newest_row_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "fetched_at") -> DataFrame:
    """Per key, the other columns of its newest row as the struct ``row``; NULL where newest rows differ.

    Exact copies count once. This is one aggregation on ``keys``: per key it keeps the largest
    and the smallest row among those with the greatest ``order_col``, and they agree when the
    two are equal. The aggregation is partial per task, so a record landed many times
    collapses before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    kind = df.schema[order_col].dataType.simpleString()
    if kind.startswith("timestamp"):
        rank = _epoch_micros(order_col)
    elif kind == "date":
        rank = F.unix_date(F.col(order_col)).cast("long")
    else:
        rank = F.col(order_col)
    # a row without an order value is never the newest
    agg = df.where(F.col(order_col).isNotNull()).groupBy(*keys).agg(
        F.max(F.struct(rank.alias("o"), row.alias("r"))).alias("_hi"),
        F.min(F.struct((-rank).alias("o"), row.alias("r"))).alias("_lo"),
    )
    return agg.select(*keys, F.when(F.col("_hi.r").eqNullSafe(F.col("_lo.r")), F.col("_hi.r")).alias("row"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "fetched_at") -> DataFrame:
    """One current row per key: rows with the greatest ``order_col`` win.

    When the winners still differ, the key is a conflict and is left out.
    """
    newest = newest_row_per_key(df, keys, order_col).where(F.col("row").isNotNull())
    return newest.select(*[F.col(c) if c in keys else F.col(f"row.`{c}`").alias(c) for c in df.columns])


def join_as_of(left: DataFrame, right: DataFrame, on: Sequence[str], at: str, order: Sequence[str]) -> DataFrame:
    """Every left row with ``known``: the right row of its key that was the newest at its time.

    Right rows count from their own ``at`` on; of those not after the left row's ``at`` the
    greatest in ``(at, *order)`` wins. ``known`` is a struct of the right columns, NULL where
    there is none, also for keys with a NULL. Left rows are neither lost nor repeated.

    Right rows are first reduced to one per key and ``at``. Both sides then meet in one shuffle
    by key and are read in order of time, so no pair of rows is formed that is not in the result.
    """
    known = right.dropna(subset=[*on, at]).groupBy(*on, at).agg(F.max_by(F.struct(*right.columns), F.struct(*order)).alias("known"))
    asked = left.select(*on, at, F.struct(*left.columns).alias("_row"))
    so_far = Window.partitionBy(*on).orderBy(F.col(at), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = asked.unionByName(known, allowMissingColumns=True)
    found = both.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    return found.select("_row.*", "known")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so
    each task sends at most ``k`` rows per group however large a group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rows_at_extreme(df: DataFrame, column: str, use_max: bool = True) -> DataFrame:
    """All rows whose ``column`` equals its global maximum (or minimum), ties included.

    The extreme is a one-row aggregate joined back by equality; NULLs never match.
    """
    agg = F.max(column) if use_max else F.min(column)
    bound = df.agg(agg.alias("_extreme"))
    return df.join(F.broadcast(bound), F.col(column) == F.col("_extreme"), "inner").drop("_extreme")


def union_all_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping repeats; absent columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def join_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row results side by side (both sides are single aggregates)."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def head_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (Spark plans a top-k per task, then merges them)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The last ``n`` rows in ``order``, latest first."""
    reverse = [c.desc_nulls_first() if isinstance(c, Column) else F.col(c).desc_nulls_first() for c in order]
    return df.orderBy(*reverse).limit(n)


def first_present(df: DataFrame, keys: Sequence[str], value: str, order: str) -> DataFrame:
    """Per key, the first non-NULL ``value`` in ``order`` (an aggregation, partial per task)."""
    return df.groupBy(*keys).agg(
        F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias(value)
    )
