"""Time-series operators: rolling means, daily calendars, interpolation, running marks.

Windows are always partitioned by an entity key whose size is bounded by the domain (a
player's games in one season, a player's days in one season). Running values over a key
that may hold a large share of all rows use a two-level scan instead (see
:func:`running_max_before`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    rows: int = 5,
    out: str = "rolling",
) -> DataFrame:
    """Mean of the non-NULL ``value`` over the current row and the ``rows - 1`` rows before it.

    NULL values keep their place in the window but are not averaged; a window of NULLs
    gives NULL.
    """
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.avg(value).over(w))


def daily_calendar(
    values: DataFrame, group: Sequence[str], member: Sequence[str], day_col: str = "day", value_col: str = "value"
) -> DataFrame:
    """One row per member and day, from its group's first to last day, with the member's value of that day.

    ``values`` has at most one row per member and day; days without one get NULL. A member's
    values of one group travel as one row, so a group should span a bounded number of days (a season).
    """
    known = F.map_from_entries(F.collect_list(F.struct(day_col, value_col)))
    members = values.groupBy(*group, *member).agg(known.alias("_known"), F.min(day_col).alias("_lo"), F.max(day_col).alias("_hi"))
    whole = Window.partitionBy(*group)
    bounded = members.withColumns({"_first": F.min("_lo").over(whole), "_last": F.max("_hi").over(whole)})
    days = F.sequence("_first", "_last", F.expr("interval 1 day"))
    valued = F.transform(days, lambda d: F.struct(d.alias(day_col), F.try_element_at("_known", d).alias(value_col)))
    return bounded.select(*group, *member, F.inline(valued))


def interpolate_inside(
    df: DataFrame, partition: Sequence[str], day_col: str, value_col: str, out: str | None = None
) -> DataFrame:
    """Fill NULL values linearly by day between the nearest known values before and after.

    Known values never change; days before the first or after the last known value stay
    NULL. The previous known value comes from an ascending running window and the next one
    from a descending running window, so each row is evaluated once.
    """
    out = out or value_col
    known = F.when(F.col(value_col).isNotNull(), F.struct(F.col(day_col).alias("d"), F.col(value_col).alias("v")))
    asc = Window.partitionBy(*partition).orderBy(F.col(day_col).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc = Window.partitionBy(*partition).orderBy(F.col(day_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_nb = df.withColumn("_prev", F.last(known, ignorenulls=True).over(asc)).withColumn(
        "_next", F.last(known, ignorenulls=True).over(desc)
    )
    span = F.datediff(F.col("_next.d"), F.col("_prev.d"))
    step = F.datediff(F.col(day_col), F.col("_prev.d"))
    filled = F.when(
        F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
        F.when(
            span == 0, F.col("_prev.v")
        ).otherwise(F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * step / span),
    )
    return with_nb.withColumn(out, F.coalesce(F.col(value_col), filled)).drop("_prev", "_next")


def running_max_before(
    df: DataFrame,
    partition: Sequence[str],
    order_col: str,
    value: Column,
    out: str,
    block_size: int = 100_000,
) -> DataFrame:
    """Maximum of ``value`` over the earlier rows of each partition, ordered by a numeric column.

    A plain window would put a whole partition key into one task. Rows are cut into blocks
    of ``block_size`` consecutive ``order_col`` values; each block's maximum is computed
    by aggregation, a window over the (far fewer) block maxima gives the carry into each
    block, and a window within each block finishes the scan. No task holds more than one
    block of one key.
    """
    block = F.floor(F.col(order_col) / F.lit(block_size)).cast("long")
    staged = df.withColumn("_blk", block).withColumn("_val", value)
    keys = [*partition, "_blk"]
    per_block = staged.groupBy(*keys).agg(F.max("_val").alias("_blk_max"))
    carry_w = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_blk_max").over(carry_w)).drop("_blk_max")
    inner_w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.join(carry, keys, "left")
        .withColumn(out, F.greatest(F.col("_carry"), F.max("_val").over(inner_w)))
        .select(*df.columns, out)
    )
