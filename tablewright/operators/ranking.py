"""Global positions over a total order, computed without a single-task window.

A window with no partition key sends every row to one task. Instead the rows are
range-partitioned by the order and each row is tagged with its range partition; that
tagging is checkpointed so every later pass sees the same ranges. A window per range gives
running totals inside each range, the per-range totals (one number per range) become
offsets, and a broadcast of those offsets gives every row its global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import reliable_checkpoint


def with_global_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_start`` and ``_end``: the total weight of all rows before this one, and with it.

    With no ``weight`` every row weighs 1, so ``_end`` is the row's 1-based position in the
    order. Ties in ``order`` are broken arbitrarily but consistently.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    ranged = reliable_checkpoint(
        df.withColumn("_w", w).repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    )
    # the ranges are bounded by the sampled split points, so each window holds one range
    in_range = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_end", F.sum("_w").over(in_range))
    totals = ranged.groupBy("_part").agg(F.sum("_w").alias("_total")).collect()
    offsets, running = [], 0
    for row in sorted(totals, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["_total"])
    # one row per range partition: a small side with a proven bound
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (
        local.join(F.broadcast(offset_df), "_part", "left")
        .withColumn("_end", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local_end"))
        .withColumn("_start", F.col("_end") - F.col("_w"))
        .drop("_part", "_offset", "_local_end", "_w")
    )


def positions_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    out: str = "_pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: each row's 1-based position within its key, in ``order``.

    The same as ``row_number()`` over a window partitioned by ``keys``, but computed from
    global positions over (keys, order) minus the key's first position, so a key holding a
    large share of the rows is spread over many range partitions instead of one task. The
    per-key start is a one-row-per-key aggregate joined back on the key.
    """
    ranked = with_global_positions(df, [*[F.col(k) for k in keys], *order], partitions=partitions)
    starts = ranked.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.min("_start").alias("_key_start")
    )
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        cond = c if cond is None else cond & c
    joined = ranked.join(starts, cond, "inner")
    return joined.select(*df.columns, (F.col("_end") - F.col("_key_start")).alias(out))
