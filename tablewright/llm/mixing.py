"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, but never more than a given number of
times what it has; what a source cannot take is shared among the others. A document is taken
whole, as often as its source is repeated in full, and once more if its hash lies below the
source's threshold. A lower budget has a lower threshold, so a smaller mix is always part of
a larger one.

Thresholds come from histograms: words are summed by source and leading hash bits, the
bucket in which the budget ends is split by the next bits, and so on until that bucket holds
one document. Only documents of such boundary buckets are read again, and nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.operators.ranking import with_global_positions
from tablewright.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
HASH_BITS, STEP_BITS = 60, 12


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources take the weights in turn, in code-point order with null last. A level is raised
    until the sources' parts, ``weight * level`` but at most ``most`` times their size, add
    up to ``share`` of all sizes; each step reads back one row.
    """
    ranked = with_global_positions(sources, [F.col("source").isNull(), F.col("source")])
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = landed(
        ranked.select("source", "source_size", F.element_at(cycle, (F.col("_start") % len(weights) + 1).cast("int")).alias("weight")),
        "source-weights",
    )
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.col("source_size") * float(most)
    while True:
        capped = full <= F.col("weight") * level
        row = weighed.agg(F.sum(F.when(capped, full)).alias("full"), F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        raised = (budget - (row.full or 0.0)) / row.open if row.open else level
        if raised <= level:
            return weighed.withColumn("target", F.least(full, F.col("weight") * level))
        level = raised


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``repeats`` and ``below``: each document is taken ``repeats`` times, and once more if ``mark < below``."""
    rest = F.col("target") - F.col("repeats") * F.col("source_size")
    state = landed(
        targets.withColumn("repeats", F.coalesce(F.floor(F.try_divide("target", F.col("source_size"))), F.lit(0)).cast("long"))
        .withColumn("rest", rest)
        .withColumn("below", F.lit(0).cast("long")),
        "mix-thresholds",
    )
    for left in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        cut = state.select(F.col("source").alias("of"), "below", "rest")
        in_bucket = F.col("source").eqNullSafe(F.col("of")) & F.col("mark").between(
            F.col("below"), F.col("below") + F.lit((1 << (left + STEP_BITS)) - 1)
        )
        bucket = F.shiftright(F.col("mark"), left)
        counted = sized.join(cut, in_bucket).groupBy("of", "rest", bucket.alias("bucket"))
        summed = counted.agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        ends = summed.withColumn("upto", running).where(F.col("upto") > F.col("rest"))
        first = ends.groupBy("of").agg(F.min_by(F.struct("bucket", "rows", "words", (F.col("upto") - F.col("words")).alias("before")), "bucket").alias("end"))
        joined = state.join(first, F.col("source").eqNullSafe(F.col("of")), "left")
        # the document on the boundary is taken if that brings the source closer to its target
        last = (F.col("end.rows") == 1) | F.lit(left == 0)
        over = last & ((F.col("rest") - F.col("end.before")) * 2 >= F.col("end.words"))
        below = F.shiftleft(F.col("end.bucket") + over.cast("long"), left)
        state = landed(
            joined.select(
                *[c for c in state.columns if c not in ("rest", "below")],
                F.when(F.col("end").isNull() | last, 0.0).otherwise(F.col("rest") - F.col("end.before")).alias("rest"),
                F.coalesce(below, "below").alias("below"),
                F.coalesce(~last, F.lit(False)).alias("open"),
            ),
            "mix-thresholds",
        )
        if not state.where("open").limit(1).count():
            break
        state = state.drop("open")
    return state.drop("open")


def word_count(text: Column) -> Column:
    """Number of runs of anything but the six ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _mark(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - HASH_BITS)


def _times() -> Column:
    return F.col("repeats") + (F.col("mark") < F.col("below")).cast("long")


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """How much of each document a mix takes, and the rule it follows.

    The first table is ``doc_id, size, source_size, target, taken`` for every document, the
    second has one row per source for :func:`take_mix`. Reads ``doc_id``, ``text`` and
    ``source``; other columns are ignored. A null source is a source of its own, a null text
    has no words. Rows equal in id and text are taken alike.
    """
    sized = landed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _mark(seed).alias("mark")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rule = thresholds(sized, source_targets(sources, weights, share, most)).withColumnRenamed("source", "of")
    taken = sized.join(rule, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken")
    )
    return taken, rule


def take_mix(documents: DataFrame, rule: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with every row as often as the mix takes it."""
    rows = documents.select(F.struct("*").alias("row"), _mark(seed).alias("mark"))
    joined = rows.join(rule.select("of", "repeats", "below"), F.col("row.source").eqNullSafe(F.col("of")))
    taken = joined.where(_times() > 0).select("row", F.explode(F.sequence(F.lit(1).cast("long"), _times())))
    return taken.select(*[F.col(f"row.`{c}`") for c in documents.columns])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all ``documents``: 1.5 times their words, no source more than twice."""
    return mix_sources(read_table(spark, data_dir, "documents"))[0]
