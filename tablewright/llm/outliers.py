"""Quality rules by robust outlier detection.

Counts of words, symbols, capitals and repeats describe each document. They are turned into
a vector of near-normal statistics, and for every language and source the centre and spread of
the vectors are estimated by the minimum covariance determinant: from a robust start, the
estimate is repeated over the three quarters of documents closest to the last one until it
settles, so bad documents do not shape the norm they are judged by. Documents far from the
centre of their group are rejected.

A source with few documents says little about what is usual there. So every estimate counts
some documents as typical of the whole language, and a language some as typical of all: the
fewer documents a source has, the more it is judged by its language.

Every step is an aggregate of sums per group over the table of statistics; texts are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.llm.words import hash_spans, mix, owners, runs, text_bytes, text_slices, windows, word_spans
from tablewright.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
CORE_SHARE = 0.75
# So many documents typical of the next wider group are added to every group.
PRIOR = 30
# An estimate has settled when no centre moves farther; a few documents at the core's edge may keep alternating, so steps are limited.
SETTLED, MOST_STEPS = 1e-3, 40
# Squared distance beyond which a document is an outlier: the 99.9% point of chi-square for five
# values, times the factor by which the three quarters closest to the centre understate the spread.
LIMIT = 20.5 * 1.41
# Smallest standard deviation of each statistic: where nearly all documents agree exactly, a
# difference below this is still no reason to reject. Most documents repeat nothing, so the core
# says little about repeats; theirs is set so that repeated words within the fixed rule never
# reject a document alone.
SMALLEST_SPREAD = (0.05, 0.05, 0.03, 0.15, 0.15)

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_CAPITAL = np.zeros(256, np.int64)
_CAPITAL[65:91] = 1
_BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_IN_LINE = np.ones(256, np.uint8)
_IN_LINE[10] = 0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text; all are 0 for a null or empty one."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    row, counts = owners(starts, offsets)
    hashes = hash_spans(data, starts, ends)
    first, window = windows(hashes, counts, WINDOW_WORDS)
    again = first[_repeated(window ^ mix(row[first].astype(np.uint64)))]
    cover = np.zeros(len(starts) + 1, np.int64)
    cover[again] += 1
    np.subtract.at(cover, again + WINDOW_WORDS, 1)
    covered = np.cumsum(cover[:-1]) > 0

    line_starts, line_ends = runs(data, offsets, _IN_LINE)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_row = owners(line_starts, offsets)[0][worded]
    lines = hash_spans(data, line_starts, line_ends)[worded] ^ mix(line_row.astype(np.uint64))
    n_lines = np.bincount(line_row, minlength=len(counts))
    distinct = np.bincount(line_row[np.unique(lines, return_index=True)[1]], minlength=len(counts))

    characters = np.concatenate([[0], np.cumsum(_BEGINS_CHARACTER[data])])
    return {
        "n_words": counts,
        "word_chars": np.bincount(row, characters[ends] - characters[starts], len(counts)).astype(np.int64),
        "n_symbols": _sums(_SYMBOL[data], offsets),
        "n_dup_lines": n_lines - distinct,
        "n_repeat_words": np.bincount(row[covered], minlength=len(counts)),
        "n_capitals": _sums(_CAPITAL[data], offsets),
        "n_lines": n_lines,
    }


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = text_counts(part.column("text"))
            keys = ["doc_id", "lang", "source"]
            yield pa.RecordBatch.from_arrays([*map(part.column, keys), *(pa.array(found[c], pa.int64()) for c in COUNTS)], names=[*keys, *COUNTS])


def statistics() -> list[Column]:
    """Counts as near-normal values; added constants keep short texts near the middle."""
    words, chars = F.col("n_words") + 50, F.col("word_chars") + 250
    return [
        F.log(chars / words),
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_capitals") / chars),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)),
    ]


def distance(x: list[Column], centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` holds the inverse spread row by row."""
    away, total = [v - F.get(centre, F.lit(i)) for i, v in enumerate(x)], F.lit(0.0)
    for i, j in combinations_with_replacement(range(len(x)), 2):
        total += away[i] * away[j] * F.get(inverse, F.lit(i * len(x) + j)) * (1 if i == j else 2)
    return total


def _estimates(size: int):
    """Centre and inverse spread of each group from its mean values and products."""
    pairs = list(combinations_with_replacement(range(size), 2))

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            inverses = []
            for means in f["means"]:
                spread = np.zeros((size, size))
                for (i, j), p in zip(pairs, means[size:]):
                    spread[i, j] = spread[j, i] = p - means[i] * means[j]
                inverses.append(np.linalg.inv(spread + np.diag(np.square(SMALLEST_SPREAD))).ravel())
            yield pd.DataFrame({"of": f["own"], "centre": [m[:size] for m in f["means"]], "inverse": inverses})

    return solve


def _blended(groups: DataFrame, size: int) -> DataFrame:
    """``own, means`` of each group from the sums of all: its own, then its language's, then everyone's."""
    total = [F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)]).alias("sums")]
    every = groups.agg(*total).select(F.transform("sums", lambda x: x / F.col("n")).alias("prior"))  # one row
    mean = F.zip_with("sums", "prior", lambda x, p: (x + PRIOR * p) / (F.col("n") + PRIOR))
    wide = groups.groupBy("wide").agg(*total).crossJoin(F.broadcast(every)).select("wide", mean.alias("prior"))
    return groups.join(wide, "wide").select("own", mean.alias("means"))


def distances(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``distance`` from the robust centre of the row's group ``own``, which is part of the group ``wide``."""
    x = [F.col(c) for c in columns]
    quartiles = [F.percentile(F.round(c, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) for c in x]  # few distinct values
    start = rows.groupBy(F.col("own").alias("of")).agg(*[q.alias(c) for q, c in zip(quartiles, columns)])
    widths = [F.pow((F.get(c, F.lit(2)) - F.get(c, F.lit(0))) / 1.35, 2) + s * s for c, s in zip(columns, SMALLEST_SPREAD)]
    diagonal = [1 / widths[i] if i == j else F.lit(0.0) for i in range(len(x)) for j in range(len(x))]
    state = landed(start.select("of", F.array(*[F.get(c, F.lit(1)) for c in columns]).alias("centre"), F.array(*diagonal).alias("inverse")), "robust-centres")
    products = [x[i] * x[j] for i, j in combinations_with_replacement(range(len(x)), 2)]
    sums = [F.count("*").alias("n"), F.array(*map(F.sum, [*x, *products])).alias("sums")]
    rank = F.round(F.log(F.col("distance") + 1e-3), 2)
    for _ in range(MOST_STEPS):
        measured = rows.join(state, rows.own == state.of).withColumn("distance", distance(x, F.col("centre"), F.col("inverse")))
        # one row per group, written so that joins know how small it is and a large group is not gathered
        edge = landed(measured.groupBy(F.col("of").alias("edge_of")).agg(F.percentile(rank, CORE_SHARE).alias("edge")), "robust-cores")
        core = measured.join(edge, F.col("own") == F.col("edge_of")).where(rank <= F.col("edge"))
        groups = landed(core.groupBy("own", "wide").agg(*sums), "robust-sums")
        before, state = state, landed(_blended(groups, len(x) + len(products)).mapInPandas(_estimates(len(x)), state.schema), "robust-centres")
        moved = F.exists(F.zip_with("centre", "old", lambda a, b: F.abs(a - b)), lambda d: d > SETTLED)
        if state.join(before.select("of", F.col("centre").alias("old")), "of").where(moved).isEmpty():
            break
    return rows.join(state, rows.own == state.of).withColumn("distance", distance(x, F.col("centre"), F.col("inverse"))).drop("of", "centre", "inverse")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts of each document, whether it fails the fixed rules, and whether it is kept.

    Documents that fail the fixed rules take no part in the estimates. Reads ``doc_id``,
    ``text``, ``lang`` and ``source``; nulls in the last two form groups of their own. A null text has no words and fails. Each row is judged by itself, also if it repeats an id.
    """
    texts = documents.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    names = ["x0", "x1", "x2", "x3", "x4"]
    keys = {"own": F.xxhash64("lang", F.col("lang").isNull(), "source", F.col("source").isNull()), "wide": F.xxhash64("lang", F.col("lang").isNull())}
    counted = landed(texts.mapInArrow(_count_rows, schema).withColumns({"base_failed": failed, **keys, **dict(zip(names, statistics()))}), "text-counts")
    passing = counted.where(~F.col("base_failed"))
    judged = distances(passing, names)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rejected = counted.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.select(*columns, (F.col("distance") <= LIMIT).alias("kept"), "distance").union(rejected)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents`` by the quality rules."""
    return judge_documents(read_table(spark, data_dir, "documents"))
