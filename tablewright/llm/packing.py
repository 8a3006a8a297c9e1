"""Packing documents into as few fixed-size training sequences as possible.

How well pieces pack depends only on how many there are of each length. So the job encodes
every document once, counts the pieces per length, plans on that histogram, and then gives
the n-th piece of each length the n-th place the plan holds for that length. The plan is
made on the driver from at most ``capacity`` numbers, however many documents there are.

The planner first lists the patterns of up to three coarse lengths that fill a sequence, and
fits to the histogram how often to repeat each (non-negative least squares). Each pattern is
applied to actual lengths, its last place going to the longest piece that still fits. What
is left is packed longest piece first, each time with the longest piece that fits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.llm.tokens import default_vocabulary, encoder, with_end_marks
from tablewright.llm.words import text_slices
from tablewright.sources.tables import read_table

CAPACITY = 2048
COARSE_LENGTHS = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, turn long"


def encoded_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document's ids, which end with id 0.

    Only documents longer than ``capacity`` are cut. ``turn`` numbers the pieces of equal
    length within the task that encoded them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        with encoder(vocabulary) as words:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    ids, counts = with_end_marks(*words.encode(part.column("text")))
                    pieces = -(-counts // capacity)
                    row = np.repeat(np.arange(len(counts)), pieces)
                    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                    start = piece * capacity
                    length = np.minimum(counts[row] - start, capacity)
                    at = (np.cumsum(counts) - counts)[row] + start
                    packed = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(packed[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                    order = np.argsort(length, kind="stable")
                    of_length = np.bincount(length, minlength=capacity + 1)
                    turn = np.empty(len(row), np.int64)
                    turn[order] = np.arange(len(row)) - np.repeat(np.cumsum(of_length) - of_length, of_length)
                    turn += seen[length]
                    seen += of_length
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                         pa.array(sums, pa.int64()), pa.array(np.full(len(row), task, np.int32)), pa.array(turn)],
                        names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "turn"],
                    )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, PIECES)


def fit_repeats(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative least squares: repeats per pattern whose sum comes closest to ``wanted``.

    The active-set method: let in the pattern that lowers the error most, solve for those
    let in, and step back to where the first of them would turn negative.
    """
    n = patterns.shape[1]
    repeats, used = np.zeros(n), np.zeros(n, bool)
    for _ in range(3 * n):
        gain = patterns.T @ (wanted - patterns @ repeats)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, wanted.max()):
            break
        used[best] = True
        while True:
            trial = np.zeros(n)
            trial[used] = np.linalg.lstsq(patterns[:, used], wanted, rcond=None)[0]
            low = used & (trial <= 1e-9)
            if not low.any():
                break
            step = np.min(repeats[low] / np.maximum(repeats[low] - trial[low], 1e-12))
            repeats += step * (trial - repeats)
            used &= repeats > 1e-9
            repeats[~used] = 0
        repeats = trial
    return repeats


def full_patterns(n: int) -> list[tuple[int, ...]]:
    """All ways to reach ``n`` with two or three whole numbers, the largest first."""
    pairs = [(a, n - a) for a in range(-(-n // 2), n)]
    return pairs + [(a, b, n - a - b) for a in range(-(-n // 3), n - 1) for b in range(-(-(n - a) // 2), min(a, n - a - 1) + 1)]


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How to fill sequences from ``histogram[length]`` pieces: (repeats, lengths) until none is left."""
    left, plan = histogram.astype(np.int64).copy(), []
    plan.append((int(left[capacity]), [capacity]))
    left[capacity] = 0

    def longest(room: int) -> int:
        fitting = np.flatnonzero(left[: room + 1])
        return int(fitting[-1]) if len(fitting) else 0

    def fill(chosen: list[int], most: int) -> int:
        """Complete a sequence that begins with ``chosen``, and repeat it while its lengths last."""
        for x in chosen:
            left[x] -= 1
        while (room := capacity - sum(chosen)) > 0 and (x := longest(room)):
            chosen.append(x)
            left[x] -= 1
        lengths, times = np.unique(chosen, return_counts=True)
        more = int(min(most - 1, np.min(left[lengths] // times)))
        left[lengths] -= more * times
        plan.append((more + 1, chosen))
        return more + 1

    coarse = min(COARSE_LENGTHS, capacity)
    step = -(-capacity // coarse)
    groups = -(-np.arange(capacity + 1) // step)
    ways = full_patterns(coarse)
    matrix = np.zeros((coarse + 1, len(ways)))
    for j, way in enumerate(ways):
        np.add.at(matrix[:, j], list(way), 1)
    repeats = np.floor(fit_repeats(matrix, np.bincount(groups, left, coarse + 1))).astype(int) if ways and left.any() else []
    for way, wanted in sorted(zip(ways, repeats), key=lambda x: -x[0][0]):
        while wanted > 0:
            chosen: list[int] = []
            for c in way[:-1]:
                of_group = [x for x in range(min(c * step, capacity - sum(chosen)), (c - 1) * step, -1) if left[x] > chosen.count(x)]
                if not of_group:
                    break
                chosen.append(of_group[0])
            if len(chosen) < len(way) - 1:
                break
            wanted -= fill(chosen, int(wanted))
    while x := longest(capacity):
        fill([x], int(left[x]))
    return plan


def places(plan: list[tuple[int, list[int]]], capacity: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the first turn of each run of places, its first sequence, and the offset in it."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
    turns, sequence = [0] * (capacity + 1), 0
    for repeats, lengths in plan:
        offset = 0
        for x in lengths:
            if repeats:
                runs[x].append((turns[x], sequence, offset))
            turns[x] += repeats
            offset += x
        sequence += repeats
    return [tuple(np.array(r, np.int64).reshape(-1, 3).T) for r in runs]


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies: sequence and offset, without gaps from 0.

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text is empty and takes
    one place for its end mark; null or repeated ids are packed like any other row. An empty
    table gives no rows.
    """
    pieces = landed(encoded_pieces(documents, vocabulary, capacity), "packed-pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        histogram[row.length] = row.n
    spots = documents.sparkSession.sparkContext.broadcast(places(plan_sequences(histogram, capacity), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, turn = batch.column("length").to_numpy(), batch.column("turn").to_numpy()
            sequence, offset = np.empty(len(turn), np.int64), np.empty(len(turn), np.int64)
            for x in np.unique(length):
                first, its_sequence, its_offset = spots.value[x]
                rows = np.flatnonzero(length == x)
                run = np.searchsorted(first, turn[rows], side="right") - 1
                sequence[rows] = its_sequence[run] + turn[rows] - first[run]
                offset[rows] = its_offset[run]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("turn", F.col("turn") + F.col("before"))
    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 2048 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_vocabulary())
