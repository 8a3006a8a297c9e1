"""A quality score from hashed word n-grams.

A text is read as words and runs of symbols; each of them and each pair of neighbours is a
feature, hashed into a fixed table of weights. The weights are learned by logistic regression
with follow-the-regularised-leader updates, which keep most of them at zero. A score is then
one sparse dot product per text.

Training uses a bounded sample of the labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import BLANK, LETTERS, hash_spans, owners, runs, text_bytes, text_slices, windows
from tablewright.sources.tables import read_table

TABLE_BITS = 20
TRAINING_ROWS = 8192
PASSES = 4
GOOD_SCORE = 0.7

# A word that follows itself is one feature, whichever word it is.
REPEATED_WORD = np.uint64(0x5DEECE66D2545F49)

# Letters, digits and all non-ASCII bytes form words; the other visible bytes form symbol runs.
_KIND = np.where(BLANK, 0, 2 - LETTERS).astype(np.uint8)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight-table places of each text's features end to end, and how many each text has."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(data, offsets, _KIND)
    row, counts = owners(starts, offsets)
    single = hash_spans(data, starts, ends)
    first, pair = windows(single, counts, 2)
    pair[single[first] == single[first + 1]] = REPEATED_WORD
    word = _KIND[data[starts]] == 1
    again = np.flatnonzero((single[2:] == single[:-2]) & (row[2:] == row[:-2]) & word[2:])  # with a symbol between
    places = np.concatenate([single, pair, np.full(len(again), REPEATED_WORD)]) >> np.uint64(64 - TABLE_BITS)
    rows = np.concatenate([row, row[first], row[again]])
    order = np.argsort(rows, kind="stable")
    return places[order].astype(np.int32), np.bincount(rows, minlength=len(counts))


class FollowTheLeader:
    """Logistic regression on sparse rows, updated one row at a time.

    ``pull`` sums the gradients each weight has seen and ``seen`` their squares; a weight is
    read off both, and stays zero until its pull exceeds ``sparsity``.
    """

    def __init__(self, size: int, rate: float = 0.3, sparsity: float = 0.02, decay: float = 1e-3):
        self.pull, self.seen = np.zeros(size), np.zeros(size)
        self.rate, self.sparsity, self.decay = rate, sparsity, decay

    def weights(self, at=slice(None)) -> np.ndarray:
        pull = self.pull[at]
        free = np.sign(pull) * np.maximum(np.abs(pull) - self.sparsity, 0)
        return -free / ((1 + np.sqrt(self.seen[at])) / self.rate + self.decay)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label
        gradient = error * values
        squares = self.seen[at] + gradient**2
        self.pull[at] += gradient - (np.sqrt(squares) - np.sqrt(self.seen[at])) / self.rate * w
        self.seen[at] = squares


BIAS = 1 << TABLE_BITS


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray | None:
    """Weights learned from about ``rows`` labelled documents, chosen by the hash of their id.

    The driver receives the features of those rows and no more. None if nothing is labelled.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    share = min(1.0, rows / max(1, labelled.count()))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("training")), 11) / float(1 << 53)
    # the sample is bounded by ``rows``, so every executor can hold its ids
    chosen = F.broadcast(labelled.where(chance < share).withColumnRenamed("doc_id", "of"))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                places, counts = features(part.column("text"))
                ends = np.concatenate([[0], np.cumsum(counts)])
                found = [np.unique(places[a:b], return_counts=True) for a, b in zip(ends, ends[1:])]
                columns = [part.column("doc_id"), part.column("quality"), pa.array([x.tobytes() for x, _ in found]), pa.array([n.astype(np.int32).tobytes() for _, n in found])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "quality", "places", "times"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = texts.join(chosen, F.col("doc_id") == F.col("of")).select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
    sample = joined.mapInArrow(rows_of, "doc_id long, quality int, places binary, times binary").toArrow().sort_by("doc_id").to_pydict()
    if not sample["doc_id"]:
        return None
    model, order = FollowTheLeader(BIAS + 1), np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(sample["doc_id"])):
            at, times = np.frombuffer(sample["places"][i], np.int32), np.frombuffer(sample["times"][i], np.int32)
            values = np.append(times / np.sqrt(max(1, times.sum())), 1.0)
            model.learn(np.append(at, BIAS), values, sample["quality"][i])
    return model.weights().astype(np.float32)


def quality_score(text: Column, spark: SparkSession, weights: np.ndarray | None) -> Column:
    """Score of each text between 0 and 1; an empty or null text scores by the share of good labels alone."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if (w := shared.value) is None:
            return pa.array(np.ones(len(texts)))
        out = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            places, counts = features(part.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(w[places], dtype=np.float64)])
            ends = np.cumsum(counts)
            total = (sums[ends] - sums[ends - counts]) / np.sqrt(np.maximum(counts, 1)) + w[BIAS]
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, set aside to measure the classifier on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Learns from the labels of documents that are not held out. Without any label there is
    nothing to reject, and every score is 1. Reads ``doc_id`` and ``text`` only; every row is
    scored, whether its id is null or repeated.
    """
    weights = train(documents, labels.where(~held_out(F.col("doc_id"))))
    score = quality_score(F.col("text"), documents.sparkSession, weights)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that the classifier rejects."""
    weights = train(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.where(quality_score(F.col("text"), documents.sparkSession, weights) >= GOOD_SCORE)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` for quality, as ``labels`` marks it."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
