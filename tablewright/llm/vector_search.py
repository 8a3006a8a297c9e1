"""Exact top-k search by inner product.

Queries are taken in blocks of bounded size, each scored against every vector. The block's
scores are never kept: each pass counts them in histograms, one per query, over the range
that still holds the query's k-th best score. Adding up the histograms of all tasks shows the
bin where it lies; the next pass divides that bin. Once the score is found, a last pass keeps
the vectors that reach it and breaks ties by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.sources.tables import read_table

BLOCK_QUERIES = 2048
BIN_BITS = 10
SCALE = 256.0
LONG = np.iinfo(np.int64)
EXACT_DOUBLE = 1 << 53


def by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and scaled components, for each length of vector that occurs."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(SCALE * vectors.values.to_numpy(zero_copy_only=False).astype(np.float64))
    begins = vectors.offsets.to_numpy()[:-1]
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, flat[begins[rows][:, None] + np.arange(n)]


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact integer products; those beyond the long range take its end value."""
    if len(x) and len(y) and x.shape[1] and np.abs(x).max() * np.abs(y).max() * x.shape[1] >= EXACT_DOUBLE:
        exact = np.vectorize(int, otypes=[object])
        return np.clip(exact(x) @ exact(y).T, LONG.min, LONG.max).astype(np.int64)
    return (x @ y.T).astype(np.int64)


class QueryBlock:
    """Queries of one block and, for each, the lowest score of the range still searched."""

    def __init__(self, ids: np.ndarray, vectors: pa.ListArray):
        self.ids = ids
        self.groups = {x.shape[1]: (rows, x) for rows, x in by_length(vectors)}

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each vector length: query rows, vector ids, their scores, and which pairs count."""
        ids = batch.column("vec_id").to_numpy()
        for rows, x in by_length(batch.column("v")):
            if x.shape[1] in self.groups:
                queries, y = self.groups[x.shape[1]]
                for a in range(0, len(rows), 1024):
                    of = ids[rows[a : a + 1024]]
                    yield queries, of, inner_products(y, x[a : a + 1024]), self.ids[queries][:, None] != of


def _search_block(vectors: DataFrame, block: QueryBlock, k: int) -> DataFrame:
    spark = vectors.sparkSession
    n = len(block.ids)
    shared = spark.sparkContext.broadcast(block)

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, seen = LONG.max, LONG.min, False
        for batch in batches:
            for _, _, scores, real in shared.value.scores(batch):
                if real.any():
                    low, high, seen = min(low, int(scores.min())), max(high, int(scores.max())), True
        if seen:
            yield pa.RecordBatch.from_pydict({"low": [low], "high": [high]})

    row = vectors.mapInArrow(extremes, "low long, high long").agg(F.min("low"), F.max("high")).first()
    base, spread = row[0] or 0, (row[1] or 0) - (row[0] or 0)
    # a query's k-th score lies in [start, start + 2**width); above it are ``better`` scores
    start, better, width = np.full(n, base, object), np.zeros(n, np.int64), max(1, spread.bit_length())
    while width > 0:
        bins = 1 << min(width, BIN_BITS)
        width = max(0, width - BIN_BITS)
        state = spark.sparkContext.broadcast((start, k - better, width, bins))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first, wanted, shift, bins = state.value
            found = np.zeros((n, bins), np.int64)
            for batch in batches:
                for queries, _, scores, real in shared.value.scores(batch):
                    low = first[queries].astype(np.int64)[:, None]
                    away = (scores.view(np.uint64) - low.view(np.uint64)) >> np.uint64(shift)  # the range may exceed a long
                    inside = real & (scores >= low) & (away < bins)
                    at = (queries[:, None] * bins + away.astype(np.int64))[inside]
                    found += np.bincount(at, minlength=n * bins).reshape(n, bins)
            # the k-th best of all is no worse than the k-th best here, so lower bins are not needed
            above = np.cumsum(found[:, ::-1], axis=1)[:, ::-1] - found
            query, place = np.nonzero((found > 0) & (above < wanted[:, None]))
            yield pa.RecordBatch.from_pydict({"query": query.astype(np.int32), "bin": place.astype(np.int32), "n": found[query, place]})

        summed = vectors.mapInArrow(count, "query int, bin int, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        wanted = spark.createDataFrame([(i, int(k - b)) for i, b in enumerate(better)], "of int, wanted long")
        reached = summed.withColumn("upto", upto).join(F.broadcast(wanted), F.col("query") == F.col("of"))
        # a query with fewer scores than that keeps the whole range
        ends = reached.where("upto >= wanted").groupBy("query").agg(F.max(F.struct("bin", (F.col("upto") - F.col("n")).alias("above"))).alias("end"))
        for r in ends.collect():  # a row per query of the block
            start[r.query] += r.end.bin << width
            better[r.query] += r.end.above
    least = spark.sparkContext.broadcast(start.astype(np.int64))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, ids, scores, real in shared.value.scores(batch):
                row, at = np.nonzero(real & (scores >= least.value[queries][:, None]))
                score, order = scores[row, at], np.lexsort((ids[at], -scores[row, at], row))
                row, at, score = row[order], at[order], score[order]
                begins = np.flatnonzero(np.diff(row, prepend=-1))
                place = np.arange(len(row)) - np.repeat(begins, np.diff(begins, append=len(row)))
                top = place < k
                yield pa.RecordBatch.from_pydict({"query_id": shared.value.ids[queries[row[top]]], "vec_id": ids[at[top]], "score": score[top]})

    return vectors.mapInArrow(reach, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every query among all other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are scaled by 256 and rounded
    down, so scores are integers; ties go to the smaller id. Vectors that are null or hold a
    null, infinite or undefined component take no part, and vectors of different lengths do
    not match. A query with fewer than ``k`` candidates returns them all; rows that repeat a
    query's id are the query itself.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = landed(vectors.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"), is_query.alias("asks")), "search-vectors")
    asking = usable.where("asks").select("vec_id", "v").dropDuplicates(["vec_id"])
    blocks = max(1, -(-asking.count() * 5 // (4 * BLOCK_QUERIES)))
    found = []
    for i in range(blocks):
        mine = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow().combine_chunks()  # about BLOCK_QUERIES rows
        if mine.num_rows:
            block = QueryBlock(mine["vec_id"].to_numpy(), mine["v"].combine_chunks())
            found.append(landed(_search_block(usable.select("vec_id", "v"), block, k), "search-matches"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matches_of_every_fiftieth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches in ``embeddings`` of each vector whose id is divisible by 50."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
