"""Compressing vectors to one byte per part.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in its position's codebook. The codebooks are learned by rounds of assigning all parts
and moving each entry to the mean of its parts.

Most parts keep their entry from round to round, and bounds prove it without comparing the
part with the whole codebook. A part keeps the distance to its second nearest entry as last
measured, and the round of that measurement. As all codebooks are retained, the bound is
lowered by how far the other entries have moved since then in a straight line, which is less
than the sum of their steps. Only where the part's own entry is not nearer than that bound
are all distances computed again.

Components are scaled by 256 and rounded down, and all arithmetic on them is exact, so the
result does not depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256.0
BLOCK_ROWS = 2048
LONG_MAX = np.iinfo(np.int64).max
# Up to this size of components, sums of squares of a part are exact in double precision.
SMALL = float(1 << 22)
LIMB_BITS = 32
# Bounds are lowered by this share, far more than double precision can be off.
SLACK = 1e-9


def whole_components(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Scaled components as whole numbers held in doubles; shorter vectors are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def exact(x: np.ndarray) -> np.ndarray:
    """Whole numbers of any size as Python integers."""
    return np.vectorize(int, otypes=[object])(x) if x.size else x.astype(object)


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` to every entry (integers of any size)."""
    if len(x) and max(np.abs(x).max(initial=0), float(abs(entries).max(initial=0))) * x.shape[1] ** 0.5 >= SMALL:
        away = exact(x)[:, None, :] - entries[None, :, :]
        return (away * away).sum(axis=2)
    c = entries.astype(np.float64)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)


class Codebooks:
    """The codebooks of every round so far: ``history[round][part]`` has a row of integers per entry."""

    def __init__(self, first: list[np.ndarray]):
        self.history = [first]

    def moved(self, part: int, since: int) -> np.ndarray:
        """How far each entry of a part's codebook lies from where it was in round ``since``."""
        away = self.history[-1][part] - self.history[since][part]
        return np.sqrt((away * away).sum(axis=1).astype(np.float64))

    def assign(self, x: np.ndarray, part: int, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
        """Update codes, bounds and their rounds of one part of many vectors in place; return squared distances."""
        now, entries = len(self.history) - 1, self.history[-1][part]
        errors = np.zeros(len(x), object if len(x) and np.abs(x).max() >= SMALL else np.float64)
        open_rows = np.ones(len(x), bool)
        for since in range(now):
            rows = np.flatnonzero(stamps == since)
            if not len(rows):
                continue
            moves = self.moved(part, since)
            order = np.argsort(moves)
            # the farthest move among the entries that are not the part's own
            others = np.full(len(moves), moves[order[-1]])
            others[order[-1]] = moves[order[-2]] if len(moves) > 1 else 0.0
            own = codes[rows]
            away = exact(x[rows]) - entries[own] if errors.dtype == object else x[rows] - entries[own].astype(np.float64)
            distance = (away * away).sum(axis=1)
            bound = bounds[rows] * (1 - SLACK) - others[own] * (1 + SLACK)
            sure = np.sqrt(distance.astype(np.float64)) * (1 + SLACK) < bound
            errors[rows[sure]] = distance[sure]
            open_rows[rows[sure]] = False
        rows = np.flatnonzero(open_rows)
        if len(rows):
            distances = squared_distances(x[rows], entries)
            nearest = np.argmin(distances, axis=1)  # the first of equals
            at = np.arange(len(rows))
            errors[rows] = distances[at, nearest]
            codes[rows], stamps[rows] = nearest, now
            rest = distances.astype(np.float64)
            rest[at, nearest] = np.inf
            bounds[rows] = np.sqrt(rest.min(axis=1))
        return errors


def _packed(x: np.ndarray) -> pa.Array:
    """The rows of a table of numbers as binary values."""
    width = x.shape[1] * x.dtype.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))]).cast(pa.binary())


def _unpacked(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1).copy()


def _assigned(vectors: DataFrame, books: Codebooks, width: int) -> DataFrame:
    """Every row with its codes, bounds and errors under the newest codebooks."""
    shared, parts = vectors.sparkSession.sparkContext.broadcast(books), len(books.history[0])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for a in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(a, BLOCK_ROWS)
                x = whole_components(batch.column("v"), width).reshape(batch.num_rows, parts, -1)
                if "codes" in batch.schema.names:
                    codes, stamps = _unpacked(batch.column("codes"), np.uint8), _unpacked(batch.column("stamps"), np.uint8)
                    bounds = _unpacked(batch.column("bounds"), np.float64)
                else:
                    codes, stamps, bounds = np.zeros(x.shape[:2], np.uint8), np.full(x.shape[:2], 255, np.uint8), np.zeros(x.shape[:2])
                error = np.zeros(len(x), object)
                for p in range(parts):
                    error += exact(shared.value.assign(x[:, p], p, codes[:, p], bounds[:, p], stamps[:, p]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"),
                        batch.column("v"),
                        _packed(codes),
                        _packed(stamps),
                        _packed(bounds),
                        pa.array([min(e, LONG_MAX) for e in error], pa.int64()),
                    ],
                    names=["row", "v", "codes", "stamps", "bounds", "error"],
                )

    row = vectors.schema["row"].dataType.simpleString()
    vector = vectors.schema["v"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"row {row}, v {vector}, codes binary, stamps binary, bounds binary, error long")


def _means(assigned: DataFrame, old: list[np.ndarray], width: int) -> list[np.ndarray]:
    """Each entry's parts averaged and rounded down; an entry without parts stays."""
    parts, size = len(old), len(old[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, size, width // parts), object), np.zeros((parts, size), np.int64)
        for whole in batches:
            for a in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(a, BLOCK_ROWS)
                x = whole_components(batch.column("v"), width).reshape(batch.num_rows, parts, -1)
                codes = _unpacked(batch.column("codes"), np.uint8)
                large = bool(len(x)) and np.abs(x).max() >= SMALL
                for p in range(parts):
                    counts[p] += np.bincount(codes[:, p], minlength=size)
                    if large:
                        np.add.at(sums[p], codes[:, p], exact(x[:, p]))
                    else:
                        columns = [np.bincount(codes[:, p], x[:, p, i], size) for i in range(x.shape[2])]
                        sums[p] += exact(np.stack(columns, axis=1))
        # sums may exceed a long, so they travel in pieces of 32 bits
        rows = [(-1, p * size + e, 0, int(counts[p, e])) for p, e in np.argwhere(counts)]
        for p, e in np.argwhere(counts):
            for i, total in enumerate(sums[p, e]):
                sign, total, limb = (-1 if total < 0 else 1), abs(total), 0
                while total:
                    rows.append((i, p * size + e, limb, sign * (total & ((1 << LIMB_BITS) - 1))))
                    total, limb = total >> LIMB_BITS, limb + 1
        if rows:
            place, entry, limb, n = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place, pa.int32()), pa.array(entry, pa.int32()), pa.array(limb, pa.int32()), pa.array(n, pa.int64())],
                names=["place", "entry", "limb", "n"],
            )

    pieces = assigned.select("v", "codes").mapInArrow(add_up, "place int, entry int, limb int, n long")
    sums, counts = np.zeros((parts * size, width // parts), object), np.zeros(parts * size, object)
    for r in pieces.groupBy("place", "entry", "limb").agg(F.sum("n").alias("n")).collect():  # a few numbers per entry
        if r.place < 0:
            counts[r.entry] = r.n
        else:
            sums[r.entry, r.place] += r.n << (LIMB_BITS * r.limb)
    used = counts > 0
    new = np.concatenate(old)
    new[used] = sums[used] // counts[used][:, None]
    return list(new.reshape(parts, size, -1))


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks that decode them.

    ``vectors`` has ``vec_id`` and ``embedding``. The result keeps its other columns and has
    ``code`` (one byte per part) and ``error`` (squared distance to the decoded vector, at most
    the largest long) in place of ``embedding``. The codebooks, one per part, hold integers: components times 256,
    rounded down. They start from the vectors with the smallest ids, so at most 256 ``entries``.

    Vectors that are null or hold a null, infinite or undefined component are left out. Shorter
    vectors count as filled up with zeros. Repeated rows count as often as they occur, and rows
    without an id start no codebook unless there are too few others. No vectors give no rows
    and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of one byte tells 1 to 256 entries apart")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in ("embedding", "code", "error")]
    kept = vectors.where(finite).select(F.struct(*others).alias("row"), F.col("embedding").alias("v"))
    longest = kept.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        empty = kept.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, [np.zeros((0, 0), object)] * parts
    width = max(1, -(-longest // parts)) * parts
    first = kept.orderBy(F.col("row.vec_id").asc_nulls_last(), "v").limit(entries).select("v").toArrow()["v"].combine_chunks()
    books = Codebooks(list(exact(whole_components(first, width)).reshape(len(first), parts, -1).swapaxes(0, 1)))
    state = kept
    for _ in range(rounds):
        state = landed(_assigned(state, books, width), "vector-codes")
        books.history.append(_means(state, books.history[-1], width))
    return _assigned(state, books, width).select("row.*", F.col("codes").alias("code"), "error"), books.history[-1]


def decoded(code: bytes, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[c] for book, c in zip(codebooks, code)]).astype(np.float64) / SCALE


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` as codes of 16 bytes, with the error of each vector and of each label."""
    coded, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = landed(coded, "coded-vectors")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel())
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
