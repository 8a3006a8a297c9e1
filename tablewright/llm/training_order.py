"""Writing a corpus as binary shards in its training order.

The ids of all documents, each ended by id 0, are lined up by a hash of id and text and cut
into sequences of equal length. A keyed permutation gives every sequence a slot in
``0 .. n-1``: a Feistel network shuffles the smallest even-bit range that holds ``n`` numbers,
and a result outside ``0 .. n-1`` is permuted again until it falls inside. The same documents
and key give the same records in the same slots, however the input is split into files.

Each range of slots becomes one shard file of fixed-stride records, so a trainer reads a file
from front to back and resumes at slot ``s`` by seeking to ``(s - first slot) * stride``.
Spark's own writer commits the files, so they may lie on any storage it can write and a lost
task leaves nothing half written.

The ids cross the network once. They are stored where they are made, bucketed by part (up to
4096 documents of one task); only the lengths are sorted, and each part's places in the line
come back to its bucket. Documents then know their sequences, and send their ids to the shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.llm.tokens import default_vocabulary, encoder, with_end_marks
from tablewright.llm.words import mix, text_slices
from tablewright.operators.ranking import with_global_positions
from tablewright.session import run_folder
from tablewright.sources.tables import read_table

SEQUENCE_LENGTH = 2048
SLOTS_PER_SHARD = 4096
ROUNDS = 6
RECORD_END = "\n"

PART_DOCUMENTS = 4096

ENCODED = "part long, place int, doc_id long, line_key long, n_ids long, ids binary"
PIECES = "slot long, at int, doc_id long, n_ids int, crc long, ids binary"


def stride(length: int) -> int:
    """Bytes of one record: two for each id, and the end mark."""
    return 2 * length + len(RECORD_END)


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Each number's slot under the permutation of ``0 .. n-1`` that ``key`` selects."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key % (1 << 64)], np.uint64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        return (left << shift) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def encoded(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Each document's ids with its end mark, numbered by part and place in the part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), 0
        with encoder(vocabulary) as words:
            if len(words) > 1 << 16:
                raise ValueError("ids of this vocabulary do not fit two bytes")
            for batch in batches:
                for rows in text_slices(batch, "text"):
                    ids, counts = with_end_marks(*words.encode(rows.column("text")))
                    edges = np.concatenate([[0], 2 * np.cumsum(counts)]).astype(np.int32)
                    number = np.arange(seen, seen + rows.num_rows)
                    seen += rows.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array((task << 32) + number // PART_DOCUMENTS),
                            pa.array((number % PART_DOCUMENTS).astype(np.int32)),
                            rows.column("doc_id"),
                            rows.column("line_key"),
                            pa.array(counts.astype(np.int64)),
                            pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u2"))]),
                        ],
                        names=["part", "place", "doc_id", "line_key", "n_ids", "ids"],
                    )

    doc_id, text = F.col("doc_id").cast("long"), F.col("text").cast("string")
    texts = documents.select(doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(doc_id, text).alias("line_key"))
    return texts.mapInArrow(encode, ENCODED)


def pieces(placed: DataFrame, n: int, key: int, length: int) -> DataFrame:
    """Cut each document's ids where sequences end; every piece knows its slot and its place there.

    ``crc`` is what the piece adds to its record's checksum: checksums of records of equal
    length combine by exclusive or, so they need no record in one piece.
    """
    empty = zlib.crc32(bytes(2 * length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for rows in (part for batch in batches for part in text_slices(batch, "ids")):
            start, count = rows.column("start").to_numpy(), rows.column("n_ids").to_numpy()
            first = start // length
            parts = (start + count - 1) // length - first + 1
            row = np.repeat(np.arange(len(parts)), parts)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            begin = np.maximum(sequence * length, start[row])
            size = np.minimum((sequence + 1) * length, (start + count)[row]) - begin
            at = begin - sequence * length
            ids = [x.as_buffer() for x in rows.column("ids")]
            raw = [bytes(ids[r][2 * a : 2 * (a + m)]) for r, a, m in zip(row.tolist(), (begin - start[row]).tolist(), size.tolist())]
            alone = [zlib.crc32((bytes(2 * a) + x).ljust(2 * length, b"\0")) ^ empty for a, x in zip(at.tolist(), raw)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(permuted(sequence, n, key)),
                    pa.array(at.astype(np.int32)),
                    rows.column("doc_id").take(pa.array(row)),
                    pa.array(size.astype(np.int32)),
                    pa.array(alone, pa.int64()),
                    pa.array([pack(x) for x in raw], pa.binary()),
                ],
                names=["slot", "at", "doc_id", "n_ids", "crc", "ids"],
            )

    return placed.mapInArrow(cut, PIECES)


def records(ordered: DataFrame, length: int) -> DataFrame:
    """Join pieces that come by slot and place into whole records; the last sequence is filled up with id 0."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        slot, record = None, []
        for batch in batches:
            done = []
            for s, ids in zip(batch.column("slot").to_pylist(), batch.column("ids").to_pylist()):
                if s != slot and record:
                    done.append(b"".join(record).ljust(2 * length, b"\0"))
                    record = []
                slot = s
                record.append(unpack(ids))
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], names=["value"])
        if record:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(record).ljust(2 * length, b"\0")], pa.binary())], names=["value"])

    return ordered.mapInArrow(join, "value binary").select(F.col("value").cast("string").alias("value"))


def write_training_order(
    documents: DataFrame,
    path: str,
    vocabulary: str,
    key: int = 0,
    length: int = SEQUENCE_LENGTH,
    slots_per_shard: int = SLOTS_PER_SHARD,
) -> DataFrame:
    """Write ``documents`` as shards under ``path``; return where each sequence lies.

    The result has one row per sequence: ``slot``, ``shard`` (the number in the file name),
    ``byte_offset``, the ``doc_ids`` it holds ids of, ``n_ids`` before filling up, and the
    checksum of its ids. A null text counts as empty and leaves only its end mark; null and
    repeated ids are kept as they are. An empty table writes no records.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "training-ids")
    table = f"default.training_ids_{folder.rpartition('/')[2].replace('-', '_')}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        encoded(documents, vocabulary)
        .write.bucketBy(buckets, "part")
        .options(path=folder, compression="zstd")
        .saveAsTable(table, format="parquet")
    )
    try:
        ids = spark.table(table)
        total = ids.agg(F.coalesce(F.sum("n_ids"), F.lit(0))).first()[0]
        n = -(-total // length)
        line = with_global_positions(ids.select("line_key", "doc_id", "part", "place", "n_ids"), ["line_key", "doc_id", "part", "place"], "n_ids")
        in_part = F.array_sort(F.collect_list(F.struct("place", F.col("_start").alias("start"))))  # at most PART_DOCUMENTS
        starts = line.groupBy("part").agg(F.transform(in_part, lambda x: x["start"]).alias("starts"))
        placed = ids.join(starts.hint("shuffle_hash"), "part").select("doc_id", "n_ids", "ids", F.col("starts")[F.col("place")].alias("start"))
        cut = pieces(placed, n, key, length)
        shard = (F.col("slot") / slots_per_shard).cast("int")
        ordered = cut.select("slot", "at", "ids").repartitionById(max(1, -(-n // slots_per_shard)), shard).sortWithinPartitions("slot", "at")
        records(ordered, length).write.text(path, lineSep=RECORD_END)
        index = cut.groupBy("slot").agg(
            F.array_sort(F.collect_list(F.struct("at", "doc_id"))).alias("held"),  # at most ``length``
            F.sum("n_ids").cast("int").alias("n_ids"),
            F.bit_xor("crc").alias("crc"),
        )
        return landed(
            index.select(
                "slot",
                shard.alias("shard"),
                (F.col("slot") % slots_per_shard * stride(length)).alias("byte_offset"),
                F.transform("held", lambda x: x["doc_id"]).alias("doc_ids"),
                "n_ids",
                F.col("crc").bitwiseXOR(F.lit(zlib.crc32(bytes(2 * length)))).alias("ids_crc32"),
            ),
            "training-index",
        )
    finally:
        spark.sql(f"DROP TABLE {table}")  # the catalog entry; its files stay with the run's others


def read_shard(file: str, length: int = SEQUENCE_LENGTH, first: int = 0) -> np.ndarray:
    """The sequences of a local copy of a shard from record ``first`` on, mapped, not loaded."""
    return np.memmap(file, np.dtype([("ids", "<u2", length), ("end", "u1")]), mode="r", offset=first * stride(length))["ids"]


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` in training order and list every sequence."""
    documents = read_table(spark, data_dir, "documents")
    return write_training_order(documents, run_folder(spark, "training-shards"), default_vocabulary())
