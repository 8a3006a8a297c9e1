"""Packing and training order, checked against plain encoding and by reading the shards back."""

import glob
import os
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.packing import pack_documents, plan_sequences
from tablewright.llm.tokens import default_vocabulary, encoder
from tablewright.llm.training_order import permuted, read_shard, write_training_order

from .conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def plain_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lru_cache(None)(lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])


def test_word_encoder_equals_the_tokenizer(plain_ids, spark, sf_dir):
    import pyarrow as pa

    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").limit(200).collect()]
    texts += [*ODD_TEXTS, "a<|endoftext|>b <|x", "ΑΣ Σ", "é İ \x01 12ab's!?", "don't"]
    with encoder(default_vocabulary()) as words:
        ids, counts = words.encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert all(p.tolist() == plain_ids(t)[:-1] for p, t in zip(parts, texts, strict=True))


def test_packed_pieces_fill_sequences_without_gaps(odd_documents, plain_ids):
    import zlib

    rows = pack_documents(odd_documents, default_vocabulary(), 64).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    sequences = {}
    for r in rows:
        ids = plain_ids(texts[r.doc_id])[r.start : r.start + r.length]
        assert len(ids) == r.length and r.start == r.piece * 64
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.length for r in rows) == sum(len(plain_ids(r.text)) for r in odd_documents.collect())


def test_no_documents_pack_into_nothing(no_documents):
    assert pack_documents(no_documents, default_vocabulary()).count() == 0


def test_plan_uses_every_piece_and_few_sequences():
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(1, 513, 20_000), minlength=513)
    plan = plan_sequences(histogram, 512)
    used = np.zeros(513, int)
    for repeats, lengths in plan:
        assert sum(lengths) <= 512
        np.add.at(used, lengths, repeats)
    assert (used == histogram).all()
    least = (histogram * np.arange(513)).sum() / 512
    assert sum(repeats for repeats, _ in plan) < 1.01 * least


@pytest.mark.parametrize("n", [1, 2, 3, 17, 4097])
def test_permutation_gives_every_slot_once(n):
    slots = permuted(np.arange(n), n, 7)
    assert sorted(slots.tolist()) == list(range(n))
    assert n < 17 or (slots != permuted(np.arange(n), n, 8)).any()


def test_shards_hold_all_ids_at_their_slots(odd_documents, plain_ids, tmp_path):
    out = str(tmp_path / "shards")
    index = write_training_order(odd_documents, out, default_vocabulary(), key=3, length=32, slots_per_shard=50).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert sum(len(read_shard(f, 32)) for f in files) == len(index)
    import zlib

    for r in index[::7]:
        record = read_shard(files[r.shard], 32, r.slot % 50)[0]
        assert r.byte_offset == r.slot % 50 * 65 and zlib.crc32(record.tobytes()) == r.ids_crc32
    assert sum(r.n_ids for r in index) == sum(len(plain_ids(r.text)) for r in odd_documents.collect())
    assert {d for r in index for d in r.doc_ids} == {r.doc_id for r in odd_documents.select(F.col("doc_id")).collect()}


@pytest.mark.parametrize("partitions", [1, 2, 3])
def test_records_are_the_plain_ids_in_permuted_order(spark, plain_ids, tmp_path, partitions):
    texts = [f"text {i} " * (i % 23) for i in range(90)] + ["long text " * 300, None]
    documents = spark.createDataFrame([*enumerate(texts), (None, "no id"), (7, "text 7 " * 7)], "doc_id long, text string")
    out = str(tmp_path / "shards")
    split = documents.repartition(partitions)
    index = {r.slot: r for r in write_training_order(split, out, default_vocabulary(), key=5, length=16, slots_per_shard=1000).collect()}
    line = sorted(documents.select(F.xxhash64("doc_id", "text"), "doc_id", "text").collect(), key=lambda r: r[0])
    ids = [x for r in line for x in plain_ids(r.text)]
    owner = [i for i, r in enumerate(line) for _ in plain_ids(r.text)]
    n = -(-len(ids) // 16)
    ids += [0] * (16 * n - len(ids))
    (file,) = glob.glob(os.path.join(out, "part-*"))
    records = read_shard(file, 16)
    assert len(records) == len(index) == n
    for i, slot in enumerate(permuted(np.arange(n), n, 5).tolist()):
        assert records[slot].tolist() == ids[16 * i : 16 * i + 16]
        assert index[slot].doc_ids == [line[x].doc_id for x in sorted(set(owner[16 * i : 16 * i + 16]))]


def test_no_documents_write_no_records(no_documents, tmp_path):
    assert write_training_order(no_documents, str(tmp_path / "none"), default_vocabulary()).count() == 0
