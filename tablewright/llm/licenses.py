"""Finding licence notices in texts, also reworded ones.

Every run of three words of every text is looked up among the runs of the known notices. A hit
at word ``p`` of the text and word ``t`` of a notice votes for the diagonal ``p - t``: where a
notice was copied, its hits share one diagonal, and inserted or missing words move the rest to
one close by. Neighbouring diagonals with enough votes are therefore merged to a span, and the
span's words are compared with the whole notice.

Short phrases are found the same way, but count only where all their words stand in a row,
which is where one diagonal has the votes of all their runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.license_notices import NOTICES, PHRASES
from tablewright.llm.storage import landed
from tablewright.llm.words import LETTERS, hash_spans, owners, runs, text_bytes, text_slices, windows
from tablewright.sources.tables import read_table

RUN = 3
SLIP = 4
MIN_SHARE = 0.75
CHUNK_RUNS = 1 << 16
KEY = ["key_a", "key_b"]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts end to end, A-Z read as a-z, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(data, offsets, LETTERS)
    return hash_spans(data, starts, ends, fold_case=True), owners(starts, offsets)[1]


def _runs_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with a single null run, then its runs in rows of bounded length."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, counts = word_hashes(part.column("text"))
            _, found = windows(words, counts, RUN)
            n, rows = np.maximum(counts - RUN + 1, 0), part.num_rows
            chunks = -(-n // CHUNK_RUNS)
            of = np.repeat(np.arange(rows), chunks)
            start = (np.arange(len(of)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK_RUNS
            edges = np.append((np.cumsum(n) - n)[of] + start, n.sum()).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(found.view(np.int64)))
            marks = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32)), pa.nulls(rows, pa.int64()))
            keys = [part.column(k) for k in KEY]
            names = [*KEY, "doc_id", "n_words", "start", "runs"]
            yield pa.RecordBatch.from_arrays([*keys, part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(np.zeros(rows, np.int64)), marks], names=names)
            if len(of):
                none = pa.nulls(len(of), pa.int64())
                yield pa.RecordBatch.from_arrays([*(k.take(pa.array(of)) for k in keys), none, none, pa.array(start, pa.int64()), lists], names=names)


def in_common(words: list[int], places: dict[int, int], length: int) -> int:
    """Length of the longest common subsequence of ``words`` and a notice whose words have the given places (bit masks)."""
    full = open_places = (1 << length) - 1
    for word in words:
        hit = open_places & places.get(word, 0)
        open_places = ((open_places + hit) | (open_places - hit)) & full
    return length - open_places.bit_count()


def _compared(notices: list[tuple[str, np.ndarray]]):
    """A function that compares the spans of each text with the notices they may be copies of."""
    places = []
    for _, words in notices:
        of: dict[int, int] = {}
        for i, w in enumerate(words.tolist()):
            of[w] = of.get(w, 0) | 1 << i
        places.append(of)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, counts = word_hashes(part.column("text"))
                begins, out = np.cumsum(counts) - counts, []
                keys = zip(*(part.column(k).to_pylist() for k in KEY))
                for key, spans, begin, count in zip(keys, part.column("spans").to_pylist(), begins.tolist(), counts.tolist()):
                    for s in spans:
                        label, notice = notices[s["notice"]]
                        low, high = max(0, s["low"]), min(count, s["high"] + len(notice))
                        same = in_common(words[begin + low : begin + high].tolist(), places[s["notice"]], len(notice))
                        share = same / (s["high"] - s["low"] + len(notice))
                        if share >= MIN_SHARE:
                            out.append((*key, label, s["first"], s["last"], share))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*KEY, "label", "first", "last", "share"])

    return compare


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Licences that each text names or quotes.

    ``documents`` has ``doc_id`` and ``text``; other columns are left out. Words are runs of
    ASCII letters and digits and of all other non-ASCII characters; case does not matter. The
    result has one row per document:

    * ``doc_id``, ``n_words``
    * ``phrases``: how many places hold one of the phrases (3 to 60 words each) word for word;
      ``first_word`` and ``last_word``: where the first and the last of these places begin
    * ``phrase_labels``: their labels, sorted
    * ``notices``: ``label, first, last, share`` of each span that agrees with a notice in at
      least three quarters of its words; ``first`` and ``last`` are the outermost words copied in runs

    Null and empty texts have no words. Repeated rows, and rows with a null or repeated id, are each judged by their own text.
    """
    spark = documents.sparkSession
    wording = [*phrases, *(text for _, text in notices)]
    words, counts = word_hashes(pa.array(wording))
    if counts.min() < RUN or counts[: len(phrases)].max(initial=0) > 60:
        raise ValueError("a phrase has 3 to 60 words, a notice at least 3")
    first, found = windows(words, counts, RUN)
    begins = np.cumsum(counts) - counts
    of = np.searchsorted(begins, first, side="right") - 1
    known = [(int(h), int(t), int(p)) for h, t, p in zip(found.view(np.int64), of, first - begins[of])]
    known = F.broadcast(spark.createDataFrame(known, "run long, wording int, place int"))  # a row per word of the notices
    labels = [*phrases.values(), *(label for label, _ in notices)]
    wanted = [(i, label, i < len(phrases), int(n), (1 << int(n) - RUN + 1) - 1 if i < len(phrases) else 0) for i, (label, n) in enumerate(zip(labels, counts))]
    wanted = F.broadcast(spark.createDataFrame(wanted, "wording int, label string, is_phrase boolean, length int, all_runs long"))

    key = [F.xxhash64("doc_id", "text").alias("key_a"), F.xxhash64("text", "doc_id").alias("key_b")]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).select("*", *key)
    found = texts.mapInArrow(_runs_of_words, "key_a long, key_b long, doc_id long, n_words long, start long, runs array<long>")
    found = found.select(*KEY, "doc_id", "n_words", "start", F.posexplode("runs").alias("at", "run")).join(known, "run", "left")
    hits = found.where("run IS NULL OR wording IS NOT NULL")
    hits = hits.select(*KEY, "doc_id", "n_words", "wording", "place", (F.col("start") + F.col("at") - F.col("place")).alias("diagonal"))
    hits = landed(hits, "license-votes")

    votes = hits.where("wording IS NOT NULL").groupBy(*KEY, "wording", "diagonal")
    votes = votes.agg(
        F.count("*").alias("votes"),
        F.bit_or(F.expr("IF(place < 60, shiftleft(1L, place), 0L)")).alias("seen"),
        F.min(F.col("diagonal") + F.col("place")).alias("first"),
        F.max(F.col("diagonal") + F.col("place") + RUN - 1).alias("last"),
    )
    votes = landed(votes.join(wanted, "wording"), "license-diagonals")
    whole = votes.where("is_phrase AND seen = all_runs").groupBy(*KEY).agg(
        F.count("*").alias("phrases"),
        F.min("diagonal").alias("first_word"),
        F.max("diagonal").alias("last_word"),
        F.sort_array(F.collect_set("label")).alias("phrase_labels"),
    )

    line = Window.partitionBy(*KEY, "wording").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SLIP, F.lit(True)).cast("long")
    merged = votes.where("NOT is_phrase").withColumn("apart", apart).withColumn("span", F.sum("apart").over(line))
    merged = merged.groupBy(*KEY, "wording", "span", "length").agg(
        F.sum("votes").alias("votes"),
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    # a changed word costs at most as many votes as a run has words
    enough = merged.where(F.col("votes") >= F.greatest(F.lit(1), F.col("length") - RUN + 1 - RUN * F.floor((1 - MIN_SHARE) * F.col("length"))))
    spans = enough.groupBy(*KEY).agg(F.collect_list(F.struct((F.col("wording") - len(phrases)).alias("notice"), "low", "high", "first", "last")).alias("spans"))
    spans = landed(spans, "license-spans")
    ends = np.cumsum(counts)
    quoted = [(label, words[a:b]) for label, a, b in zip(labels, begins, ends)][len(phrases) :]
    compared = texts.select(*KEY, "text").join(spans, KEY).mapInArrow(_compared(quoted), "key_a long, key_b long, label string, first long, last long, share double")
    compared = compared.groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("label", "first", "last", "share"))).alias("notices"))

    rows = hits.where("wording IS NULL").select(*KEY, "doc_id", "n_words")
    return rows.join(whole, KEY, "left").join(compared, KEY, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("phrases", F.lit(0)).alias("phrases"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", F.array().cast("array<string>")).alias("phrase_labels"),
        F.coalesce("notices", F.array().cast(compared.schema["notices"].dataType)).alias("notices"),
    )


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or quoted in every text of ``documents``, with a score of how sure the best one is."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    labels = F.array_sort(F.array_distinct(F.concat("phrase_labels", F.col("notices.label"))))
    return found.select(
        "doc_id",
        "n_words",
        F.col("phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
    )
