"""Finding documents that are nearly the same, however many copies a document has.

Two documents are linked when their sets of five-word shingles overlap by at least a given
share of their union. Candidates come from similarity sketches: in round ``i`` every shingle
falls into a bin by its hash and leaves the value ``i`` plus a fraction; a bin keeps its
smallest value. Bins still empty after as many rounds as there are bins get, in one more
round each, the smallest hash of the whole set, so every coordinate of every sketch is
filled and two sketches agree in each coordinate as often as the sets overlap. Coordinates
are grouped in bands, and documents that agree in a whole band are candidates.

Every link is then confirmed on the full shingle sets. Exact copies are one candidate, a
band's documents are tied to one of them instead of to each other, and the groups this makes
are compared shingle by shingle. Only links that join two components leave a task.

A group too large for one task is dealt into blocks, and a few of its documents go to every
block. Through them nearly all copies of one document become one component at once. What is
left outside the group's largest component is then compared with the whole group, so work
grows with a group's size and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.storage import landed
from tablewright.llm.words import hash_spans, mix, owners, text_bytes, text_slices, windows, word_spans
from tablewright.sources.tables import read_table

SHINGLE_WORDS = 5
# With 46 bands of 6 coordinates, two documents at a similarity of 0.8 miss each other once in a million times.
BANDS, BAND_WIDTH = 46, 6
BLOCK_SHINGLES = 1_000_000
# One in so many blocks' worth of a large group's documents goes to every block.
PILOT_SHARE = 8
# Places in the filter of compared documents: so many for each of them, and 64 MB of bits at most.
PLACES_EACH, MOST_PLACES = 16, 1 << 29
BITMAP_BITS = 1 << 15


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text end to end, in order, and their number per text."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    _, counts = owners(starts, offsets)
    first, shingles = windows(hash_spans(data, starts, ends, fold_case=True), counts, SHINGLE_WORDS, short=True)
    cuts = np.searchsorted(first, np.concatenate([[0], np.cumsum(counts)])).tolist()
    sets = [np.unique(shingles[a:b]) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.fromiter(map(len, sets), np.int64, len(sets))


def sketches(shingles: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """A row of ``bins`` coordinates for each set; sets must not be empty."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(len(counts) * bins, empty)
    rows, values, open_rows = np.repeat(np.arange(len(counts)), counts), shingles, np.ones(len(counts), bool)
    for i in range(bins):
        z = mix(values + np.uint64((i + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        at = rows * bins + ((z >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(out, at, np.uint64(i << 32) | (z & np.uint64(0xFFFFFFFF)))
        still = (out.reshape(-1, bins) == empty).any(axis=1)
        if not still.any():
            return out.reshape(-1, bins)
        if (still != open_rows).any():
            open_rows = still
            kept = still[rows]
            rows, values = rows[kept], values[kept]
    begins = np.cumsum(counts) - counts
    for row, b in zip(*np.nonzero(out.reshape(-1, bins) == empty)):
        own = shingles[begins[row] : begins[row] + counts[row]]
        out[row * bins + b] = np.uint64((bins + b) << 32) | (mix(own + np.uint64(b)).min() >> np.uint64(32))
    return out.reshape(-1, bins)


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            shingles, counts = shingle_sets(part.column("text"))
            some = np.flatnonzero(counts)
            sums = np.zeros((2, len(counts)), np.uint64)
            bands = np.zeros((len(counts), BANDS), np.uint64)
            if len(some):
                begins = (np.cumsum(counts) - counts)[some]
                sums[0, some] = np.add.reduceat(mix(shingles), begins)
                sums[1, some] = np.add.reduceat(mix(~shingles), begins)
                grid = sketches(shingles, counts[some], BANDS * BAND_WIDTH).reshape(-1, BANDS, BAND_WIDTH)
                code = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), grid.shape[:2])
                for k in range(BAND_WIDTH):
                    code = mix(code * np.uint64(3) + grid[:, :, k])
                bands[some] = code
            ends = np.arange(len(counts) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


def joining_links(shingles: np.ndarray, counts: np.ndarray, ids: np.ndarray, percent: int, joined: int = 0) -> list[tuple[int, int]]:
    """Links among the sets that are enough to connect all that are linked.

    The first ``joined`` sets are known to be connected and are not compared with each other.
    """
    order = np.argsort(shingles, kind="stable")
    ordered, owner = shingles[order], np.repeat(np.arange(len(counts)), counts)
    edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
    many = np.diff(edge)
    group = np.empty(len(shingles), np.int64)
    group[order] = np.repeat(np.arange(len(many)), many)
    holders = owner[order]
    parent = [0] * joined + list(range(joined, len(counts)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links, end = [], 0
    for i, n in enumerate(counts.tolist()):
        own = group[end : end + n]
        end += n
        own = own[many[own] > 1]
        if i < joined or 100 * len(own) < percent * n:
            continue
        sizes = many[own]
        at = np.repeat(edge[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        shared = np.bincount(holders[at], minlength=len(counts))[:i]
        for j in np.flatnonzero(100 * shared >= percent * (n + counts[:i] - shared)).tolist():
            if (a := root(i)) != (b := root(j)):
                parent[a] = b
                links.append((int(ids[i]), int(ids[j])))
    return links


def likely_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` is a ``vertex`` of ``wanted``, and a few others.

    A place in a broadcast bitmap is marked for each wanted id, so that most other texts stay out
    of the shuffle that follows. The bitmap grows with the number of wanted ids up to 64 MB, enough for 33
    million; with many more it lets most texts through, which costs time and changes no result.
    """
    places = min(MOST_PLACES, max(BITMAP_BITS, 1 << (wanted.count() * PLACES_EACH - 1).bit_length()))
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(places))
    marked = wanted.select(place("vertex").alias("place")).groupBy(F.expr(f"place div {BITMAP_BITS}").alias("map"))
    maps = marked.agg(F.bitmap_construct_agg(F.expr(f"place % {BITMAP_BITS}")).alias("bits"))
    found = texts.withColumn("place", place("doc_id")).join(F.broadcast(maps), F.expr(f"place div {BITMAP_BITS} = map"))
    byte = f"cast(conv(hex(substring(bits, cast(place % {BITMAP_BITS} div 8 AS int) + 1, 1)), 16, 10) AS int)"
    return found.where(f"({byte} & shiftleft(1, cast(place % 8 AS int))) <> 0").select(texts.columns)


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that document.
    Reads ``doc_id`` and ``text``; other columns are ignored. A text without words, or null,
    is linked with nothing and kept. Rows that repeat an id are one document and get the same
    answer. A row without an id is kept only if no document with an id is like it.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    sets = landed(texts.mapInArrow(_set_rows, schema), "shingle-sets")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    firsts = landed(firsts, "distinct-sets")

    alone = sets.join(firsts.select(*same, F.col("first_id").alias("doc_id")), [*same, "doc_id"])
    banded = alone.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("other")).where("leader < other")
    candidates = banded.join(shared.select("band", "leader"), "band").select("doc_id", "leader")
    groups = connected_components(candidates)
    groups = groups.union(groups.select("component", "component")).distinct()

    sizes = firsts.select(F.col("first_id").alias("vertex"), "n_shingles")
    members = landed(groups.join(sizes, "vertex"), "candidate-groups")
    blocks = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    totals = members.groupBy("component").agg(blocks.alias("blocks"))
    bundles = max(1, -(-(members.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("joined", "descending"), ("doc_id", "ascending")]).combine_chunks()
        shingles, counts = shingle_sets(table.column("text").combine_chunks())
        links = joining_links(shingles, counts, table.column("doc_id").to_numpy(), percent, int(np.sum(table.column("joined").to_numpy())))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    def links_among(dealt: DataFrame) -> DataFrame:
        """Links within each ``bundle, i, j``; ``joined`` is 1 for documents known to be connected."""
        dealt = landed(dealt, "compared-blocks")
        compared = likely_among(texts, dealt).join(dealt, F.col("doc_id") == F.col("vertex")).select("doc_id", "text", "bundle", "i", "j", "joined")
        return landed(compared.groupBy("bundle", "i", "j").applyInArrow(compare, "a long, b long"), "confirmed-links")

    hashed, of_group = F.xxhash64("vertex"), -1 - F.col("component")
    together = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(of_group)
    pilot = F.pmod(F.xxhash64("vertex", F.lit("pilot")), F.col("blocks") * PILOT_SHARE) == 0
    blocks_of = F.when(pilot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(hashed, F.col("blocks")).cast("int")))
    dealt = members.join(totals, "component").select("vertex", together.alias("bundle"), F.explode(blocks_of).alias("i"))
    links = links_among(dealt.select("*", F.col("i").alias("j"), F.lit(0).alias("joined")))

    # large groups: all outside the largest component against each other and against that component
    parts = connected_components(links).select("vertex", F.col("component").alias("part"))
    large = members.join(totals.where("blocks > 1"), "component").join(parts, "vertex", "left").withColumn("part", F.coalesce("part", "vertex"))
    sized = large.groupBy("component", "part").agg(F.sum("n_shingles").alias("size"))
    in_blocks = lambda size: F.ceil(size / BLOCK_SHINGLES).cast("int")
    cores = sized.groupBy("component").agg(
        F.max_by("part", F.struct("size", "part")).alias("core"),
        in_blocks(F.max("size")).alias("inner"),
        in_blocks(F.sum("size") - F.max("size")).alias("outer"),
    )
    inside = F.col("part") == F.col("core")
    own = F.when(inside, F.col("outer") + F.pmod(hashed, F.col("inner"))).otherwise(F.pmod(hashed, F.col("outer"))).cast("int")
    partners = F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    pairs = F.transform(partners, lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    apart = large.join(cores.where("outer > 0"), "component")
    dealt = apart.select("vertex", of_group.alias("bundle"), F.explode(pairs).alias("pair"), inside.cast("int").alias("joined"))
    links = links.union(links_among(dealt.select("vertex", "bundle", "pair.i", "pair.j", "joined")))
    found = connected_components(links).select(F.col("vertex").alias("first_id"), "component")

    component = firsts.join(found, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    component_id = F.coalesce("component", "doc_id")
    return sets.join(component, same, "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, component_id.isNull()).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of each group, the one of the smallest id.

    Each row is judged by its own text, also if its id is null or stands for several texts.
    Of rows equal in id and text one is left. Texts without words, or null, all stay.
    """
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("row_key")
    groups = near_duplicate_groups(documents.select(key.alias("doc_id"), "text"), percent).where("n_shingles > 0")
    groups = landed(groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.min("component_id").alias("component"), F.count("*").alias("times")), "row-groups")
    named = documents.select("doc_id", key).join(groups, "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    firsts = landed(named.groupBy("component").agg(F.min(order).alias("first")).select(F.col("first.row_key").alias("row_key")), "first-rows")
    surplus = groups.join(firsts, "row_key", "left_anti").select("row_key")
    repeated = groups.where("times > 1").join(firsts, "row_key", "left_semi").select("row_key")
    rows = documents.select(F.struct("*").alias("row"), key)
    single = rows.join(surplus.union(repeated), "row_key", "left_anti")
    one_each = rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.select("row.*").union(one_each.select("row.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all ``documents`` that overlap by at least 85%."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), 85)
