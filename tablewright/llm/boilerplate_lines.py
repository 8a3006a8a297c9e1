"""Removing lines that many sites share.

A line that stands on many sites is boilerplate: a licence, a notice, a menu. One sketch per
line hash estimates how many distinct sites it stands on; sketches of parts of the corpus
merge, so a line on every page costs no more than any other. Where the estimate lies near the
threshold, the sites are counted exactly.

An article copied to many sites takes all its lines there, and they are no boilerplate. So the
text around a line counts too: all copies of the text it most often stands in count as one
site. A line known only from copies of one text stays, for document-level duplicate removal to
judge; every other shared line goes, however much of a page it makes up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.storage import landed
from tablewright.sources.tables import read_table

MIN_SITES = 5
SHINGLE_WORDS = 5
SKETCH_SHINGLES = 128
COPY_SHARE = 0.5
SLACK = 50
WORD = r"[^\s\p{P}]+"
SKETCH_BITS = 10
MARGIN = 0.15
# About 40 MB on every executor.
BROADCAST_KEYS = 1_000_000


def _site() -> Column:
    return F.coalesce(F.xxhash64("source"), F.lit(0)).alias("site")


def _lines(documents: DataFrame, *columns: Column) -> DataFrame:
    """One row per line that is not blank, with the hash of its trimmed text."""
    lines = documents.select(*columns, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    trimmed = F.trim("line")
    return lines.where(trimmed.rlike(r"\S")).withColumn("line_hash", F.xxhash64(trimmed))


def shared_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` sites; a null site counts as one site."""
    lines = _lines(documents, _site()).select("line_hash", "site")
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = lines.groupBy("line_hash").agg(sites.alias("sites")).where(F.col("sites") >= min_sites * (1 - MARGIN) - 1)
    spread = landed(spread, "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN) + 1).select("line_hash")
    exact = lines.join(near, "line_hash", "left_semi").distinct().groupBy("line_hash").count().where(F.col("count") >= min_sites)
    return spread.where(F.col("sites") > min_sites * (1 + MARGIN) + 1).select("line_hash").union(exact.select("line_hash"))


def _shingles(text: Column) -> Column:
    """Hashes of the runs of five words within each line of ``text``; a shorter line has one."""
    words = F.transform(F.split(text, "\n"), lambda line: F.regexp_extract_all(line, F.lit(WORD), F.lit(0)))
    starts = lambda ws: F.slice(ws, F.lit(1), F.greatest(F.size(ws) - SHINGLE_WORDS + 1, F.lit(1)))
    run = lambda ws: F.transform(starts(ws), lambda w, i: F.hash(w, *[F.get(ws, i + k) for k in range(1, SHINGLE_WORDS)]))
    return F.array_distinct(F.flatten(F.transform(words, run)))


def _in_different_texts(documents: DataFrame, places: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that reach ``min_sites`` sites when all copies of their most usual text count as one."""
    pairs = places.groupBy("line_hash", "text_key", "site").agg(F.max("whole").alias("whole"), F.max("size").alias("size"), F.max("n_words").alias("n_words"))
    pairs = landed(pairs, "line-texts")
    usual = pairs.groupBy("line_hash").agg(F.mode("whole", True).alias("whole"))
    models = pairs.join(usual, ["line_hash", "whole"]).groupBy("line_hash").agg(F.min("text_key").alias("model"), F.min("whole").alias("model_whole"))
    models = landed(models, "line-models")

    # without the line, copies are about equally long: that alone settles most lines
    rest, model_rest = F.col("whole") - F.col("size") + SLACK, F.col("model_whole") - F.col("size") + SLACK
    apart = F.least(rest, model_rest) < COPY_SHARE * F.greatest(rest, model_rest)
    sized = pairs.join(models, "line_hash").withColumn("apart", apart)
    enough = lambda rows: rows.distinct().groupBy("line_hash").count().where(F.col("count") >= min_sites - 1).select("line_hash")
    settled = landed(enough(sized.where("apart").select("line_hash", "site")), "lines-settled")

    unsettled = landed(sized.join(settled, "line_hash", "left_anti"), "lines-unsettled")
    near = unsettled.where("NOT apart")
    wanted = landed(near.select("text_key").distinct(), "texts-to-compare")
    if wanted.count() <= BROADCAST_KEYS:  # then the texts need no shuffle to be found
        wanted = F.broadcast(wanted)
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text").join(wanted, "text_key", "left_semi")
    shingles = texts.select("text_key", _shingles(F.col("text")).alias("all"))
    sketch = F.slice(F.array_sort("all"), 1, SKETCH_SHINGLES)
    sketches = landed(shingles.select("text_key", F.size("all").alias("n"), sketch.alias("sketch")).dropDuplicates(["text_key"]), "text-sketches")
    model_sketches = sketches.select(F.col("text_key").alias("model"), F.col("n").alias("model_n"), F.col("sketch").alias("model_sketch"))
    compared = near.select("text_key", "model").distinct().join(sketches, "text_key").join(model_sketches, "model")
    sample = F.slice(F.array_sort(F.array_union("sketch", "model_sketch")), 1, SKETCH_SHINGLES)
    alike = F.size(F.array_intersect(sample, F.array_intersect("sketch", "model_sketch"))) / F.greatest(F.size(sample), F.lit(1))
    total = F.col("n") + F.col("model_n")
    compared = landed(compared.select("text_key", "model", total.alias("total"), (total * alike / (1 + alike)).alias("common")), "texts-compared")
    # the line itself is left out of what the two texts have in common
    own = F.greatest(F.col("n_words") - SHINGLE_WORDS + 1, F.least("n_words", F.lit(1)))
    unlike = F.col("common") - own < COPY_SHARE * (F.col("total") - F.col("common") - own) - 1e-6
    different = near.join(compared, ["text_key", "model"]).where(unlike).select("line_hash", "site")
    return settled.union(enough(different.union(unsettled.where("apart").select("line_hash", "site"))))


def remove_shared_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` with the lines removed that at least ``min_sites`` sources share in different texts.

    Keeps all rows and columns; only ``text`` changes. Null and empty texts and blank lines stay
    as they are. Rows are told apart by id and text, so null and repeated ids do no harm.
    """
    spread = landed(shared_lines(documents, min_sites), "shared-lines")
    key = [F.xxhash64("doc_id", "text").alias("key_a"), F.xxhash64("text", "doc_id").alias("key_b")]
    lines = _lines(documents, *key, F.xxhash64("text").alias("text_key"), _site(), F.length("text").alias("whole"))
    lines = lines.withColumns({"size": F.length("line"), "n_words": F.regexp_count("line", F.lit(WORD))}).drop("line")
    places = landed(lines.join(spread, "line_hash", "left_semi"), "shared-line-places")
    found = places.join(_in_different_texts(documents, places, min_sites), "line_hash", "left_semi")
    removed = found.groupBy("key_a", "key_b").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    # a flag per line up to the last removed one: falses for the gap before each, then true
    before = lambda i: F.when(i > 0, F.get("gone", i - 1)).otherwise(F.lit(-1))
    flags = F.flatten(F.transform("gone", lambda x, i: F.array_append(F.array_repeat(F.lit(False), x - before(i) - 1), F.lit(True))))
    removed = removed.select("key_a", "key_b", flags.alias("flags"))
    row = documents.select(F.struct("*").alias("row"), *key)
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.coalesce(F.get("flags", i), F.lit(False)))
    text = F.when(F.col("flags").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    fields = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]
    return row.join(removed, ["key_a", "key_b"], "left").select(*fields)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the lines that five or more sources share."""
    return remove_shared_lines(read_table(spark, data_dir, "documents"))
