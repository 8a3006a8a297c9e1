"""From raw documents to packed training sequences.

Each stage takes what the one before it left, and its output is written before the next one
reads it, so a lost executor never sets the pipeline back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.boilerplate_lines import remove_shared_lines
from tablewright.llm.mixing import mix_sources, take_mix
from tablewright.llm.near_duplicates import without_near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.quality_classifier import good_documents
from tablewright.llm.storage import landed
from tablewright.llm.tokens import default_vocabulary
from tablewright.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a classifier trained on ``labels`` rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines out of the texts that many sources share."""
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their shares."""
    return take_mix(docs, mix_sources(docs)[1])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token ids in training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", quality),
    ("shared_lines", shared_lines),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
