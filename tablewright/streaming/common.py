"""Helpers shared by the streaming jobs.

Every streaming job here uses a checkpoint folder for its progress, so a restart resumes
after the last committed micro-batch, and makes each ``foreachBatch`` step idempotent by
keying what it writes on the batch id: a batch replayed after a failure overwrites exactly
what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.session import list_subfolders


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching dataset ``name`` in ``data_dir``, whether it is a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``source`` (a folder or a path pattern)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_to_completion(writer, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source yields, then stop."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def newest_rows(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """Each key's row from the newest batch that wrote it (no rows before the first batch)."""
    if not list_subfolders(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, v bigint").parquet(table)
    row = F.struct(*[c for c in rows.columns if c != "v"])
    return rows.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(F.max_by(row, "v").alias("_row")).select("_row.*")


def write_batch_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows of the keys that ``batch_id`` changed; a replay rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/v={batch_id}")
