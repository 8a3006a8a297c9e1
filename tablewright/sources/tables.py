"""Reading the raw Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    The scan is lazy: Catalyst prunes it to the columns a job uses and pushes the job's
    filters into the Parquet reader.
    """
    return spark.read.parquet(table_path(data_dir, name))
