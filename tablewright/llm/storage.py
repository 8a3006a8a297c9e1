"""Intermediate tables on the storage that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.session import run_folder


def landed(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later steps then all see the same rows, also after an executor is lost, and none of them
    repeats the work before this one.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
