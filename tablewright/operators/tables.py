"""Table maintenance on Parquet folders: declared schemas, additive schema growth,
keyed upserts that rewrite only touched partitions, replace-by-key loads, retention.

A managed table is a folder of Parquet data plus its declared schema, kept beside it in
``_schema`` (hidden from Parquet readers) as numbered versions that are never overwritten; the
newest complete one counts, and it is written before any data that needs it. Reading through the declared schema makes old
files show newly added columns as NULL. Upserts are computed as a join, written to a
staging folder first, and then swapped in partition by partition with dynamic partition
overwrite, so a failed run leaves the staged result to retry from.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.session import delete_own_folder, list_subfolders, new_run_id, path_exists


def any_null(columns: Sequence[str]):
    """True when any of the columns is NULL."""
    cond = F.col(columns[0]).isNull()
    for c in columns[1:]:
        cond = cond | F.col(c).isNull()
    return cond


class SchemaConflict(ValueError):
    """A column shared by two schemas has different types."""


class SchemaMissing(ValueError):
    """A table has data but no declared schema."""


class KeyViolation(ValueError):
    """A batch carries NULL or repeated keys."""


# ---------------------------------------------------------------- schemas


def widen_schema(target: StructType, incoming: StructType) -> tuple[StructType, list[str]]:
    """Target columns in their order, then incoming-only columns in incoming order.

    Columns are matched by name; nothing is dropped or retyped, and a type difference on a
    shared column raises :class:`SchemaConflict`.
    """
    have = {f.name: f for f in target.fields}
    added = []
    for f in incoming.fields:
        if f.name in have:
            if have[f.name].dataType != f.dataType:
                raise SchemaConflict(
                    f"column {f.name}: {have[f.name].dataType.simpleString()} vs {f.dataType.simpleString()}"
                )
        else:
            added.append(f.name)
    fields = list(target.fields) + [StructField(f.name, f.dataType, True) for f in incoming.fields if f.name in added]
    return StructType(fields), added


def schema_rows(schema: StructType, added: Sequence[str]) -> list[tuple]:
    """(position, column_name, data_type, added) for each column."""
    return [(i + 1, f.name, f.dataType.simpleString(), f.name in added) for i, f in enumerate(schema.fields)]


def _schema_dir(table: str) -> str:
    return f"{table.rstrip('/')}/_schema"


def declared_schema(spark: SparkSession, table: str) -> StructType | None:
    """The newest completely written schema of a managed table, or None when it has none."""
    for version in sorted(list_subfolders(spark, _schema_dir(table)), reverse=True):
        path = f"{_schema_dir(table)}/{version}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return StructType.fromJson(json.loads(spark.read.text(path).first()["value"]))
    return None


def declare_schema(spark: SparkSession, table: str, schema: StructType) -> None:
    """Record the next version of a managed table's schema."""
    newest = max(list_subfolders(spark, _schema_dir(table)), default="0")
    text = spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
    text.write.text(f"{_schema_dir(table)}/{int(newest) + 1:08d}")


def create_table_if_absent(
    spark: SparkSession, table: str, schema: StructType, partition_by: Sequence[str] = ()
) -> bool:
    """Create an empty managed table with ``schema`` unless one exists; True when created.

    A folder that holds partitions but no schema is no absent table: it is left as it is, and
    :class:`SchemaMissing` is raised.
    """
    if declared_schema(spark, table) is not None:
        return False
    if any(not name.startswith(("_", ".")) for name in list_subfolders(spark, table)):
        raise SchemaMissing(f"{table} holds data but no declared schema; declare one first")
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(table)
    declare_schema(spark, table, schema)
    return True


def read_managed(spark: SparkSession, table: str) -> DataFrame:
    """Read a managed table through its declared schema, in declared column order."""
    schema = declared_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"no managed table at {table}")
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def read_partitions(spark: SparkSession, table: str, partition_col: str, values: Sequence) -> DataFrame:
    """Rows of a managed table in the given partitions only.

    One listing of the table folder tells whether any of the partitions exist; when none do
    (a first load), nothing is read. Otherwise the partition filter prunes the scan.
    """
    schema = declared_schema(spark, table)
    if schema is None:
        raise FileNotFoundError(f"no managed table at {table}")
    if values and all(isinstance(v, (dt.date, int)) and not isinstance(v, bool) for v in values):
        present = set(list_subfolders(spark, table))
        folders = {f"{partition_col}={v.isoformat() if isinstance(v, dt.date) else v}" for v in values}
        if not present & folders:
            return spark.createDataFrame([], schema)
    return read_managed(spark, table).where(F.col(partition_col).isin(list(values)))


def evolve_table(spark: SparkSession, table: str, incoming: StructType) -> list[str]:
    """Add to a managed table the columns ``incoming`` has and it lacks; returns their names."""
    current = declared_schema(spark, table)
    if current is None:
        raise FileNotFoundError(f"no managed table at {table}")
    widened, added = widen_schema(current, incoming)
    if added:
        declare_schema(spark, table, widened)
    return added


# ---------------------------------------------------------------- upserts


def check_batch_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Reject a batch with a NULL key or a key carried by two rows, so a replay changes nothing."""
    report = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") > 1).alias("repeated"),
        F.count_if(any_null(keys)).alias("null_keys"),
    ).collect()[0]
    if report["repeated"] or report["null_keys"]:
        raise KeyViolation(f"batch has {report['repeated']} repeated and {report['null_keys']} NULL keys")


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Matched keys take every batch column (NULLs included); target-only columns survive;
    batch-only keys are inserted; target-only rows are kept. Nothing is deleted."""
    flagged = batch.withColumn("_in_batch", F.lit(True))
    joined = target.alias("t").join(flagged.alias("b"), list(keys), "full_outer")
    out = []
    for c in columns:
        if c in keys:
            out.append(F.col(c))
        elif c in batch.columns and c in target.columns:
            out.append(F.when(F.col("b._in_batch"), F.col(f"b.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c))
        elif c in batch.columns:
            out.append(F.col(f"b.`{c}`").alias(c))
        else:
            out.append(F.col(f"t.`{c}`").alias(c))
    return joined.select(*out)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: Sequence[str] = (),
    partitions_hint: int = 0,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_col``, range-partitioned by it first.

    Range partitioning samples the data, so a heavy partition value is split over several
    tasks, and each task writes a contiguous run of partition values instead of every task
    touching every folder. The task count is at least the session's shuffle partitions and
    grows with the number of partition values written (``partitions_hint``).
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-partitions_hint // 32), 1)
    writer = df.repartitionByRange(n, partition_col, *sort_cols).write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)


def upsert_partitions(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_col: str,
) -> list[str]:
    """Upsert ``batch`` into a managed table partitioned by ``partition_col``.

    New batch columns are added to the table first. Only partitions the batch touches are
    read and merged. The merged partitions are written in full to a pending folder before any
    of them replaces the table's own; an upsert that stops in between is finished by the next
    one (:func:`finish_pending`). The partition column must be part of the key. Returns the
    columns added.
    """
    if partition_col not in keys:
        raise ValueError("the partition column must be part of the merge key")
    check_batch_keys(batch, keys)
    if declared_schema(spark, table) is None:
        create_table_if_absent(spark, table, batch.schema, [partition_col])
    finish_pending(spark, table, partition_col)
    added = evolve_table(spark, table, batch.schema)
    schema = declared_schema(spark, table)
    # the touched partitions form a partition list, small by construction
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return added
    current = read_partitions(spark, table, partition_col, touched)
    merged = merge_rows(current, batch, keys, schema.fieldNames())
    others = [k for k in keys if k != partition_col]
    pending = f"{_pending_dir(table)}/{new_run_id()}"
    write_partitioned(merged, pending, partition_col, others, len(touched))
    swap_in(spark, table, pending, partition_col)
    delete_own_folder(spark, pending)
    return added


def _pending_dir(table: str) -> str:
    return f"{table.rstrip('/')}/_pending"


def swap_in(spark: SparkSession, table: str, pending: str, partition_col: str) -> None:
    """Replace the table's partitions by the pending ones and mark these as applied."""
    rows = spark.read.schema(declared_schema(spark, table)).parquet(pending)
    write_partitioned(rows, table, partition_col, dynamic=True)
    rows.limit(0).write.mode("overwrite").parquet(f"{pending}/_applied")


def finish_pending(spark: SparkSession, table: str, partition_col: str) -> None:
    """Swap in partitions that an interrupted upsert wrote completely but did not apply."""
    for name in sorted(list_subfolders(spark, _pending_dir(table))):
        pending = f"{_pending_dir(table)}/{name}"
        if path_exists(spark, f"{pending}/_SUCCESS") and not path_exists(spark, f"{pending}/_applied/_SUCCESS"):
            swap_in(spark, table, pending, partition_col)


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row per key in ``order`` (rows with a NULL key are dropped).

    An aggregation with a partial step per task, so a key repeated many times is reduced
    before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns])
    latest = (
        rows.where(~any_null(keys))
        .groupBy(*keys)
        .agg(F.max_by(payload, F.struct(*order)).alias("_r"))
    )
    return latest.select("_r.*")


def replace_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Load ``rows`` into ``target`` by whole-row replace on ``keys``; the last row in ``order`` wins.

    Columns of the target that the rows do not supply become NULL for replaced keys.
    """
    latest = latest_by_key(rows, keys, order).drop(*[c for c in order if c not in target.columns])
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest.select(*[c for c in target.columns if c in latest.columns]), allowMissingColumns=True).select(
        *target.columns
    )


# ---------------------------------------------------------------- versioned tables


def current_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest completely written version of a versioned table, or None."""
    root = table.rstrip("/")
    versions = [v for v in list_subfolders(spark, table) if v.startswith("v=") and path_exists(spark, f"{root}/{v}/_SUCCESS")]
    if not versions:
        return None
    newest = max(versions, key=lambda v: int(v[2:]))
    return f"{root}/{newest}"


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of a versioned table; readers switch to it at once."""
    spark = df.sparkSession
    versions = [int(v[2:]) for v in list_subfolders(spark, table) if v.startswith("v=")]
    path = f"{table.rstrip('/')}/v={max(versions, default=0) + 1}"
    df.write.mode("overwrite").parquet(path)
    return path


# ---------------------------------------------------------------- retention


def land_loads(df: DataFrame, staging: str, ts_col: str, load_col: str = "load_day", loads_hint: int = 0) -> None:
    """Write rows to a staging table, one partition per calendar day of ``ts_col``.

    A load landed before is replaced, so landing it again changes nothing.
    """
    dated = df.withColumn(load_col, F.to_date(F.col(ts_col)))
    write_partitioned(dated, staging, load_col, [ts_col], loads_hint, dynamic=True)


def load_is_valid(load_day: Column, ttl_days: int, as_of: dt.datetime) -> Column:
    """Whether a load's start of day plus ``ttl_days`` lies after ``as_of``."""
    return load_day.cast("timestamp_ntz") + F.expr(f"interval {ttl_days} days") > F.lit(as_of).cast("timestamp_ntz")
