"""Paced requests per key, run on the executors.

Each key is requested once by whichever task holds it. The keys are spread over a fixed
number of tasks and each task paces itself at ``requests_per_second / partitions``, so the
whole job stays under the service's rate however the tasks are scheduled. A failing key
does not stop the others: its error text is kept in ``error`` and its payload is NULL.
Land the result before using it, so retried stages never repeat requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def _paced_fetch_fn(fetcher: Callable[[dict], str], interval: float):
    """A per-partition request loop, built as a closure so it ships to executors by value."""

    def fetch_partition(batches):
        import time

        last = 0.0
        for pdf in batches:
            payloads, errors = [], []
            for record in pdf.to_dict("records"):
                wait = last + interval - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                try:
                    payloads.append(fetcher(record))
                    errors.append(None)
                except Exception as exc:
                    payloads.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(payload=payloads, error=errors)

    return fetch_partition


def fetch_by_key(
    keys: DataFrame,
    key_columns: Sequence[str],
    fetcher: Callable[[dict], str],
    requests_per_second: float,
    partitions: int,
) -> DataFrame:
    """Request ``fetcher(row)`` once per distinct key, at most ``requests_per_second`` overall.

    Returns the key columns with ``payload`` (the response text) and ``error``.
    """
    distinct = keys.select(*key_columns).distinct()
    schema = StructType(
        list(distinct.schema.fields)
        + [StructField("payload", StringType(), True), StructField("error", StringType(), True)]
    )
    interval = partitions / float(requests_per_second)
    return distinct.repartition(partitions, *key_columns).mapInPandas(_paced_fetch_fn(fetcher, interval), schema)
