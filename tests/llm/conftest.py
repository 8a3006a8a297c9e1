"""Fixtures of the corpus jobs: small document tables with odd rows."""

import pytest

ODD_TEXTS = [
    "a plain line of words",
    None,
    "",
    "   \n\t \n",
    "é ü   wide blank \U0001f600 end",
    "word " * 5000,
    "x" * 300_000,
    "a plain line of words",
]


@pytest.fixture
def odd_documents(spark):
    """Null and repeated ids, null, empty, blank and very long texts, and columns that jobs also make."""
    rows = [(i if i != 4 else None, t, None if i == 2 else "s", "x", -1) for i, t in enumerate(ODD_TEXTS)]
    rows.append(rows[0])
    schema = "doc_id long, text string, source string, score string, size int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")
