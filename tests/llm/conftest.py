"""Small documents with odd rows."""

from __future__ import annotations

import pytest
from made_up_texts import SCHEMA, rows


@pytest.fixture(scope="session")
def docs(spark):
    """Nulls, empty and long texts, repeated rows, and extra columns with likely names."""
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
