"""Small hand-built feed tables for unit tests.

The rows are made up for the tests: invented entity ids, accounts,
references and amounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources.tables import ACCOUNT_MAP_COLUMNS
from ledgermatch.streaming.schemas import GL_SCHEMA, SWIFT_SCHEMA

LOADED = dt.datetime(2026, 7, 2, 8, 0, tzinfo=dt.timezone.utc)


def gl_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Ledger rows: each dict gives any of the feed's columns; the rest are null."""
    full = []
    for i, r in enumerate(rows, start=1):
        base = {f.name: None for f in GL_SCHEMA.fields}
        base.update({"feed_file_name": "NOSTRO_GL_20260701_T", "line_no": i, "loaded_at": LOADED})
        base.update(r)
        full.append(tuple(base[f.name] for f in GL_SCHEMA.fields))
    return spark.createDataFrame(full, GL_SCHEMA)


def swift_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows, start=1):
        base = {f.name: None for f in SWIFT_SCHEMA.fields}
        base.update({"feed_file_name": "MT950_T_20260701", "line_no": i, "loaded_at": LOADED})
        base.update(r)
        full.append(tuple(base[f.name] for f in SWIFT_SCHEMA.fields))
    return spark.createDataFrame(full, SWIFT_SCHEMA)


def mapping_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for r in rows:
        base = {c: None for c in ACCOUNT_MAP_COLUMNS}
        base.update(r)
        full.append(tuple(base[c] for c in ACCOUNT_MAP_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in ACCOUNT_MAP_COLUMNS))
