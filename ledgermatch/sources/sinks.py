"""Writing results: per-side outputs, replaceable tables and report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.sources.csv_feeds import READ_OPTIONS

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_by_side(df: DataFrame, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """One output per side in a single pass: ``<out_dir>/side=<SIDE>``."""
    writer = df.write.mode("overwrite").partitionBy("side")
    if fmt == "csv":
        writer.options(**_CSV_OPTIONS).csv(out_dir)
    else:
        writer.format(fmt).save(out_dir)
    return {side: f"{out_dir}/side={side}" for side in (SIDE_GL, SIDE_SWIFT)}


def read_csv_by_side(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Both outputs of ``write_by_side(..., "csv")``. ``schema`` lists ``side`` last, after the written columns."""
    return spark.read.options(**READ_OPTIONS, multiLine=True).schema(schema).csv(out_dir)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> str:
    """CSV with a header line, doubled quotes and untrimmed text."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, compression=compression)
    return path


def replace_table(df: DataFrame, name: str, path: str) -> str:
    """Drop and recreate catalog table ``name`` with its data stored at ``path``."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return name


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` read the parquet files at ``path``, whatever it read before."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path, source="parquet")


def write_report(df: DataFrame, headings: Sequence[str], path: str, fmt: str = "csv") -> str:
    """Write a report under its display headings (applied last, column by position)."""
    shown = df.toDF(*headings)
    if fmt == "csv":
        return write_csv(shown, path)
    shown.write.mode("overwrite").format(fmt).save(path)
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    df.write.mode("overwrite").format(fmt).save(path)
    return path
