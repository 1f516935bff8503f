"""The landed tables, one parquet dataset each, and side-neutral views of the feeds.

``gl_entries`` holds ledger lines and ``swift_lines`` statement lines, each
with the file it landed in (``feed_file_name``), its line within that file
(``line_no``) and the landing time (``loaded_at``). Rows equal in
``feed_file_name`` and ``line_no`` are exact copies of one file line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.functions import parse_gl_value_date, parse_swift_value_date

ACCOUNT_MAP_COLUMNS = (
    "account_name",
    "account_currency",
    "account_number",
    "swift_code",
    "sierra_account_numbers",
    "country",
    "recon_name",
    "reconid",
    "recon_process",
    "source",
    "closing_balance",
    "account_name_curr",
    "acc_num",
)

LINE_KEY = ("feed_file_name", "line_no")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """The table's path as a glob that matches nothing else, for streaming sources."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def gl_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gl_entries")


def swift_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "swift_lines")


def account_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_map")


def ledger_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_status")


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_manifest")


def correction_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "correction_entries")


def gl_as_lines(gl: DataFrame) -> DataFrame:
    """Ledger rows in the side-neutral line shape used by the feed checks."""
    return gl.select(
        F.lit(SIDE_GL).alias("side"),
        "feed_file_name",
        "line_no",
        F.col("entity_id").alias("account_key"),
        F.col("trans_num").alias("reference_1"),
        F.col("external_tx_num").alias("reference_2"),
        F.col("cash_amt").alias("amount_text"),
        F.col("val_settle_date").alias("value_date_text"),
        parse_gl_value_date(F.col("val_settle_date")).alias("value_date"),
        F.col("entity_currency").alias("currency"),
        "loaded_at",
    )


def swift_as_lines(swift: DataFrame) -> DataFrame:
    """Statement rows in the side-neutral line shape used by the feed checks."""
    return swift.select(
        F.lit(SIDE_SWIFT).alias("side"),
        "feed_file_name",
        "line_no",
        F.col("nostro_account").alias("account_key"),
        F.col("transation_reference").alias("reference_1"),
        F.col("institution_reference").alias("reference_2"),
        F.col("amount").alias("amount_text"),
        F.col("value_date").alias("value_date_text"),
        parse_swift_value_date(F.col("value_date")).alias("value_date"),
        F.col("opening_balance_currency").alias("currency"),
        "loaded_at",
    )


def feed_lines(gl: DataFrame, swift: DataFrame) -> DataFrame:
    """Both feeds stacked, repeats kept, with a ``side`` column."""
    return gl_as_lines(gl).unionByName(swift_as_lines(swift))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per side and file line; exact repeats are copies, so any one will do."""
    return lines.dropDuplicates(["side", *LINE_KEY])
