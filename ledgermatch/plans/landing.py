"""Landing jobs: the feeds into typed tables (once or continuously), the account
mapping as a dimension, and the streaming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.session import new_run_dir
from ledgermatch.sources import sinks, tables
from ledgermatch.streaming import landing, pairing, totals


def _paths(spark: SparkSession, job: str, out_dir: str | None) -> landing.LandingPaths:
    """Where a job lands its output. A job given the same ``out_dir`` again goes on where it stopped."""
    return landing.LandingPaths(out_dir or new_run_dir(spark, job))


def ingest_gl_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the ledger feed into a typed table once per file line, quarantining lines
    with unreadable amount text."""
    paths = _paths(spark, "ingest_gl_feed", out_dir)
    source = tables.table_glob(data_dir, "gl_entries")
    landing.run_to_end(landing.land_gl(spark, source, paths))
    return landing.landed(spark, paths, landing.GL_LANDED)


def ingest_swift_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the statement feed into a typed table once per file line; unreadable
    amounts stay as null."""
    paths = _paths(spark, "ingest_swift_feed", out_dir)
    source = tables.table_glob(data_dir, "swift_lines")
    landing.run_to_end(landing.land_swift(spark, source, paths))
    return landing.landed(spark, paths, landing.SWIFT_LANDED)


def stream_ingest_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both feeds landed by one streaming query; returns the landed lines."""
    paths = _paths(spark, "stream_ingest_feeds", out_dir)
    landing.run_to_end(
        landing.land_feeds(
            spark, tables.table_glob(data_dir, "gl_entries"), tables.table_glob(data_dir, "swift_lines"), paths
        )
    )
    return landing.landed(spark, paths, landing.FEED_LANDED)


def stream_daily_value_totals(spark: SparkSession, data_dir: str, allowed_lateness_days: int = 3, out_dir: str | None = None) -> DataFrame:
    """Daily debit and credit totals per account and side, late lines set aside."""
    paths = _paths(spark, "stream_daily_value_totals", out_dir)
    landing.run_to_end(
        totals.start_daily_totals(
            spark,
            tables.table_glob(data_dir, "gl_entries"),
            tables.table_glob(data_dir, "swift_lines"),
            paths,
            allowed_lateness_days,
        )
    )
    return totals.current_totals(spark, paths)


def stream_strict_match(spark: SparkSession, data_dir: str, window_days: int = 3, out_dir: str | None = None) -> DataFrame:
    """Strict pairs emitted as both lines arrive within ``window_days`` of each other."""
    paths = _paths(spark, "stream_strict_match", out_dir)
    landing.run_to_end(
        pairing.start_strict_pairing(
            spark,
            tables.table_glob(data_dir, "gl_entries"),
            tables.table_glob(data_dir, "swift_lines"),
            tables.account_map(spark, data_dir),
            paths,
            window_days,
        )
    )
    return pairing.emitted_pairs(spark, paths)


def account_dimension(account_map: DataFrame) -> DataFrame:
    """Distinct mapping rows with flags for keys carried by more than one distinct row."""
    rows = account_map.select(*tables.ACCOUNT_MAP_COLUMNS).distinct()

    def duplicated(key: str) -> F.Column:
        count = F.count(F.lit(1)).over(Window.partitionBy(key))
        return F.col(key).isNotNull() & (count > 1)

    return rows.withColumn("dup_entity", duplicated("sierra_account_numbers")).withColumn(
        "dup_account", duplicated("account_number")
    )


def load_account_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the mapping as a dimension table with duplicate-key flags and returns it."""
    path = f"{new_run_dir(spark, 'load_account_map')}/account_dimension"
    sinks.write_table(account_dimension(tables.account_map(spark, data_dir)), path)
    return spark.read.parquet(path)
