"""Daily debit and credit totals per account and side, kept continuously.

A line's day is its readable value date. A line is late when it lands
(``loaded_at``) after the UTC midnight ending its day plus the allowed
lateness; late lines go to a side output and count nowhere. The rule is
applied per line, so the result does not depend on arrival order.

Each micro-batch de-duplicates lines with streaming state, writes its late
lines and its partial totals per (side, account, day) into its own
``batch=<id>`` folders with overwrite (replays rewrite the same folders), and
the current totals are the sum of all committed partials, which stays small:
one row per account, side and day per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.functions.dates import utc_day_end_micros
from ledgermatch.streaming.landing import (
    GL_SCHEMA,
    SWIFT_SCHEMA,
    LandingPaths,
    both_feeds_typed,
    read_feed_stream,
    state_partitions,
)

DAY_KEY = ("side", "account_key", "value_date")
_MICROS_PER_DAY = 86_400_000_000


def _classified(typed: DataFrame, allowed_lateness_days: int) -> DataFrame:
    deadline = utc_day_end_micros(F.col("value_date")) + F.lit(allowed_lateness_days * _MICROS_PER_DAY)
    return typed.where(F.col("value_date").isNotNull()).withColumn(
        "_late", F.unix_micros("loaded_at") > deadline
    )


def _batch_writer(paths: LandingPaths):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where("_late").select(
                "side", "feed_file_name", "line_no", "account_key", "value_date", "amount", "loaded_at"
            ).write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")
            amount = F.col("amount")
            batch.where(~F.col("_late")).groupBy(*DAY_KEY).agg(
                F.count(F.lit(1)).alias("line_count"),
                F.sum(F.when(amount < 0, -amount)).alias("debit_amount"),
                F.sum(F.when(amount > 0, amount)).alias("credit_amount"),
            ).write.mode("overwrite").parquet(f"{paths.lines}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_daily_totals(
    spark: SparkSession,
    gl_source: str,
    swift_source: str,
    paths: LandingPaths,
    allowed_lateness_days: int = 3,
    available_now: bool = True,
    max_files: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    typed = both_feeds_typed(
        read_feed_stream(spark, gl_source, GL_SCHEMA, max_files),
        read_feed_stream(spark, swift_source, SWIFT_SCHEMA, max_files),
    )
    # Ledger lines with unreadable amounts still count as lines; only the
    # amount is skipped in the sums.
    unique = typed.dropDuplicates(["side", "feed_file_name", "line_no"])
    writer = (
        _classified(unique, allowed_lateness_days)
        .writeStream.foreachBatch(_batch_writer(paths))
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(spark, partitions):
        return writer.start()


def current_totals(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    """Totals so far: the committed partials summed per side, account and day."""
    return (
        spark.read.parquet(paths.lines)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("line_count").cast("bigint").alias("line_count"),
            F.coalesce(F.sum("debit_amount"), F.lit(0)).cast("decimal(38,4)").alias("debit_amount"),
            F.coalesce(F.sum("credit_amount"), F.lit(0)).cast("decimal(38,4)").alias("credit_amount"),
        )
    )


def late_lines(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine).drop("batch")
