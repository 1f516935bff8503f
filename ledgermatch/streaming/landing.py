"""Landing feed lines exactly once.

Sources are read as file streams with a declared schema. Lines are
de-duplicated on their key with streaming state, so a copy arriving in a
later micro-batch, or again after a restart, is dropped. Each micro-batch is
written by ``foreachBatch`` into its own ``batch=<id>`` folder with overwrite;
a batch replayed after a stop (same offsets, same state version) rewrites the
same folder, so output is exactly once. The checkpoint records which source
files have been processed, so a restart continues where it stopped.

The same job serves one-off landing (``available_now=True`` processes what is
there and stops) and continuous landing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.functions import amount_is_bad, parse_amount, parse_gl_value_date, parse_swift_value_date
from ledgermatch.streaming.schemas import GL_SCHEMA, SWIFT_SCHEMA


@dataclass(frozen=True)
class LandingPaths:
    """Where a landing job keeps its output, quarantine and checkpoint."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a streaming query with ``partitions`` state partitions.

    A query fixes its stateful partitioning when it first starts, from the
    session's shuffle partition setting; the setting is changed only while
    the query starts. The default is the session's parallelism (all cores),
    which spreads state over the whole cluster without thousands of tiny
    state stores on a small one.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_feed_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def gl_typed(stream: DataFrame) -> DataFrame:
    """Typed ledger lines plus the quarantine test."""
    return stream.select(
        F.lit(SIDE_GL).alias("side"),
        "feed_file_name",
        "line_no",
        "entity_id",
        "entity_currency",
        parse_gl_value_date(F.col("val_settle_date")).alias("value_date"),
        "trans_num",
        "external_tx_num",
        parse_amount(F.col("cash_amt")).alias("amount"),
        "loaded_at",
        F.col("cash_amt").alias("amount_text"),
        amount_is_bad(F.col("cash_amt")).alias("_bad"),
    )


def swift_typed(stream: DataFrame) -> DataFrame:
    """Typed statement lines; unreadable amounts become null and the line stays."""
    return stream.select(
        F.lit(SIDE_SWIFT).alias("side"),
        "feed_file_name",
        "line_no",
        "nostro_account",
        parse_swift_value_date(F.col("value_date")).alias("value_date"),
        "transation_reference",
        "institution_reference",
        parse_amount(F.col("amount")).alias("amount"),
        "currency_dr_cr",
        "loaded_at",
        F.col("amount").alias("amount_text"),
        F.lit(False).alias("_bad"),
    )


def _batch_writer(paths: LandingPaths, columns: Sequence[str]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(~F.col("_bad")).select(*columns).write.mode("overwrite").parquet(
                f"{paths.lines}/batch={batch_id}"
            )
            quarantined = batch.where(F.col("_bad"))
            quarantined.select(
                "side", "feed_file_name", "line_no", "amount_text", "loaded_at",
                F.lit("bad_amount_text").alias("reason"),
            ).write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_landing(
    typed: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    paths: LandingPaths,
    available_now: bool = True,
    processing_time: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the landing query over ``typed`` lines (with a ``_bad`` column)."""
    unique = typed.dropDuplicates(list(key))
    writer = unique.writeStream.foreachBatch(_batch_writer(paths, columns)).option(
        "checkpointLocation", paths.checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with state_partitions(typed.sparkSession, partitions):
        return writer.start()


def landed(spark: SparkSession, paths: LandingPaths, columns: Sequence[str]) -> DataFrame:
    """The landed lines (all committed batches)."""
    return spark.read.parquet(paths.lines).select(*columns)


GL_LANDED = (
    "feed_file_name", "line_no", "entity_id", "entity_currency", "value_date",
    "trans_num", "external_tx_num", "amount", "loaded_at",
)
SWIFT_LANDED = (
    "feed_file_name", "line_no", "nostro_account", "value_date", "transation_reference",
    "institution_reference", "amount", "currency_dr_cr", "loaded_at",
)
LINE_KEY = ("feed_file_name", "line_no")


def land_gl(spark: SparkSession, source: str, paths: LandingPaths, max_files: int | None = None) -> StreamingQuery:
    stream = read_feed_stream(spark, source, GL_SCHEMA, max_files)
    return start_landing(gl_typed(stream), LINE_KEY, GL_LANDED, paths)


def land_swift(spark: SparkSession, source: str, paths: LandingPaths, max_files: int | None = None) -> StreamingQuery:
    stream = read_feed_stream(spark, source, SWIFT_SCHEMA, max_files)
    return start_landing(swift_typed(stream), LINE_KEY, SWIFT_LANDED, paths)


FEED_LANDED = (
    "side", "feed_file_name", "line_no", "account_key", "value_date",
    "reference_1", "reference_2", "amount", "loaded_at",
)


def both_feeds_typed(gl_stream: DataFrame, swift_stream: DataFrame) -> DataFrame:
    """Both feeds in one line shape, for a single landing query."""
    gl = gl_typed(gl_stream).select(
        "side", "feed_file_name", "line_no", F.col("entity_id").alias("account_key"), "value_date",
        F.col("trans_num").alias("reference_1"), F.col("external_tx_num").alias("reference_2"),
        "amount", "loaded_at", "amount_text", "_bad",
    )
    swift = swift_typed(swift_stream).select(
        "side", "feed_file_name", "line_no", F.col("nostro_account").alias("account_key"), "value_date",
        F.col("transation_reference").alias("reference_1"), F.col("institution_reference").alias("reference_2"),
        "amount", "loaded_at", "amount_text", "_bad",
    )
    return gl.unionByName(swift)


def land_feeds(
    spark: SparkSession,
    gl_source: str,
    swift_source: str,
    paths: LandingPaths,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    typed = both_feeds_typed(
        read_feed_stream(spark, gl_source, GL_SCHEMA, max_files),
        read_feed_stream(spark, swift_source, SWIFT_SCHEMA, max_files),
    )
    return start_landing(typed, ("side", *LINE_KEY), FEED_LANDED, paths, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")

