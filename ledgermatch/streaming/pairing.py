"""Strict pairing of ledger entries and statement lines as they arrive.

Both feeds are read as one stream, prepared as for the batch strict matcher
(one mapping row per key from the static mapping, amount-text quarantine,
USD scope). Each micro-batch is added to the landed lines. Then its ledger entries
are joined with all landed statement lines, and its statement lines with the ledger
entries of earlier batches. So a pair comes out once, in the batch that brings
its second line, however late that line is.

Only landed lines within the arrival window of the batch are read: files that hold
none are skipped by their statistics. Each batch writes folders of its own and
replaces them when it runs again, so the output is exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators import prepare
from ledgermatch.operators.strict import REFERENCE_PAIRS, SHARED_TERMS, scope_gl, scope_swift, strict_pairs
from ledgermatch.streaming.landing import GL_SCHEMA, SWIFT_SCHEMA, LandingPaths, read_feed_stream

PAIR_COLUMNS = (
    "gl_feed_file_name", "gl_line_no", "swift_feed_file_name", "swift_line_no",
    "account_number", "amount_text", "rule_1", "rule_2", "rule_3",
)
_LINE = ["feed_file_name", "line_no", "loaded_at"]
_TERMS = (*REFERENCE_PAIRS, *SHARED_TERMS)
_GL_COLUMNS = list(dict.fromkeys([*_LINE, *(gl for gl, _ in _TERMS)]))
_SWIFT_COLUMNS = list(dict.fromkeys([*_LINE, *(swift for _, swift in _TERMS)]))


def _pairs(gl: DataFrame, swift: DataFrame, window_days: int) -> DataFrame:
    pairs = strict_pairs(gl, swift, [*_LINE, "account_number", "cash_amt"], _LINE)
    apart = F.abs(F.unix_micros("gl_loaded_at") - F.unix_micros("swift_loaded_at"))
    return pairs.where(apart <= window_days * 86_400_000_000).withColumnsRenamed(
        {"gl_account_number": "account_number", "gl_cash_amt": "amount_text"}
    ).select(*PAIR_COLUMNS)


def pair_batch(batch: DataFrame, number: int, paths: LandingPaths, window_days: int) -> None:
    """Lands the in-scope lines of a micro-batch and writes the pairs that they complete."""
    spark = batch.sparkSession
    landed = f"{paths.root}/landed"
    batch.write.mode("overwrite").parquet(f"{landed}/batch={number}")
    new = spark.read.parquet(f"{landed}/batch={number}")
    first, last = new.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    lines = spark.read.schema(StructType([*new.schema.fields, StructField("batch", IntegerType())])).parquet(landed)
    days = F.expr(f"INTERVAL {window_days} DAYS")
    near = lines.where(F.col("loaded_at").between(F.lit(first) - days, F.lit(last) + days)).where(F.col("batch") < number)
    side = lambda df, name: df.where(F.col("side") == name)
    pairs = _pairs(side(new, SIDE_GL), side(near.drop("batch").unionByName(new), SIDE_SWIFT), window_days).unionByName(
        _pairs(side(near, SIDE_GL), side(new, SIDE_SWIFT), window_days)
    )
    pairs.write.mode("overwrite").parquet(f"{paths.lines}/batch={number}")


def start_strict_pairing(
    spark: SparkSession,
    gl_source: str,
    swift_source: str,
    account_map: DataFrame,
    paths: LandingPaths,
    window_days: int = 3,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start pairing lines whose ``loaded_at`` lie at most ``window_days`` apart, ends included."""
    gl = scope_gl(prepare.strict_gl(read_feed_stream(spark, gl_source, GL_SCHEMA, max_files), account_map).rows)
    swift = scope_swift(prepare.strict_swift(read_feed_stream(spark, swift_source, SWIFT_SCHEMA, max_files), account_map).rows)
    lines = gl.select(F.lit(SIDE_GL).alias("side"), *_GL_COLUMNS).unionByName(
        swift.select(F.lit(SIDE_SWIFT).alias("side"), *_SWIFT_COLUMNS), allowMissingColumns=True
    )
    writer = lines.writeStream.foreachBatch(
        lambda batch, number: pair_batch(batch, number, paths, window_days)
    ).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def emitted_pairs(spark: SparkSession, paths: LandingPaths) -> DataFrame:
    return spark.read.parquet(paths.lines).select(*PAIR_COLUMNS)
