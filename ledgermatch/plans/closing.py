"""Closing a statement date: both feeds matched once, and every report on the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators import ledger, prepare
from ledgermatch.operators.cascade import UNMATCHED
from ledgermatch.operators.statements import statement_lines, with_split
from ledgermatch.plans import matching, reports
from ledgermatch.session import new_run_dir
from ledgermatch.sources import sinks, tables

_LINE = ("is_correction", "feed_file_name", "line_no")


def correction_rows(corrections: DataFrame, account_map: DataFrame) -> DataFrame:
    """Correction entries as open feed rows of their side, mapped and read as the side's feed is."""
    line = ("feed_file_name", "line_no")
    gl = corrections.where(F.col("side") == SIDE_GL).select(
        *line, "side", F.col("account_key").alias("entity_id"), F.col("amount").alias("cash_amt"),
        F.col("value_date").alias("val_settle_date"),
    )
    swift = corrections.where(F.col("side") == SIDE_SWIFT).select(
        *line, "side", F.col("account_key").alias("nostro_account"), "amount", "value_date"
    )
    rows = prepare.cascade_gl(gl, account_map).rows.unionByName(
        prepare.cascade_swift(swift, account_map), allowMissingColumns=True
    )
    return rows.withColumn("matching_rule", F.lit(UNMATCHED))


def closing_ledger(labelled: DataFrame, corrections: DataFrame, account_map: DataFrame, statement_date: dt.date) -> DataFrame:
    """The consolidated ledger of both feeds and the corrections.

    Open entries that cancel each other have the status ``Reversal``, on every copy and
    mapping row of their lines. Breaks dated before ``statement_date`` are carried forward.
    """
    pairs = matching.reversal_pairs(labelled, corrections)
    end = lambda name: F.struct("side", *(F.col(f"{name}_{c}").alias(c) for c in _LINE))
    cancelled = pairs.select(F.inline(F.array(end("debit"), end("credit")))).withColumn("_cancelled", F.lit(True))
    rows = labelled.withColumn("is_correction", F.lit(False)).unionByName(
        correction_rows(corrections, account_map).withColumn("is_correction", F.lit(True)), allowMissingColumns=True
    )
    dated = rows.withColumn("value_date_text", F.coalesce("val_settle_date", "value_date"))
    entries = reports.with_carry_forward(
        reports.ledger_rows_from_cascade(dated, statement_date, also=("is_correction", "account_name", "value_date_text"))
    )
    status = F.when(F.col("_cancelled"), ledger.REVERSAL).otherwise(F.col("matching_status"))
    # Only open entries can be cancelled, so matched ones stay out of the join.
    is_open = F.col("matching_status") == ledger.UNMATCHED
    judged = (
        entries.where(is_open).join(cancelled.withColumnRenamed("side", "source"), ["source", *_LINE], "left")
        .withColumn("matching_status", status).drop("_cancelled")
    )
    return judged.unionByName(entries.where(~is_open))


def open_item_statement(entries: DataFrame) -> DataFrame:
    """Per account a banner and the open items of all currencies, ledger entries first."""
    items = with_split(ledger.open_items(entries).select(
        "gl_number", F.col("source").alias("side"), F.col("value_date_text").alias("value_date"), "currency",
        F.col("dr_cr_ind").alias("dr_cr"), F.col("dc_amount").alias("amount"), "account_name", *_LINE,
    ))
    order = ["side", *_LINE]
    first = F.struct(*order, F.col("account_name").isNotNull(), "account_name")
    names = items.groupBy("gl_number").agg(F.min_by("account_name", first).alias("account_name"))
    return statement_lines(items, names, "gl_number", [F.col(c) for c in order], "decimal(22,4)")


def run_close(spark: SparkSession, data_dir: str, out_dir: str, statement_date: dt.date) -> DataFrame:
    """Writes everything below ``out_dir`` and returns the account summary.

    ``labelled`` holds the matched feed rows, one output per side. ``ledger`` is built
    from it, and ``account_summary``, ``ageing_report`` and ``open_items`` from the written ledger, so
    all of them agree.
    """
    amap = tables.account_map(spark, data_dir)
    labelled = matching.cascade_rows(tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir), amap)
    sinks.write_by_side(labelled, f"{out_dir}/labelled")
    entries = closing_ledger(
        spark.read.parquet(f"{out_dir}/labelled"), tables.correction_entries(spark, data_dir), amap, statement_date
    )
    sinks.write_table(entries, f"{out_dir}/ledger")
    entries = spark.read.parquet(f"{out_dir}/ledger")
    ageing = ledger.ageing_report(entries, amount_type="decimal(38,4)")
    reports.written_report(ageing, ["gl_number", "currency", "source"], ledger.AGEING_HEADINGS, f"{out_dir}/ageing_report")
    sinks.write_table(open_item_statement(entries), f"{out_dir}/open_items")
    summary = ledger.account_summary(entries, amount_type="decimal(38,4)")
    return reports.written_report(summary, ["gl_number", "source"], ledger.SUMMARY_HEADINGS, f"{out_dir}/account_summary")


def close_statement_date(spark: SparkSession, data_dir: str, statement_date: dt.date = reports.DEFAULT_AS_OF) -> DataFrame:
    """Match both feeds, mark reversals and carried-forward breaks, and write the ledger and
    every report on it. Returns the account summary."""
    return run_close(spark, data_dir, new_run_dir(spark, "close_statement_date"), statement_date)
