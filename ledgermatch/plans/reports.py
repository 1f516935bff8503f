"""Reports over the consolidated ledger, and the bridge that builds one from the cascade."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDES
from ledgermatch.functions import parse_gl_value_date, parse_swift_value_date
from ledgermatch.operators import ledger
from ledgermatch.operators.cascade import UNMATCHED
from ledgermatch.plans import matching
from ledgermatch.session import new_run_dir
from ledgermatch.sources import sinks, tables

# The consolidated ledger's statement date; ages in bridged rows count to it.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ledger_status(spark, data_dir)


def written_report(report: DataFrame, keys: Sequence[str], headings: Sequence[str], path: str) -> DataFrame:
    """Write ``report`` under its display headings and return it (as computed)."""
    sinks.write_report(report, [*[k.upper() for k in keys], *headings], path)
    # Unquoted empty fields are nulls and quoted ones empty strings, as written.
    reader = report.sparkSession.read.options(header="true", escape='"', nullValue="\u0000")
    return reader.schema(report.schema).csv(path).toDF(*report.columns)


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-two matched, unmatched, reversal and carry-forward measures per account
    and source; written as a report under its display headings."""
    report = ledger.account_summary(_ledger(spark, data_dir))
    path = f"{new_run_dir(spark, 'account_summary')}/report"
    return written_report(report, ["gl_number", "source"], ledger.SUMMARY_HEADINGS, path)


def account_currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same measures per account, currency and source, so currencies are never added."""
    return ledger.account_summary(_ledger(spark, data_dir), keys=("gl_number", "currency"))


def ageing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open items in four age bands per account, currency and source; written as a report."""
    report = ledger.ageing_report(_ledger(spark, data_dir))
    path = f"{new_run_dir(spark, 'ageing_report')}/report"
    return written_report(report, ["gl_number", "currency", "source"], ledger.AGEING_HEADINGS, path)


def ageing_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ageing report summed over accounts, per currency and source."""
    return ledger.ageing_by_currency(ledger.ageing_report(_ledger(spark, data_dir)))


def open_item_totals_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit and debit counts and sums of open items per account (the banner figures)."""
    return ledger.open_item_totals(_ledger(spark, data_dir))


def oldest_open_items(spark: SparkSession, data_dir: str, per_account: int = 10) -> DataFrame:
    """The oldest open items per account, for chasing.

    The window filter is planned as a partial per-task top-k before the
    shuffle, so a hot account sends at most ``per_account`` rows per task.
    """
    items = ledger.open_items(_ledger(spark, data_dir)).where(F.col("ageing").isNotNull())
    order = Window.partitionBy("gl_number").orderBy(
        F.col("ageing").desc(), F.col("dc_amount").desc_nulls_last(), F.col("sheet").asc(), F.col("row_no").asc()
    )
    return (
        items.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_account)
        .select("gl_number", F.col("rank").cast("int"), "sheet", "row_no", "source", "currency", "ageing", "dc_amount")
    )


def sample_open_items_for_review(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 17) -> DataFrame:
    """A uniform random sample of min(k, n) open items per account, without replacement.

    Each candidate gets a seeded hash of its position as a random priority and
    the k lowest are kept (bottom-k sampling); the same seed and input give
    the same sample.
    """
    items = ledger.open_items(_ledger(spark, data_dir))
    priority = F.xxhash64(F.lit(seed), F.col("sheet"), F.col("row_no"))
    order = Window.partitionBy("gl_number").orderBy(priority, F.col("sheet"), F.col("row_no"))
    return (
        items.withColumn("_pick", F.row_number().over(order))
        .where(F.col("_pick") <= k)
        .select("sheet", "row_no", "gl_number", "source", "currency", "dc_amount", "ageing")
    )


def approx_open_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile age of open items per account and currency."""
    items = ledger.open_items(_ledger(spark, data_dir)).where(F.col("ageing").isNotNull())
    q = F.percentile_approx(F.col("ageing"), [0.5, 0.9], accuracy)
    return items.groupBy("gl_number", "currency").agg(F.count(F.lit(1)).alias("open_count"), q.alias("_q")).select(
        "gl_number",
        "currency",
        "open_count",
        F.col("_q")[0].cast("double").alias("age_p50"),
        F.col("_q")[1].cast("double").alias("age_p90"),
    )


# Vocabularies of the consolidated ledger, compared as exact text.
VOCABULARY = {
    "matching_status": ("MATCHED", "UNMATCHED", "Reversal"),
    "carry_forward": ("Y", "N"),
    "source": SIDES,
    "dr_cr_ind": ("Dr", "Cr"),
}


def ledger_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose status, flag, source or indicator lies outside the vocabulary, and
    rows whose source differs from their sheet, counted per offending value."""
    rows = _ledger(spark, data_dir)
    entries = [
        F.when(
            F.col(c).isNull() | ~F.col(c).isin(*allowed),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
        )
        for c, allowed in VOCABULARY.items()
    ]
    entries.append(
        F.when(
            F.col("source").isNotNull() & (F.col("source") != F.col("sheet")),
            F.struct(F.lit("source_vs_sheet").alias("column_name"), F.col("source").alias("value")),
        )
    )
    found = rows.select("gl_number", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return found.groupBy("e.column_name", "e.value").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("gl_number").alias("account_count")
    )


# ---------------------------------------------------------------- bridge from the cascade

BRIDGE_COLUMNS = (
    "source",
    "feed_file_name",
    "line_no",
    "gl_number",
    "currency",
    "matching_status",
    "dc_amount",
    "dr_cr_ind",
    "total_debit",
    "total_credit",
    "carry_forward",
    "ageing",
)


# What the bridge reads of the cascade's rows.
BRIDGE_CARRY = (*matching.LABEL_CARRY, "val_settle_date", "value_date")


def ledger_rows_from_cascade(labelled: DataFrame, as_of: dt.date = DEFAULT_AS_OF, also: Sequence[str] = ()) -> DataFrame:
    """Consolidated-ledger rows from cascade labels, with the columns named in ``also``.

    Status is ``MATCHED`` for any rule and ``UNMATCHED`` otherwise; the debit
    and credit split follows ``dr_cr``; the carry-forward flag is ``N``; the
    age is days from the value date to ``as_of`` (null when unreadable).
    """
    value_date = F.when(F.col("side") == SIDE_GL, parse_gl_value_date(F.col("val_settle_date"))).otherwise(
        parse_swift_value_date(F.col("value_date"))
    )
    return labelled.select(
        F.col("side").alias("source"),
        "feed_file_name",
        "line_no",
        F.col("account_number").alias("gl_number"),
        F.col("account_currency").alias("currency"),
        F.when(F.col("matching_rule") == UNMATCHED, F.lit(ledger.UNMATCHED))
        .otherwise(F.lit(ledger.MATCHED))
        .alias("matching_status"),
        "dc_amount",
        F.col("dr_cr").alias("dr_cr_ind"),
        F.when(F.col("dr_cr") == "Dr", F.col("dc_amount")).otherwise(F.lit(0)).cast("decimal(22,4)").alias("total_debit"),
        F.when(F.col("dr_cr") == "Cr", F.col("dc_amount")).otherwise(F.lit(0)).cast("decimal(22,4)").alias("total_credit"),
        F.lit("N").alias("carry_forward"),
        F.datediff(F.lit(as_of), value_date).cast("int").alias("ageing"),
        *also,
    )


def with_carry_forward(rows: DataFrame) -> DataFrame:
    """Ledger rows with the flag ``Y`` on breaks dated before the day that ages count to."""
    carried = F.coalesce((F.col("matching_status") == ledger.UNMATCHED) & (F.col("ageing") > 0), F.lit(False))
    return rows.withColumn("carry_forward", F.when(carried, "Y").otherwise("N"))


def ledger_status_from_cascade(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Writes the consolidated ledger built from the cascade's labels and returns it."""
    rows = ledger_rows_from_cascade(matching.cascade_labels(spark, data_dir, carry=BRIDGE_CARRY), as_of)
    path = f"{new_run_dir(spark, 'ledger_status_from_cascade')}/ledger"
    sinks.write_table(rows, path)
    return spark.read.parquet(path).select(*BRIDGE_COLUMNS)


def carry_forward_from_cascade(spark: SparkSession, data_dir: str, statement_date: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The consolidated ledger from the cascade's labels, with breaks dated before
    ``statement_date`` carried forward. Writes the ledger and the account summary over it."""
    rows = ledger_rows_from_cascade(matching.cascade_labels(spark, data_dir, carry=BRIDGE_CARRY), statement_date)
    out_dir = new_run_dir(spark, "carry_forward_from_cascade")
    sinks.write_table(with_carry_forward(rows), f"{out_dir}/ledger")
    written = spark.read.parquet(f"{out_dir}/ledger").select(*BRIDGE_COLUMNS)
    summary = ledger.account_summary(written, amount_type="decimal(38,4)")
    sinks.write_report(summary, ["GL_NUMBER", "SOURCE", *ledger.SUMMARY_HEADINGS], f"{out_dir}/summary")
    return written


def cascade_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account summary measures computed from the cascade's labels."""
    rows = ledger_rows_from_cascade(matching.cascade_labels(spark, data_dir, carry=BRIDGE_CARRY))
    return ledger.account_summary(rows, amount_type="decimal(38,4)")


def cascade_ageing_report(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ageing of the cascade's open breaks as of ``as_of``."""
    rows = ledger_rows_from_cascade(matching.cascade_labels(spark, data_dir, carry=BRIDGE_CARRY), as_of)
    return ledger.ageing_report(rows, amount_type="decimal(38,4)")
