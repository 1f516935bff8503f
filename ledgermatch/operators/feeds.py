"""Checks over the landed feeds, in the side-neutral line shape.

A line is one ``(side, feed_file_name, line_no)``; exact repeats of a line
are copies. Every check is a grouped aggregate (combined map-side) or a join
against the fixed-size mapping, so a hot file, account or reference costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL
from ledgermatch.functions import amount_is_bad, parse_amount
from ledgermatch.functions.dates import utc_date
from ledgermatch.sources.tables import LINE_KEY, distinct_lines

LINE = ("side", *LINE_KEY)


def exact_duplicates(lines: DataFrame) -> DataFrame:
    """Positions landed more than once, with the number of copies."""
    return (
        lines.groupBy(*LINE)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def file_profile(lines: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct lines, repeats, highest line, bad amounts, landing window."""
    per_line = lines.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(amount_is_bad(F.col("amount_text")).cast("int")).alias("_bad"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    return per_line.groupBy("side", "feed_file_name").agg(
        F.sum("_copies").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.max("line_no").alias("max_line_no"),
        F.sum("_bad").cast("bigint").alias("bad_amount_lines"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
    )


def manifest_check(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Delivered files against the sender's manifest."""
    delivered = (
        lines.groupBy("feed_file_name", "line_no", "side")
        .agg(F.lit(1).alias("_one"))
        .groupBy("feed_file_name")
        .agg(F.first("side").alias("_fed_side"), F.count(F.lit(1)).alias("landed_rows"))
    )
    announced = manifest.select("feed_file_name", "side", "declared_rows").distinct()
    joined = announced.join(delivered, "feed_file_name", "full_outer")
    status = (
        F.when(F.col("landed_rows").isNull(), F.lit("not_delivered"))
        .when(F.col("side").isNull(), F.lit("not_announced"))
        .when(F.col("declared_rows") != F.col("landed_rows"), F.lit("count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "feed_file_name",
        F.coalesce(F.col("side"), F.col("_fed_side")).alias("side"),
        "declared_rows",
        F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint").alias("landed_rows"),
        status.alias("status"),
    )


def unmapped_keys(lines_with_flag: DataFrame) -> DataFrame:
    """Raw account keys with no mapping row (null keys included), per side."""
    return (
        lines_with_flag.where(~F.col("_mapped"))
        .groupBy("side", F.col("account_key").alias("raw_key"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


#: Lines whose references one task counts; a task holds them in memory.
LINES_PER_TASK = 250_000


def repeated_references(lines: DataFrame) -> DataFrame:
    """References on two or more distinct lines of a side, per reference column.

    The number of tasks follows the number of lines, so that what a task holds doesn't
    grow. A reference that very many lines carry is counted in shares first.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    ref_names = F.when(F.col("side") == SIDE_GL, F.array(F.lit("trans_num"), F.lit("external_tx_num"))).otherwise(
        F.array(F.lit("transation_reference"), F.lit("institution_reference"))
    )
    refs = lines.select(
        *LINE,
        "account_key",
        F.pmod(F.xxhash64(*LINE_KEY), F.lit(tasks)).alias("_share"),
        F.explode(
            F.arrays_zip(ref_names.alias("ref_column"), F.array("reference_1", "reference_2").alias("reference"))
        ).alias("r"),
    ).select(*LINE, "account_key", "_share", "r.ref_column", "r.reference")
    key = ["side", "ref_column", "reference"]
    # Exact repeats of a line are in one share, where they count once.
    shares = (
        refs.where(F.col("reference").isNotNull())
        .repartition(tasks, *key, "_share")
        .distinct()
        .groupBy(*key, "_share", "account_key")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return (
        shares.repartition(tasks, *key)
        .groupBy(*key)
        .agg(F.sum("_lines").alias("line_count"), F.count_distinct("account_key").alias("account_count"))
        .where(F.col("line_count") >= 2)
    )


def late_arrivals(lines: DataFrame, late_days: int = 3) -> DataFrame:
    """Landing lag in days per side and raw account key, over lines with a readable value date."""
    one = distinct_lines(lines).where(F.col("value_date").isNotNull())
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("value_date"))
    return (
        one.withColumn("_lag", lag)
        .groupBy("side", "account_key")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("_lag") > late_days).alias("late_count"),
            F.count_if(F.col("_lag") < 0).alias("early_count"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def heavy_keys(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Account keys holding at least ``min_share`` of their side's distinct lines.

    Counts are exact: one aggregate per (side, key) over distinct lines (null
    keys included, so they count in the side's total), then the side totals
    from those few rows.
    """
    per_key = distinct_lines(lines).groupBy("side", "account_key").agg(F.count(F.lit(1)).alias("line_count"))
    totals = per_key.groupBy("side").agg(F.sum("line_count").alias("_total"))
    # One total per side: at most two rows, whatever the input size.
    return (
        per_key.where(F.col("account_key").isNotNull())
        .join(F.broadcast(totals), "side")
        .withColumn("share", F.col("line_count") / F.col("_total"))
        .where(F.col("share") >= min_share)
        .select("side", "account_key", "line_count", F.col("share").cast("double"))
    )


def problem_codes(row_checks: dict[str, Column]) -> Column:
    """Sorted array of the codes whose check holds."""
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in row_checks.items()])
    return F.array_sort(F.filter(codes, lambda c: c.isNotNull()))


def statement_balances(swift: DataFrame) -> DataFrame:
    """Per statement: does the opening balance plus all lines give the closing balance?

    A statement is the lines that share file, account and closing date. It is
    ``incomplete`` when its lines disagree on a balance, or a balance or an
    amount can't be read.
    """
    lines = swift.select(
        *LINE_KEY, "nostro_account", F.col("closing_balance_date").alias("statement_date"),
        *(parse_amount(F.col(c)).alias(c) for c in ("amount", "opening_balance", "closing_balance")),
    ).distinct()

    def agreed(balance: str) -> Column:
        same = (F.count(balance) == F.count(F.lit(1))) & (F.min(balance) == F.max(balance))
        return F.when(same, F.min(balance)).alias(balance)

    totals = lines.groupBy("feed_file_name", "nostro_account", "statement_date").agg(
        agreed("opening_balance"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("lines_total"),
        agreed("closing_balance"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("amount").isNull()).alias("unreadable_lines"),
    )
    difference = F.col("opening_balance") + F.col("lines_total") - F.col("closing_balance")
    status = (
        F.when(F.col("difference").isNull() | (F.col("unreadable_lines") > 0), "incomplete")
        .when(F.col("difference") == 0, "balanced").otherwise("unbalanced")
    )
    return totals.withColumn("difference", difference.cast("decimal(38,4)")).select(
        "feed_file_name", "nostro_account", "statement_date", "opening_balance", "lines_total", "closing_balance",
        "difference", "line_count", "unreadable_lines", status.alias("status"),
    )
