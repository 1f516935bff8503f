"""Data-quality and operations jobs over the landed feeds and manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.functions import amount_is_bad, amount_is_missing, parse_amount
from ledgermatch.operators import feeds
from ledgermatch.operators.enrich import GL_MAP_KEY, SWIFT_MAP_KEY, has_mapping
from ledgermatch.session import broadcast_if_small, new_run_dir
from ledgermatch.sources import sinks, tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.feed_lines(tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir))


def _mapped_flag(lines: DataFrame, account_map: DataFrame) -> DataFrame:
    gl = has_mapping(lines.where(F.col("side") == SIDE_GL), account_map, "account_key", GL_MAP_KEY, "_mapped")
    swift = has_mapping(
        lines.where(F.col("side") == SIDE_SWIFT), account_map, "account_key", SWIFT_MAP_KEY, "_mapped"
    )
    return gl.unionByName(swift)


def feed_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines landed more than once, with the number of copies."""
    return feeds.exact_duplicates(_lines(spark, data_dir))


def feed_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: line counts, repeats, unreadable amounts and landing window."""
    return feeds.file_profile(_lines(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files against the manifest: not delivered, not announced, wrong counts."""
    return feeds.manifest_check(_lines(spark, data_dir), tables.feed_manifest(spark, data_dir))


def unmapped_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed account keys with no mapping row, by exact text."""
    flagged = _mapped_flag(_lines(spark, data_dir), tables.account_map(spark, data_dir))
    return feeds.unmapped_keys(flagged)


def repeated_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References carried by two or more distinct lines of a side."""
    return feeds.repeated_references(_lines(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, late_days: int = 3) -> DataFrame:
    """How late lines land after their value date, per side and account key."""
    return feeds.late_arrivals(_lines(spark, data_dir), late_days)


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account keys carrying at least 1% of a feed's lines: the keys that skew joins."""
    return feeds.heavy_keys(_lines(spark, data_dir))


def _currency_sets(account_map: DataFrame) -> DataFrame:
    """Per ledger entity id, the mapped account currencies (the mapping is fixed-size)."""
    return (
        account_map.where(F.col(GL_MAP_KEY).isNotNull())
        .groupBy(F.col(GL_MAP_KEY).alias("_ccy_key"))
        .agg(F.collect_set("account_currency").alias("_mapped_ccys"))
    )


def validation_problems(lines: DataFrame, account_map: DataFrame) -> DataFrame:
    """One row per distinct line with at least one problem, codes sorted."""
    one = tables.distinct_lines(lines)
    flagged = _mapped_flag(one, account_map)
    ccys = broadcast_if_small(_currency_sets(account_map))
    with_ccy = flagged.join(ccys, (F.col("side") == SIDE_GL) & (F.col("account_key") == F.col("_ccy_key")), "left")
    gl_currency = F.col("currency")
    differs = (
        (F.col("side") == SIDE_GL)
        & F.col("_mapped")
        & (gl_currency.isNull() | ~F.coalesce(F.array_contains(F.col("_mapped_ccys"), gl_currency), F.lit(False)))
    )
    checks = {
        "bad_amount": amount_is_bad(F.col("amount_text")),
        "bad_value_date": F.col("value_date").isNull(),
        "currency_differs": differs,
        "missing_amount": amount_is_missing(F.col("amount_text")),
        "no_reference": F.col("reference_1").isNull() & F.col("reference_2").isNull(),
        "unmapped_account": ~F.col("_mapped"),
    }
    return (
        with_ccy.select(*feeds.LINE, feeds.problem_codes(checks).alias("problems"))
        .where(F.size("problems") > 0)
    )


def validate_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed line that breaks a load rule, with every problem code; written to a
    quarantine table and returned."""
    # Only ledger lines are tested for currency: the statement line shape
    # carries a balance currency, not a booked one.
    problems = validation_problems(_lines(spark, data_dir), tables.account_map(spark, data_dir))
    path = f"{new_run_dir(spark, 'validate_feed_rows')}/quarantine"
    sinks.write_table(problems, path)
    return spark.read.parquet(path)


def daily_net_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapped account and value date, the ledger's net movement against the statement's."""
    lines = tables.distinct_lines(_lines(spark, data_dir))
    amap = tables.account_map(spark, data_dir)
    amount = parse_amount(F.col("amount_text"))
    # A ledger line with unreadable text is quarantined on landing; a statement
    # line keeps a null amount. Either way it is left out here.
    readable = lines.where(F.col("value_date").isNotNull() & ~amount_is_bad(F.col("amount_text"))).withColumn(
        "_amount", amount
    ).where(F.col("_amount").isNotNull())
    gl_keys = amap.where(F.col(GL_MAP_KEY).isNotNull()).select(
        F.lit(SIDE_GL).alias("_side"), F.col(GL_MAP_KEY).alias("_key"), "account_number"
    )
    swift_keys = amap.where(F.col(SWIFT_MAP_KEY).isNotNull()).select(
        F.lit(SIDE_SWIFT).alias("_side"), F.col(SWIFT_MAP_KEY).alias("_key"), "account_number"
    )
    keys = broadcast_if_small(gl_keys.unionByName(swift_keys).distinct())
    owned = readable.join(keys, (F.col("side") == F.col("_side")) & (F.col("account_key") == F.col("_key")))
    is_gl = F.col("side") == SIDE_GL
    out = owned.groupBy("account_number", "value_date").agg(
        F.coalesce(F.sum(F.when(is_gl, F.col("_amount"))), F.lit(0)).alias("gl_net"),
        F.coalesce(F.sum(F.when(~is_gl, F.col("_amount"))), F.lit(0)).alias("swift_net"),
        F.count_if(is_gl).alias("gl_lines"),
        F.count_if(~is_gl).alias("swift_lines"),
    )
    return out.select(
        "account_number",
        "value_date",
        F.col("gl_net").cast("decimal(38,4)"),
        F.col("swift_net").cast("decimal(38,4)"),
        (F.col("gl_net") - F.col("swift_net")).cast("decimal(38,4)").alias("difference"),
        "gl_lines",
        "swift_lines",
    )


def approx_distinct_references_by_account(spark: SparkSession, data_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Distinct main references per side and raw account key, from one sketch per group.

    The sketches are nearly exact for small groups; for large ones the relative
    standard error is about ``1 / sqrt(2 ** log2_buckets)``.
    """
    sketch = F.hll_sketch_agg("reference_1", F.lit(log2_buckets))
    return _lines(spark, data_dir).groupBy("side", "account_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.hll_sketch_estimate(sketch).cast("bigint").alias("distinct_refs")
    )


def approx_amount_quantiles_by_currency(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of |amount| per side and currency."""
    lines = tables.distinct_lines(_lines(spark, data_dir))
    size = F.abs(parse_amount(F.col("amount_text")))
    readable = lines.withColumn("_size", size).where(F.col("_size").isNotNull())
    q = F.percentile_approx(F.col("_size"), [0.5, 0.9, 0.99], accuracy)
    return readable.groupBy("side", "currency").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q")).select(
        "side",
        "currency",
        "line_count",
        *[F.col("_q")[i].cast("decimal(22,4)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements whose lines don't lead from the opening to the closing balance,
    which points to missing or altered lines; balanced ones are listed too."""
    return feeds.statement_balances(tables.swift_lines(spark, data_dir))
