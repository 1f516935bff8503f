"""Jobs on the lines that the cascade leaves open: their movement over time, the account
balances that they explain, and groups of them that clear each other.

A line is open when it is ``Unmatched`` on every account that it maps to. Copies
of a line count once.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.functions import parse_amount, parse_gl_value_date, parse_iso_date, parse_swift_value_date
from ledgermatch.operators import feeds
from ledgermatch.operators.cascade import DEFAULT_RULES, UNMATCHED
from ledgermatch.operators.enrich import GL_MAP_KEY, SWIFT_MAP_KEY, enrich_first
from ledgermatch.plans import graphs, matching
from ledgermatch.session import new_run_dir, stage
from ledgermatch.sources import sinks, tables

LINE = ("side", "feed_file_name", "line_no")
_REFERENCES = tuple(dict.fromkeys(c for rule in DEFAULT_RULES for c in (rule.gl_columns[0], rule.swift_columns[0])))


def judged_lines(gl: DataFrame, swift: DataFrame, account_map: DataFrame, *also: str) -> DataFrame:
    """Every line that the cascade judges, once: ``is_open``, its ``account_key`` and signed
    ``amount``, and the columns named in ``also``."""
    rows = matching.cascade_rows(gl, swift, account_map, carry=("entity_id", "nostro_account", "cash_amt", "amount"))
    # Rows of one line differ only in their mapping and label.
    return rows.groupBy(*LINE).agg(
        F.bool_and(F.col("matching_rule") == UNMATCHED).alias("is_open"),
        F.first(F.coalesce("entity_id", "nostro_account")).alias("account_key"),
        F.first(parse_amount(F.coalesce("cash_amt", "amount"))).alias("amount"),
        *(F.first(c).alias(c) for c in also),
    )


def with_account(lines: DataFrame, account_map: DataFrame) -> DataFrame:
    """Adds the attributes of the one mapping row that the strict matcher would choose."""
    gl, swift = (lines.where(F.col("side") == side) for side in (SIDE_GL, SIDE_SWIFT))
    return enrich_first(gl, account_map, "account_key", GL_MAP_KEY).unionByName(
        enrich_first(swift, account_map, "account_key", SWIFT_MAP_KEY)
    )


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)")


# ---------------------------------------------------------------- movement

#: Each measure of the roll-forward and the movements that count in it.
MEASURES = {
    "opening": ("kept", "cleared"),
    "new": ("new",),
    "reopened": ("reopened",),
    "cleared": ("cleared",),
    "closing": ("kept", "new", "reopened"),
}


def line_movements(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Lines open at either of two moments, with their ``movement`` between them.

    Both are results of ``judged_lines``. An open line is ``new`` when it hadn't landed
    earlier, and ``reopened`` when it was matched then.
    """
    def at(moment: str) -> Column:
        return F.bool_and(F.when(F.col("moment") == moment, F.col("is_open")))

    both = earlier.withColumn("moment", F.lit("earlier")).unionByName(later.withColumn("moment", F.lit("later")))
    lines = both.groupBy(*LINE).agg(
        at("earlier").alias("was"), at("later").alias("now"),
        F.first("account_key").alias("account_key"), F.first("amount").alias("amount"),
    )
    movement = (
        F.when(F.col("was") & F.col("now"), "kept").when(F.col("was"), "cleared")
        .when(F.col("was").isNull(), "new").otherwise("reopened")
    )
    return lines.where("was OR now").withColumn("movement", movement).drop("was", "now")


def roll_forward_breaks(
    spark: SparkSession,
    data_dir: str,
    from_time: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc),
    to_time: dt.datetime = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Per side, account and currency: breaks open at ``from_time``, new, reopened and cleared
    ones since, and those open at ``to_time``. Writes each line's movement."""
    gl, swift, amap = tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir), tables.account_map(spark, data_dir)
    earlier, later = (
        judged_lines(gl.where(F.col("loaded_at") <= F.lit(moment)), swift.where(F.col("loaded_at") <= F.lit(moment)), amap)
        for moment in (from_time, to_time)
    )
    path = f"{new_run_dir(spark, 'roll_forward_breaks')}/movements"
    sinks.write_table(line_movements(earlier, later), path)
    lines = with_account(spark.read.parquet(path), amap)
    measures = []
    for name, movements in MEASURES.items():
        counted = F.col("movement").isin(*movements)
        measures += [F.count_if(counted).alias(f"{name}_count"), _total(F.when(counted, F.abs("amount"))).alias(f"{name}_amount")]
    return lines.groupBy("side", "account_number", "account_currency").agg(*measures)


# ---------------------------------------------------------------- balances


def latest_statements(swift: DataFrame, until: dt.date) -> DataFrame:
    """Each account's last statement dated ``until`` or before, with its closing balance."""
    statements = feeds.statement_balances(swift).withColumn("balance_date", parse_iso_date(F.col("statement_date")))
    last = F.max_by(F.struct("balance_date", "closing_balance"), F.struct("balance_date", "feed_file_name"))
    dated = statements.where((F.col("balance_date") <= F.lit(until)) & F.col("nostro_account").isNotNull())
    return dated.groupBy("nostro_account").agg(last.alias("last")).select("nostro_account", "last.*")


def prove_account_balances(spark: SparkSession, data_dir: str, statement_date: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """What the ledger should show per account: the bank's closing balance, plus entries that only
    the ledger has, less lines that only the bank has. Writes the open lines behind the figures.

    Only lines with a value date up to ``statement_date`` take part in the matching.
    """
    gl, swift, amap = tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir), tables.account_map(spark, data_dir)
    until = F.lit(statement_date)
    lines = judged_lines(
        gl.where(parse_gl_value_date(F.col("val_settle_date")) <= until),
        swift.where(parse_swift_value_date(F.col("value_date")) <= until), amap,
    )
    path = f"{new_run_dir(spark, 'prove_account_balances')}/open_lines"
    sinks.write_table(lines.where("is_open").drop("is_open"), path)
    is_gl = F.col("side") == SIDE_GL
    by_account = with_account(spark.read.parquet(path), amap).groupBy(
        F.when(is_gl, F.col("account_number")).otherwise(F.col("account_key")).alias("nostro_account")
    ).agg(
        F.count_if(is_gl).alias("gl_only_count"), _total(F.when(is_gl, F.col("amount"))).alias("gl_only_amount"),
        F.count_if(~is_gl).alias("swift_only_count"), _total(F.when(~is_gl, F.col("amount"))).alias("swift_only_amount"),
    )
    figures = latest_statements(swift, statement_date).join(by_account, "nostro_account", "left").fillna(
        0, ["gl_only_count", "swift_only_count"]
    )
    for amount in ("gl_only_amount", "swift_only_amount"):
        figures = figures.withColumn(amount, F.coalesce(amount, F.lit(0)).cast("decimal(38,4)"))
    expected = F.col("closing_balance") + F.col("gl_only_amount") - F.col("swift_only_amount")
    return figures.select(
        "nostro_account", "balance_date", "closing_balance", "gl_only_count", "gl_only_amount",
        "swift_only_count", "swift_only_amount", expected.cast("decimal(38,4)").alias("expected_ledger_balance"),
    )


# ---------------------------------------------------------------- groups


def _plain(reference: Column) -> Column:
    """A reference without outer spaces and in lower case; null if it refers to nothing."""
    text = F.translate(F.trim(reference), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(~text.isin("", "nonref"), text)


def linking_keys(lines: DataFrame) -> DataFrame:
    """The references, with their currency, that lines of both sides carry: one row per line and key."""
    is_gl = F.col("side") == SIDE_GL
    by_rule = F.array(*(
        _plain(F.when(is_gl, F.col(rule.gl_columns[0])).otherwise(F.col(rule.swift_columns[0]))) for rule in DEFAULT_RULES
    ))
    keyed = lines.select(*LINE, "account_currency", F.posexplode(by_rule).alias("rule", "reference")).dropna()
    terms = ["rule", "account_currency", "reference"]
    shared = keyed.groupBy(*terms).agg(F.min("side").alias("least"), F.max("side").alias("most")).where("least < most")
    return keyed.join(shared.select(*terms), terms).select(*LINE, "rule", F.struct("account_currency", "reference").alias("key"))


def clear_grouped_breaks(spark: SparkSession, data_dir: str, tolerance: decimal.Decimal = decimal.Decimal("0.01")) -> DataFrame:
    """Groups of open lines that references link, and whether both sides' totals agree.

    Finds bookings that were split, rounded or referenced in another spelling. Groups of
    any size are followed to the end.
    """
    gl, swift, amap = tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir), tables.account_map(spark, data_dir)
    judged = judged_lines(gl, swift, amap, *_REFERENCES).where("is_open AND amount IS NOT NULL")
    lines = stage(with_account(stage(judged, "grouped_breaks", "open"), amap), "grouped_breaks", "lines")
    groups = stage(graphs.match_groups_of(linking_keys(lines)).select(*LINE, "group_id"), "grouped_breaks", "groups")
    members = groups.join(lines.select(*LINE, "account_currency", "amount"), list(LINE))
    of_side = lambda side: _total(F.when(F.col("side") == side, F.col("amount")))
    totals = members.groupBy("group_id").agg(of_side(SIDE_GL).alias("gl_total"), of_side(SIDE_SWIFT).alias("swift_total"))
    totals = totals.withColumn("difference", (F.col("gl_total") - F.col("swift_total")).cast("decimal(38,4)"))
    return members.join(totals, "group_id").select(
        *LINE, "group_id", "account_currency", "gl_total", "swift_total", "difference",
        (F.abs("difference") <= F.lit(tolerance)).alias("cleared"),
    )
