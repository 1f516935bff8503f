"""Matching jobs: the rule cascade, the strict matcher and views built on them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT, SIDES
from ledgermatch.functions import parse_amount, parse_gl_value_date, parse_swift_value_date
from ledgermatch.operators import breaks, prepare
from ledgermatch.operators.cascade import DEFAULT_RULES, UNMATCHED, MatchRule, label_cascade
from ledgermatch.operators.enrich import GL_MAP_KEY, SWIFT_MAP_KEY, enrich_first
from ledgermatch.operators.reversals import pair_reversals
from ledgermatch.operators.strict import (
    MATCHED,
    label_strict,
    scope_gl,
    scope_swift,
    shared_keys,
    strict_pairs,
)
from ledgermatch.session import new_run_dir, stage
from ledgermatch.sources import sinks, tables

CASCADE_COLUMNS = (
    "side",
    "feed_file_name",
    "line_no",
    "account_number",
    "account_currency",
    "dr_cr",
    "dc_amount",
    "matching_rule",
)
STRICT_COLUMNS = (*CASCADE_COLUMNS[:-1], "match_status")
RULE_LABELS = tuple(r.name for r in DEFAULT_RULES)

# Columns the cascade jobs carry through matching (besides rule columns).
CASCADE_CARRY = (
    "feed_file_name",
    "line_no",
    "loaded_at",
    "entity_id",
    "nostro_account",
    "account_number",
    "account_name",
    "account_currency",
    "entity_currency",
    "val_settle_date",
    "value_date",
    "cash_amt",
    "amount",
    "dr_cr",
    "dc_amount",
)


# Enough for the labels alone.
LABEL_CARRY = ("account_number", "account_currency", "dr_cr", "dc_amount")


# ---------------------------------------------------------------- cascade


def cascade_rows(
    gl: DataFrame,
    swift: DataFrame,
    account_map: DataFrame,
    rules: Sequence[MatchRule] = DEFAULT_RULES,
    carry: Sequence[str] | None = CASCADE_CARRY,
) -> DataFrame:
    """Every enriched row of both feeds, labelled, with the ``carry`` columns.

    Ledger rows with unreadable amount text are held back (see
    ``cascade_quarantine``); a ledger or statement row mapped by two mapping
    rows appears twice.
    """
    gl_prepared = prepare.cascade_gl(gl, account_map)
    swift_prepared = prepare.cascade_swift(swift, account_map)
    return label_cascade(gl_prepared.rows, swift_prepared, rules, carry=carry)


def cascade_quarantine(gl: DataFrame, account_map: DataFrame) -> DataFrame:
    return prepare.cascade_gl(gl, account_map).quarantine


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.gl_entries(spark, data_dir),
        tables.swift_lines(spark, data_dir),
        tables.account_map(spark, data_dir),
    )


def cascade_labels(
    spark: SparkSession, data_dir: str, rules: Sequence[MatchRule] = DEFAULT_RULES, carry: Sequence[str] = CASCADE_CARRY
) -> DataFrame:
    """The labelled rows of a folder's feeds. Jobs that read few columns pass them as ``carry``,
    since every rule writes what is carried."""
    gl, swift, amap = _inputs(spark, data_dir)
    return cascade_rows(gl, swift, amap, rules, carry)


def run_reconcile_cascade(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Label both feeds and write the ledger and statement rows as two outputs.

    Quarantined ledger rows go to ``<out_dir>/quarantine`` with the reason.
    """
    gl, swift, amap = _inputs(spark, data_dir)
    labelled = cascade_rows(gl, swift, amap, carry=LABEL_CARRY).select(*CASCADE_COLUMNS)
    paths = sinks.write_by_side(labelled, f"{out_dir}/labelled")
    sinks.write_table(cascade_quarantine(gl, amap), f"{out_dir}/quarantine")
    paths["quarantine"] = f"{out_dir}/quarantine"
    return paths


def reconcile_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every mapped ledger entry and statement line with the first of three
    ordered rules it satisfies, or ``Unmatched``. Writes both sides and the
    quarantine, then returns the written rows."""
    out_dir = new_run_dir(spark, "reconcile_cascade")
    run_reconcile_cascade(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/labelled").select(*CASCADE_COLUMNS)


def reconcile_cascade_as_of(spark: SparkSession, data_dir: str, as_of: str | dt.datetime = "2026-10-01 00:00:00") -> DataFrame:
    """The cascade as it stood at ``as_of`` (UTC): only lines landed by then exist."""
    gl, swift, amap = _inputs(spark, data_dir)
    bound = F.lit(_utc_instant(as_of))
    # A plain comparison on the column, so the bound reaches the parquet scan.
    gl = gl.where(F.col("loaded_at") <= bound)
    swift = swift.where(F.col("loaded_at") <= bound)
    return cascade_rows(gl, swift, amap, carry=LABEL_CARRY).select(*CASCADE_COLUMNS)


def _utc_instant(moment: str | dt.datetime) -> dt.datetime:
    """A time-zone aware instant; naive values are read as UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment


def reconcile_cascade_custom_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[MatchRule] | None = None
) -> DataFrame:
    """The cascade with a caller-supplied ordered rule list.

    Rules naming a column either side lacks are skipped with a warning. The
    default list is the three standard matching rules plus a value-date rule that the
    statement side cannot satisfy (it has no ``val_settle_date``), so it is
    reported and skipped.
    """
    if rules is None:
        rules = (
            *DEFAULT_RULES,
            MatchRule(
                "Value date",
                ("val_settle_date", "dc_amount", "account_currency"),
                ("val_settle_date", "dc_amount", "account_currency"),
            ),
        )
    return cascade_labels(spark, data_dir, rules, LABEL_CARRY).select(*CASCADE_COLUMNS)


def rule_counts(labelled: DataFrame) -> DataFrame:
    """Rows and money per side and rule; all side x rule combinations appear."""
    spark = labelled.sparkSession
    grid = spark.createDataFrame(
        [(s, r) for s in SIDES for r in (*RULE_LABELS, UNMATCHED)], "side string, matching_rule string"
    )
    counts = labelled.groupBy("side", "matching_rule").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("dc_amount").alias("dc_amount_sum")
    )
    return grid.join(counts, ["side", "matching_rule"], "left").select(
        "side",
        "matching_rule",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("dc_amount_sum", F.lit(0)).cast("decimal(38,4)").alias("dc_amount_sum"),
    )


def cascade_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows, and how much money, each cascade rule matched on each side."""
    return rule_counts(cascade_labels(spark, data_dir, carry=("dc_amount",)))


def cascade_rule_counts_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade outcome per mapped account, currency, side and rule."""
    return (
        cascade_labels(spark, data_dir, carry=LABEL_CARRY)
        .groupBy("side", "account_number", "account_currency", "matching_rule")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("dc_amount").alias("dc_amount_sum"))
        .select(
            "side",
            "account_number",
            "account_currency",
            "matching_rule",
            F.col("row_count").cast("bigint"),
            F.coalesce("dc_amount_sum", F.lit(0)).cast("decimal(38,4)").alias("dc_amount_sum"),
        )
    )


def _value_date(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn(
        "value_date_parsed",
        F.when(F.col("side") == SIDE_GL, parse_gl_value_date(F.col("val_settle_date"))).otherwise(
            parse_swift_value_date(F.col("value_date"))
        ),
    )


def open_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade rows left ``Unmatched``, with their value date read."""
    return _value_date(cascade_labels(spark, data_dir).where(F.col("matching_rule") == UNMATCHED))


def cascade_open_items_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open breaks per side, account and currency: count, debit and credit sums, oldest date."""
    return (
        open_breaks(spark, data_dir)
        .groupBy("side", "account_number", "account_currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("open_count"),
            F.coalesce(F.sum(F.when(F.col("dr_cr") == "Dr", F.col("dc_amount"))), F.lit(0))
            .cast("decimal(38,4)")
            .alias("open_debit_amount"),
            F.coalesce(F.sum(F.when(F.col("dr_cr") == "Cr", F.col("dc_amount"))), F.lit(0))
            .cast("decimal(38,4)")
            .alias("open_credit_amount"),
            F.min("value_date_parsed").alias("oldest_value_date"),
        )
    )


def daily_break_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and value of open breaks by value date, side and currency."""
    return (
        open_breaks(spark, data_dir)
        .where(F.col("value_date_parsed").isNotNull())
        .groupBy("side", F.col("value_date_parsed").alias("value_date"), "account_currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("open_count"),
            F.coalesce(F.sum("dc_amount"), F.lit(0)).cast("decimal(38,4)").alias("open_amount"),
        )
    )


UNMATCHED_EXTRACT_COLUMNS = (
    "side",
    "feed_file_name",
    "line_no",
    "account_number",
    "account_name",
    "account_currency",
    "entity_currency",
    "value_date_text",
    "amount_text",
    "dr_cr",
    "dc_amount",
    "nostro_account",
)


def unmatched_rows(labelled: DataFrame) -> DataFrame:
    """The cascade's unmatched rows in the shape the statement jobs read."""
    is_gl = F.col("side") == SIDE_GL
    return labelled.where(F.col("matching_rule") == UNMATCHED).select(
        "side",
        "feed_file_name",
        "line_no",
        "account_number",
        "account_name",
        "account_currency",
        F.when(is_gl, F.col("entity_currency")).alias("entity_currency"),
        F.when(is_gl, F.col("val_settle_date")).otherwise(F.col("value_date")).alias("value_date_text"),
        F.when(is_gl, F.col("cash_amt")).otherwise(F.col("amount")).alias("amount_text"),
        "dr_cr",
        "dc_amount",
        F.when(~is_gl, F.col("nostro_account")).alias("nostro_account"),
    )


def unmatched_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one unmatched extract per side and returns the written rows."""
    out_dir = new_run_dir(spark, "unmatched_extracts")
    sinks.write_by_side(unmatched_rows(cascade_labels(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir).select(*UNMATCHED_EXTRACT_COLUMNS)


# ---------------------------------------------------------------- strict


def strict_inputs(gl: DataFrame, swift: DataFrame, account_map: DataFrame):
    """(ledger rows in scope, statement rows in scope, prepared ledger, prepared statement)."""
    gl_p = prepare.strict_gl(gl, account_map)
    swift_p = prepare.strict_swift(swift, account_map)
    return scope_gl(gl_p.rows), scope_swift(swift_p.rows), gl_p, swift_p


STRICT_GL_COLUMNS = (
    "feed_file_name", "line_no", "loaded_at", "account_number", "account_currency", "dr_cr", "dc_amount",
    "cash_amt", "trans_num", "external_tx_num", "entity_currency",
)
STRICT_SWIFT_COLUMNS = (
    "feed_file_name", "line_no", "loaded_at", "account_number", "account_currency", "dr_cr", "dc_amount",
    "amount", "transation_reference", "institution_reference", "nostro_account",
)


def staged_strict_inputs(gl: DataFrame, swift: DataFrame, account_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The in-scope rows of both sides, narrowed and written once: every rule's
    join and anti-join reads them instead of re-reading and re-preparing the feeds."""
    gl_in, swift_in, _, _ = strict_inputs(gl, swift, account_map)
    return (
        stage(gl_in.select(*STRICT_GL_COLUMNS), "strict", "gl_in_scope"),
        stage(swift_in.select(*STRICT_SWIFT_COLUMNS), "strict", "swift_in_scope"),
    )


def strict_labels(gl: DataFrame, swift: DataFrame, account_map: DataFrame) -> DataFrame:
    gl_in, swift_in = staged_strict_inputs(gl, swift, account_map)
    # Rows equal in file and line are copies of one line, so they pair alike.
    return label_strict(gl_in, swift_in, list(STRICT_COLUMNS[1:-1]), line_identity=["feed_file_name", "line_no"])


def run_reconcile_strict(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Load the three inputs as text, label, and replace ``gl_with_status`` and
    ``swift_with_status``; quarantined rows go to ``<out_dir>/quarantine``."""
    gl, swift, amap = _inputs(spark, data_dir)
    landing = ("line_no", "loaded_at")
    gl = gl.select(*[F.col(c) if c in landing else F.col(c).cast("string") for c in gl.columns])
    swift = swift.select(*[F.col(c) if c in landing else F.col(c).cast("string") for c in swift.columns])
    amap = amap.select(*[F.col(c).cast("string") for c in tables.ACCOUNT_MAP_COLUMNS])
    # The labels read the staged inputs and pairs, so each table is cheap to write.
    labelled = strict_labels(gl, swift, amap)
    for side, name in ((SIDE_GL, "gl_with_status"), (SIDE_SWIFT, "swift_with_status")):
        rows = labelled.where(F.col("side") == side).select(*STRICT_COLUMNS)
        sinks.replace_table(rows, name, f"{out_dir}/{name}")
    _, _, gl_p, swift_p = strict_inputs(gl, swift, amap)
    quarantine = gl_p.quarantine.select(
        F.lit(SIDE_GL).alias("side"), "feed_file_name", "line_no", F.col("cash_amt").alias("amount_text"), "reason"
    ).unionByName(
        swift_p.quarantine.select(
            F.lit(SIDE_SWIFT).alias("side"), "feed_file_name", "line_no", F.col("amount").alias("amount_text"), "reason"
        )
    )
    sinks.write_table(quarantine, f"{out_dir}/quarantine")
    return {"gl": "gl_with_status", "swift": "swift_with_status", "quarantine": f"{out_dir}/quarantine"}


def reconcile_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each in-scope USD ledger entry and statement line ``Matched`` or
    ``Unmatched``; replaces the two status tables and returns their rows."""
    out_dir = new_run_dir(spark, "reconcile_strict")
    run_reconcile_strict(spark, data_dir, out_dir)
    return spark.table("gl_with_status").unionByName(spark.table("swift_with_status")).select(*STRICT_COLUMNS)


PAIR_COLUMNS = (
    "gl_feed_file_name",
    "gl_line_no",
    "swift_feed_file_name",
    "swift_line_no",
    "account_number",
    "amount_text",
    "rule_1",
    "rule_2",
    "rule_3",
)


def pairs_of(gl_in: DataFrame, swift_in: DataFrame) -> DataFrame:
    pairs = strict_pairs(gl_in, swift_in, ["feed_file_name", "line_no", "account_number", "cash_amt", "loaded_at"],
                         ["feed_file_name", "line_no", "loaded_at"])
    return pairs.select(
        "gl_feed_file_name",
        "gl_line_no",
        "swift_feed_file_name",
        "swift_line_no",
        F.col("gl_account_number").alias("account_number"),
        F.col("gl_cash_amt").alias("amount_text"),
        "rule_1",
        "rule_2",
        "rule_3",
        "gl_loaded_at",
        "swift_loaded_at",
    )


def strict_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger/statement pair the strict matcher pairs, with the rules that hold."""
    gl, swift, amap = _inputs(spark, data_dir)
    gl_in, swift_in = staged_strict_inputs(gl, swift, amap)
    return pairs_of(gl_in, swift_in).select(*PAIR_COLUMNS)


def strict_scope_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the strict matcher leaves out of its currency scope, by side and reason."""
    gl, swift, amap = _inputs(spark, data_dir)
    _, _, gl_p, swift_p = strict_inputs(gl, swift, amap)
    gl_out = gl_p.rows.where(F.col("account_currency").isNotNull() & (F.col("account_currency") != "USD")).select(
        F.lit(SIDE_GL).alias("side"), F.lit("other_currency").alias("reason"), "dc_amount"
    )
    swift_rows = swift_p.rows
    swift_out = swift_rows.where(
        F.col("account_number").isNull()
        | (F.col("account_currency").isNotNull() & (F.col("account_currency") != "USD"))
    ).select(
        F.lit(SIDE_SWIFT).alias("side"),
        F.when(F.col("account_number").isNull(), F.lit("unmapped")).otherwise(F.lit("other_currency")).alias("reason"),
        "dc_amount",
    )
    return (
        gl_out.unionByName(swift_out)
        .groupBy("side", "reason")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("dc_amount"), F.lit(0)).cast("decimal(38,4)").alias("amount_sum"),
        )
    )


def matcher_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines the cascade and the strict matcher judge differently."""
    gl, swift, amap = _inputs(spark, data_dir)
    key = ["side", "feed_file_name", "line_no"]
    rank = F.when(F.col("matching_rule") == UNMATCHED, F.lit(len(RULE_LABELS) + 1))
    for i, name in enumerate(RULE_LABELS):
        rank = rank.when(F.col("matching_rule") == name, F.lit(i + 1))
    cascade = (
        cascade_rows(gl, swift, amap, carry=())
        .groupBy(*key)
        .agg(F.min(rank.otherwise(F.lit(len(RULE_LABELS) + 1))).alias("_best"))
    )
    gl_in, swift_in, _, _ = strict_inputs(gl, swift, amap)
    lines = [df.select(F.lit(side).alias("side"), *key[1:]) for df, side in ((gl_in, SIDE_GL), (swift_in, SIDE_SWIFT))]
    matched = shared_keys(gl_in, swift_in, key[1:]).select(*key, F.lit(1).alias("_strict_hit")).distinct()
    strict = lines[0].union(lines[1]).distinct().join(matched, key, "left").fillna(0, "_strict_hit")
    labels = F.element_at(F.array(*[F.lit(n) for n in (*RULE_LABELS, UNMATCHED)]), F.col("_best"))
    return (
        cascade.join(strict, key, "inner")
        .where((F.col("_best") <= len(RULE_LABELS)) != (F.col("_strict_hit") == 1))
        .select(
            *key,
            labels.alias("cascade_rule"),
            F.when(F.col("_strict_hit") == 1, F.lit(MATCHED)).otherwise(F.lit("Unmatched")).alias("strict_status"),
        )
    )


# ---------------------------------------------------------------- enriched feeds

ENRICHED_COLUMNS = (
    "side",
    "feed_file_name",
    "line_no",
    "account_key",
    "reference_1",
    "reference_2",
    "amount_text",
    "account_name",
    "account_currency",
    "account_number",
    "swift_code",
    "country",
    "dr_cr",
    "dc_amount",
)


def enriched_lines(gl: DataFrame, swift: DataFrame, account_map: DataFrame) -> DataFrame:
    """Both feeds with one mapping row's attributes each; rows never multiply."""
    from ledgermatch.functions import dr_cr_three_way, parse_amount

    lines = tables.feed_lines(gl, swift)
    gl_part = enrich_first(lines.where(F.col("side") == SIDE_GL), account_map, "account_key", GL_MAP_KEY)
    swift_part = enrich_first(lines.where(F.col("side") == SIDE_SWIFT), account_map, "account_key", SWIFT_MAP_KEY)
    amount = parse_amount(F.col("amount_text"))
    return (
        gl_part.unionByName(swift_part)
        .withColumn("dr_cr", dr_cr_three_way(amount))
        .withColumn("dc_amount", F.abs(amount))
        .select(*ENRICHED_COLUMNS)
    )


def enriched_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes both feeds enriched from one mapping row per key and returns the table."""
    gl, swift, amap = _inputs(spark, data_dir)
    path = f"{new_run_dir(spark, 'enriched_feed_lines')}/enriched"
    sinks.write_table(enriched_lines(gl, swift, amap), path)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


# ---------------------------------------------------------------- suggestions


def suggest_counterparts_for_breaks(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """For each open ledger break, the best-scoring open statement lines of its
    account, with the features that agree. Weights are learned from the
    cascade's own matches."""
    from ledgermatch.operators import suggest

    labelled = _value_date(cascade_labels(spark, data_dir)).withColumnRenamed("value_date_parsed", "value_day")
    labelled = labelled.drop("value_date")
    # Written once: learning reads the lines in several small aggregates.
    lines = stage(suggest.lines_for_scoring(labelled), "suggest", "lines")
    weights = suggest.learn_weights(lines)
    breaks = lines.where(F.col("matching_rule") == UNMATCHED)
    return suggest.score_candidates(suggest.candidates(breaks), weights, top)


# ---------------------------------------------------------------- reversals


def reversal_pairs(labelled: DataFrame, corrections: DataFrame) -> DataFrame:
    """Pairs of entries that cancel each other, among the lines that ``labelled`` leaves
    open on all their accounts and the correction entries."""
    line = ("side", "feed_file_name", "line_no")
    # Rows of one line differ only in their mapping and label.
    feed = labelled.groupBy(*line).agg(
        F.bool_and(F.col("matching_rule") == UNMATCHED).alias("_open"),
        F.first(F.coalesce("entity_id", "nostro_account")).alias("account_key"),
        F.first(F.coalesce("trans_num", "transation_reference")).alias("reference"),
        F.first(F.coalesce("cash_amt", "amount")).alias("amount"),
    ).where("_open").drop("_open").withColumn("is_correction", F.lit(False))
    taken_back = corrections.select(
        *line, "account_key", F.col("related_reference").alias("reference"), "amount", F.lit(True).alias("is_correction")
    ).distinct()
    return pair_reversals(feed.unionByName(taken_back).withColumn("amount", parse_amount(F.col("amount"))))


def reversal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of entries that cancel each other, among the lines the cascade left
    open on all their accounts and the correction entries."""
    gl, swift, amap = _inputs(spark, data_dir)
    labelled = cascade_rows(gl, swift, amap, carry=("entity_id", "nostro_account", "cash_amt", "amount"))
    return reversal_pairs(labelled, tables.correction_entries(spark, data_dir))


# ---------------------------------------------------------------- explanations


def explain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the cascade left each open row: no counterpart, another amount or currency, or a
    counterpart that an earlier rule took."""
    gl, swift, amap = _inputs(spark, data_dir)
    labelled = cascade_rows(gl, swift, amap, carry=LABEL_CARRY)
    explained = breaks.explain_breaks(labelled)
    return explained.select(*CASCADE_COLUMNS[:-1], "reason", "amount_gap")
