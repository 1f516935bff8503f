"""Jobs that look line by line for a counterpart on the other side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.functions import amount_is_bad, parse_amount
from ledgermatch.operators.cascade import DEFAULT_RULES, UNMATCHED
from ledgermatch.operators.enrich import GL_MAP_KEY, SWIFT_MAP_KEY, enrich_first, has_mapping
from ledgermatch.operators.numbering import number_within_groups
from ledgermatch.session import stage
from ledgermatch.sources import tables

LINE = ("side", "feed_file_name", "line_no")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of both feeds once, with its unsigned amount, one reference per matching rule, and
    whether the cascade holds it back for its amount text."""
    lines = tables.feed_lines(tables.gl_entries(spark, data_dir), tables.swift_lines(spark, data_dir))
    is_gl = F.col("side") == SIDE_GL
    return lines.select(
        *LINE, "account_key", "value_date",
        (is_gl & amount_is_bad(F.col("amount_text"))).alias("held_back"),
        F.abs(parse_amount(F.col("amount_text"))).alias("dc_amount"),
        F.col("reference_1").alias("reference_0"),
        F.col("reference_2").alias("reference_1"),
        F.when(is_gl, F.col("reference_2")).otherwise(F.col("reference_1")).alias("reference_2"),
    ).distinct()


def pair_in_order(lines: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Pairs ledger with statement lines one to one, rule by rule.

    ``lines`` holds each line once: ``LINE``, ``value_date``, ``dc_amount``,
    ``account_currency`` and ``reference_0``, ``reference_1``, ... by rule. Among
    the lines still open that agree on a rule's reference, amount and currency,
    the first ledger line pairs with the first statement line by value date, and
    so on. Lines left over come out alone, as ``Unmatched``. Positions come from
    range partitions, so a reference that very many lines share is spread over tasks.
    """
    found, left = [], lines
    for n, name in enumerate(rule_names):
        shared = [f"reference_{n}", "dc_amount", "account_currency"]
        keyed = left.dropna(subset=shared)
        # Only values that both sides carry can pair, and only their lines are numbered.
        both = keyed.groupBy(*shared).agg(F.min("side").alias("_least"), F.max("side").alias("_most")).where("_least < _most")
        numbered = number_within_groups(
            keyed.join(both, shared).select(F.struct(*shared, "side").alias("_group"), "value_date", *LINE[1:]),
            "_group", [F.col("value_date").asc_nulls_last(), F.col("feed_file_name"), F.col("line_no")], "_nth",
        )

        def ends(side: str, prefix: str) -> DataFrame:
            return numbered.where(F.col("_group.side") == side).select(
                *(F.col(f"_group.{c}").alias(c) for c in shared), "_nth", *(F.col(c).alias(f"{prefix}_{c}") for c in LINE[1:])
            )

        pairs = stage(
            ends(SIDE_GL, "gl").join(ends(SIDE_SWIFT, "swift"), [*shared, "_nth"]).drop("_nth", shared[0]),
            "one_to_one", f"pairs_{n}",
        )
        found.append(pairs.withColumn("matching_rule", F.lit(name)))
        paired = [
            pairs.select(F.lit(side).alias("side"), *(F.col(f"{prefix}_{c}").alias(c) for c in LINE[1:]))
            for side, prefix in ((SIDE_GL, "gl"), (SIDE_SWIFT, "swift"))
        ]
        left = stage(left.join(paired[0].union(paired[1]), list(LINE), "left_anti"), "one_to_one", f"left_{n}")
    own = lambda side, c: F.when(F.col("side") == side, F.col(c))
    alone = left.select(
        "dc_amount", "account_currency",
        *(own(side, c).alias(f"{prefix}_{c}") for side, prefix in ((SIDE_GL, "gl"), (SIDE_SWIFT, "swift")) for c in LINE[1:]),
        F.lit(UNMATCHED).alias("matching_rule"),
    )
    for pairs in found:
        alone = alone.unionByName(pairs)
    return alone.select(
        "gl_feed_file_name", "gl_line_no", "swift_feed_file_name", "swift_line_no", "account_currency", "dc_amount", "matching_rule"
    )


def pair_lines_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger line with at most one statement line, so that an entry booked twice
    and confirmed once leaves one line open."""
    lines, amap = _lines(spark, data_dir).where("NOT held_back"), tables.account_map(spark, data_dir)
    sides = [
        enrich_first(lines.where(F.col("side") == side), amap, "account_key", key)
        for side, key in ((SIDE_GL, GL_MAP_KEY), (SIDE_SWIFT, SWIFT_MAP_KEY))
    ]
    references = [f"reference_{n}" for n in range(len(DEFAULT_RULES))]
    columns = [*LINE, "value_date", "dc_amount", "account_currency", *references]
    both = stage(sides[0].select(columns).union(sides[1].select(columns)), "one_to_one", "lines")
    return pair_in_order(both, [rule.name for rule in DEFAULT_RULES])


def propose_account_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For feed keys without a mapping row: the mapped accounts of the other side whose
    lines agree with the key's lines in amount and reference, and how many lines say so.

    A line meets each account once per reference and amount, however many lines
    of the account carry them.
    """
    lines, amap = _lines(spark, data_dir), tables.account_map(spark, data_dir)
    lines = lines.where(F.col("account_key").isNotNull())
    marked = stage(
        has_mapping(lines.where(F.col("side") == SIDE_GL), amap, "account_key", GL_MAP_KEY, "mapped").unionByName(
            has_mapping(lines.where(F.col("side") == SIDE_SWIFT), amap, "account_key", SWIFT_MAP_KEY, "mapped")
        ),
        "propose_mappings", "lines",
    )
    by_rule = F.posexplode(F.array(*(F.col(f"reference_{n}") for n in range(len(DEFAULT_RULES))))).alias("rule", "reference")
    references = marked.select(*LINE, "account_key", "mapped", "dc_amount", by_rule).dropna(subset=["reference", "dc_amount"])
    agree = ["side", "rule", "reference", "dc_amount"]
    other_side = F.when(F.col("side") == SIDE_GL, SIDE_SWIFT).otherwise(SIDE_GL).alias("side")
    partners = references.where("mapped").select(other_side, *agree[1:], F.col("account_key").alias("partner_key")).distinct()
    unmapped = marked.where("NOT mapped").groupBy("side", "account_key").agg(F.count(F.lit(1)).alias("key_lines"))
    support = references.where("NOT mapped").join(partners, agree).select(*LINE, "account_key", "partner_key").distinct()
    counted = support.groupBy("side", "account_key", "partner_key").agg(F.count(F.lit(1)).alias("supporting_lines"))
    return counted.join(unmapped, ["side", "account_key"]).select(
        "side", F.col("account_key").alias("raw_key"), "partner_key", "supporting_lines", "key_lines"
    )
