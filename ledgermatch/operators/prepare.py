"""Feed preparation for the matchers: amount reading, quarantine, enrichment.

Both matchers read the ledger's ``cash_amt`` and the statement's ``amount``.
Text that is present but unreadable sends a ledger row to quarantine (blank
text is a missing amount to the cascade, unreadable to the strict matcher); a
statement row with unreadable text stays, with a null amount (cascade) or is
quarantined as well (strict matcher).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import amount_is_bad, dr_cr_three_way, dr_cr_two_way, parse_amount
from ledgermatch.operators.enrich import (
    GL_MAP_KEY,
    SWIFT_MAP_KEY,
    enrich_all,
    enrich_first,
)


@dataclass(frozen=True)
class Prepared:
    """Rows that go on to matching, and rows held back with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def _split(df: DataFrame, text_col: str, empty_is_bad: bool = True) -> Prepared:
    bad = amount_is_bad(F.col(text_col), empty_is_bad)
    quarantine = df.where(bad).withColumn("reason", F.lit("bad_amount_text"))
    return Prepared(df.where(~bad), quarantine)


def _with_amounts(df: DataFrame, text_col: str, three_way: bool) -> DataFrame:
    # Parsed once into a column: the pattern match and cast are the costliest
    # per-row work here, and both outputs derive from the parsed value.
    classify = dr_cr_three_way if three_way else dr_cr_two_way
    parsed = df.withColumn("_amount", parse_amount(F.col(text_col)))
    return (
        parsed.withColumn("dr_cr", classify(F.col("_amount")))
        .withColumn("dc_amount", F.abs(F.col("_amount")))
        .drop("_amount")
    )


def cascade_gl(gl: DataFrame, account_map: DataFrame) -> Prepared:
    """Ledger rows for the cascade: every mapping row of the entity, two-way Dr/Cr."""
    split = _split(gl, "cash_amt", empty_is_bad=False)
    rows = enrich_all(split.rows, account_map, "entity_id", GL_MAP_KEY)
    return Prepared(_with_amounts(rows, "cash_amt", three_way=False), split.quarantine)


def cascade_swift(swift: DataFrame, account_map: DataFrame) -> DataFrame:
    """Statement rows for the cascade: unreadable amounts become null and stay."""
    rows = enrich_all(swift, account_map, "nostro_account", SWIFT_MAP_KEY)
    return _with_amounts(rows, "amount", three_way=False)


def strict_gl(gl: DataFrame, account_map: DataFrame) -> Prepared:
    """Ledger rows for the strict matcher: one mapping row per key, three-way Dr/Cr."""
    split = _split(gl, "cash_amt")
    rows = enrich_first(split.rows, account_map, "entity_id", GL_MAP_KEY)
    return Prepared(_with_amounts(rows, "cash_amt", three_way=True), split.quarantine)


def strict_swift(swift: DataFrame, account_map: DataFrame) -> Prepared:
    """Statement rows for the strict matcher: unreadable amounts are quarantined too."""
    split = _split(swift, "amount")
    rows = enrich_first(split.rows, account_map, "nostro_account", SWIFT_MAP_KEY)
    return Prepared(_with_amounts(rows, "amount", three_way=True), split.quarantine)
