"""Entries of one account that cancel each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.numbering import number_within_groups

#: What the debit and the credit of a pair have in common.
SHARED = ("side", "account_key", "reference", "amount")
LINE = ("is_correction", "feed_file_name", "line_no")


def usable_reference(reference: Column) -> Column:
    """The reference as it is; null for the placeholder NONREF, which identifies nothing."""
    return F.when(F.upper(F.trim(reference)) != "NONREF", reference)


def pair_reversals(lines: DataFrame) -> DataFrame:
    """Pairs debits with credits of equal ``SHARED`` values, each line at most once.

    ``lines`` holds ``side``, ``account_key``, ``reference``, a signed ``amount``
    and the columns of ``LINE``, each line once. Where several lines share all
    values, the first debit pairs with the first credit and so on, feed lines
    before corrections. Lines with a null value or a zero amount stay unpaired.
    """
    usable = lines.withColumn("reference", usable_reference(F.col("reference"))).dropna(subset=list(SHARED))
    signed = usable.where("amount != 0").withColumn("debit", F.col("amount") < 0).withColumn("amount", F.abs("amount"))
    numbered = number_within_groups(
        signed.withColumn("_group", F.struct(*SHARED, "debit")), "_group", [F.col(c) for c in LINE], "_nth"
    )

    def ends(of: Column, name: str) -> DataFrame:
        return numbered.where(of).select(*SHARED, "_nth", *(F.col(c).alias(f"{name}_{c}") for c in LINE))

    return ends(F.col("debit"), "debit").join(ends(~F.col("debit"), "credit"), [*SHARED, "_nth"]).drop("_nth")
