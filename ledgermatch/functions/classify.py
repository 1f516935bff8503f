"""Debit/credit classification of signed amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dr_cr_two_way(amount: Column) -> Column:
    """'Dr' below zero, otherwise 'Cr' - zero and null amounts included."""
    return F.when(amount < 0, F.lit("Dr")).otherwise(F.lit("Cr"))


def dr_cr_three_way(amount: Column) -> Column:
    """'Dr' below zero, 'Cr' above zero, null at zero or for a null amount."""
    return F.when(amount < 0, F.lit("Dr")).when(amount > 0, F.lit("Cr"))


def debit_part(indicator: Column, amount: Column) -> Column:
    """The amount when the indicator is exactly 'Dr', else 0."""
    return F.when(indicator == "Dr", amount).otherwise(F.lit(0))


def credit_part(indicator: Column, amount: Column) -> Column:
    """The amount when the indicator is exactly 'Cr', else 0."""
    return F.when(indicator == "Cr", amount).otherwise(F.lit(0))
