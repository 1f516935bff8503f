"""Reading amount text as landed in the feeds.

Feeds carry signed amounts as text: ``-1234.56``, ``12e0``, padded with
spaces, or unreadable forms such as ``1,234.56`` and ``NaN``. Readable text,
once trimmed of spaces, is an optional sign, digits, an optional fraction and
an optional exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
AMOUNT_TYPE = "decimal(22,4)"


def _trimmed(text: Column) -> Column:
    return F.trim(text)


def amount_is_missing(text: Column) -> Column:
    """Null text, or text that is empty once trimmed."""
    return text.isNull() | (_trimmed(text) == "")


def amount_is_bad(text: Column, empty_is_bad: bool = False) -> Column:
    """Text present but unreadable. Never null.

    ``empty_is_bad`` decides whether blank text counts as unreadable (the
    strict matcher quarantines it) or as a missing amount (the cascade and landing
    keep it as null).
    """
    t = _trimmed(text)
    unreadable = ~F.coalesce(t.rlike(AMOUNT_PATTERN), F.lit(False))
    if empty_is_bad:
        return text.isNotNull() & unreadable
    return text.isNotNull() & (t != "") & unreadable


def parse_amount(text: Column) -> Column:
    """The amount as ``decimal(22,4)``; null when missing or unreadable."""
    t = _trimmed(text)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT_TYPE))
