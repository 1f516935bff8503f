"""Reading value dates and landing times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_YYMMDD = r"^[0-9]{6}$"
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD``, a real date, else null."""
    return F.when(text.rlike(_ISO), F.try_to_date(text, "yyyy-MM-dd"))


def parse_gl_value_date(text: Column) -> Column:
    """Ledger value date: ``YYYY-MM-DD`` or ``DD/MM/YYYY``, a real date, else null."""
    return F.coalesce(
        parse_iso_date(text),
        F.when(text.rlike(_DMY), F.try_to_date(text, "dd/MM/yyyy")),
    )


def parse_swift_value_date(text: Column) -> Column:
    """Statement value date: ``YYYY-MM-DD`` or ``YYMMDD`` (meaning 20YY), else null."""
    return F.coalesce(
        parse_iso_date(text),
        F.when(
            text.rlike(_YYMMDD),
            F.try_to_date(F.concat(F.lit("20"), text), "yyyyMMdd"),
        ),
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day_end_micros(day: Column) -> Column:
    """Microseconds since the epoch of the UTC midnight that ends ``day``."""
    return (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(_MICROS_PER_DAY)
