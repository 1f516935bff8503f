"""Enriching feed rows with account attributes from the mapping.

Two lookups exist. ``enrich_all`` keeps every mapping row that carries the
key, so a key mapped twice doubles the feed row (the rule cascade's input).
``enrich_first`` takes one mapping row per key and never multiplies rows (the
strict matcher's and the enriched feed table's input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.session import broadcast_if_small

MAPPING_FIELDS = ("account_name", "account_currency", "account_number", "swift_code", "country")

# Among mapping rows sharing a key, the first by these columns (nulls last) wins.
MAPPING_PREFERENCE = ("account_number", "account_currency", "account_name", "swift_code", "country")

GL_MAP_KEY = "sierra_account_numbers"
SWIFT_MAP_KEY = "account_number"

_KEY = "_map_key"


def _mapping_rows(account_map: DataFrame, map_key: str) -> DataFrame:
    return account_map.where(F.col(map_key).isNotNull()).select(
        F.col(map_key).alias(_KEY), *MAPPING_FIELDS
    )


def first_mapping_per_key(account_map: DataFrame, map_key: str) -> DataFrame:
    """One mapping row per non-null key value: the first by ``MAPPING_PREFERENCE``."""
    rows = _mapping_rows(account_map, map_key)
    order = [F.col(c).asc_nulls_last() for c in MAPPING_PREFERENCE]
    rank = F.row_number().over(Window.partitionBy(_KEY).orderBy(*order))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def _join_mapping(df: DataFrame, mapping: DataFrame, feed_key: str) -> DataFrame:
    clash = [c for c in MAPPING_FIELDS if c in df.columns]
    if clash:
        raise ValueError(f"feed already carries mapping columns {clash}")
    small = broadcast_if_small(mapping)
    return df.join(small, df[feed_key] == small[_KEY], "left").drop(_KEY)


def enrich_all(df: DataFrame, account_map: DataFrame, feed_key: str, map_key: str) -> DataFrame:
    """Left join on exact key text; each matching mapping row gives one output row."""
    return _join_mapping(df, _mapping_rows(account_map, map_key), feed_key)


def enrich_first(df: DataFrame, account_map: DataFrame, feed_key: str, map_key: str) -> DataFrame:
    """Left join to one mapping row per key; the row count never changes."""
    return _join_mapping(df, first_mapping_per_key(account_map, map_key), feed_key)


def mapped_keys(account_map: DataFrame, map_key: str) -> DataFrame:
    """Distinct non-null key values of the mapping, for existence tests."""
    return account_map.where(F.col(map_key).isNotNull()).select(F.col(map_key).alias(_KEY)).distinct()


def has_mapping(df: DataFrame, account_map: DataFrame, feed_key: str, map_key: str, flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether some mapping row carries the row's key."""
    keys = broadcast_if_small(mapped_keys(account_map, map_key).withColumn(flag, F.lit(True)))
    joined = df.join(keys, df[feed_key] == keys[_KEY], "left").drop(_KEY)
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
