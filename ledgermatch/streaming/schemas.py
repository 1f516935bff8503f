"""Declared schemas of the landed feeds; streaming sources never infer."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

_GL_TEXT = (
    "entity_id",
    "entity_currency",
    "val_settle_date",
    "external_tx_num",
    "maps_trdverify_import",
    "trade_remarks_1",
    "cash_amt",
    "trans_num",
    "feed_file_name",
)
_SWIFT_TEXT = (
    "value_date",
    "entry_date",
    "amount",
    "transaction_id",
    "transation_reference",
    "institution_reference",
    "custumer_reference",
    "description",
    "opening_balance",
    "opening_balance_date",
    "opening_balance_currency",
    "intermidiate_start_balance",
    "intermidiate_balance_date",
    "intermidiate_balance_currency",
    "intermidiate_end_balance",
    "intermidiate_end_date",
    "intermidiate_end_currency",
    "closing_balance",
    "closing_balance_date",
    "closing_balance_currency",
    "nostro_account",
    "bank_transaction_reference",
    "information",
    "feed_file_name",
    "currency_dr_cr",
)
_LANDING = (StructField("line_no", LongType()), StructField("loaded_at", TimestampType()))

GL_SCHEMA = StructType([*[StructField(c, StringType()) for c in _GL_TEXT], *_LANDING])
SWIFT_SCHEMA = StructType([*[StructField(c, StringType()) for c in _SWIFT_TEXT], *_LANDING])
