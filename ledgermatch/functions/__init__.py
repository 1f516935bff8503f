"""Column expressions shared by all jobs."""

from ledgermatch.functions.amounts import (
    AMOUNT_PATTERN,
    AMOUNT_TYPE,
    amount_is_bad,
    amount_is_missing,
    parse_amount,
)
from ledgermatch.functions.classify import (
    credit_part,
    debit_part,
    dr_cr_three_way,
    dr_cr_two_way,
)
from ledgermatch.functions.dates import (
    parse_gl_value_date,
    parse_iso_date,
    parse_swift_value_date,
    utc_date,
)

__all__ = [
    "AMOUNT_PATTERN",
    "AMOUNT_TYPE",
    "amount_is_bad",
    "amount_is_missing",
    "credit_part",
    "debit_part",
    "dr_cr_three_way",
    "dr_cr_two_way",
    "parse_amount",
    "parse_gl_value_date",
    "parse_iso_date",
    "parse_swift_value_date",
    "utc_date",
]
