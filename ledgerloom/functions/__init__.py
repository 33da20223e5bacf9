"""Column expressions shared by the ledger and loading jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the row path.
"""

from ledgerloom.functions.amounts import (
    is_integer_text,
    parse_int64,
    parse_padded_int64,
    routed_amount,
)
from ledgerloom.functions.dates import month_label, strict_txn_date, year_label
from ledgerloom.functions.keys import (
    joined_key,
    period_key,
    split_period_key,
    stable_row_key,
)

__all__ = [
    "is_integer_text", "parse_int64", "parse_padded_int64", "routed_amount",
    "month_label", "year_label", "strict_txn_date",
    "joined_key", "stable_row_key", "period_key", "split_period_key",
]
