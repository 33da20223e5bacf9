"""Amounts written as integer text and their routing to debit or credit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT_PATTERN = "^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(amount: str | Column) -> Column:
    """True when the text is an optional sign then digits and fits in 64 bits.

    Null text gives false, never null, so it can be used as a filter or a
    count condition directly.
    """
    c = _col(amount)
    return F.coalesce(c.rlike(INTEGER_TEXT_PATTERN) & c.try_cast("bigint").isNotNull(),
                      F.lit(False))


def parse_int64(amount: str | Column) -> Column:
    """Strict 64-bit parse.  Under ANSI mode a malformed amount is an error."""
    return _col(amount).cast("bigint")


def parse_padded_int64(amount: str | Column) -> Column:
    """64-bit parse of counted ledger amounts, which may be zero-padded.

    Landing files pad amounts with zeros on the left, also in front of a
    sign (``00-225225`` is -225225).  Zeros before a sign are dropped; any
    other malformed text is still an error under ANSI mode, and a missing
    amount adds nothing.
    """
    return _unpadded(amount).cast("bigint")


def parse_padded_decimal(amount: str | Column) -> Column:
    """Like :func:`parse_padded_int64`, for amounts with up to two decimals."""
    return _unpadded(amount).cast("decimal(38,2)")


def _unpadded(amount: str | Column) -> Column:
    c = _col(amount)
    # Only text starting with a zero can carry padding before a sign; the
    # cheap prefix test keeps the regular expression off almost every row.
    return F.when(c.startswith("0"), F.regexp_replace(c, r"^0+([+-])", "$1")).otherwise(c)


def routed_amount(txn_type: str | Column, amount: str | Column,
                  codes: Iterable[str]) -> Column:
    """The amount when the type is exactly one of ``codes``, else 0.

    The amount of any other row is never parsed, so text such as ``n/a`` on
    an uncounted row cannot fail the job.  A counted row without an amount
    adds 0, so totals are never null.
    """
    codes = list(codes)
    t = _col(txn_type)
    cond = t == codes[0] if len(codes) == 1 else t.isin(codes)
    return F.when(cond, F.coalesce(parse_padded_int64(amount), F.lit(0).cast("bigint"))) \
            .otherwise(F.lit(0).cast("bigint"))
