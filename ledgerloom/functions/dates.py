"""Transaction dates written as ``ddMMMyyyy`` text (``05JAN2018``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case month labels a valid transaction date may carry, January first.
MONTH_LABELS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

TXN_DATE_PATTERN = "^[0-9]{2}(" + "|".join(MONTH_LABELS) + ")[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(txn_date: str | Column) -> Column:
    """Characters 3 to 5 of the date as written: no trimming or case change.

    A short date gives a short or empty label and null stays null.
    """
    return F.substring(_col(txn_date), 3, 3)


def year_label(txn_date: str | Column) -> Column:
    """Characters 6 to 9 of the date as written."""
    return F.substring(_col(txn_date), 6, 4)


def strict_txn_date(txn_date: str | Column) -> Column:
    """The date as a ``DateType`` when the text is exactly ``ddMMMyyyy``.

    The month must be upper case and the day must exist in the calendar;
    anything else gives null.  (Spark's month-name parsing ignores case,
    hence the pattern check first.)
    """
    c = _col(txn_date)
    return F.when(c.rlike(TXN_DATE_PATTERN), F.try_to_date(c, "ddMMMyyyy"))


def month_number(label: str | Column) -> Column:
    """1 to 12 for an upper-case month label, else null."""
    c = _col(label)
    expr = None
    for i, name in enumerate(MONTH_LABELS, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def midnight_utc(date_col: str | Column) -> Column:
    """Timestamp of midnight UTC that starts a date, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(date_col)).cast("long") * F.lit(86400))
