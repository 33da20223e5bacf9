"""Row keys of the keyed layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_key(*parts: str | Column, sep: str = "_") -> Column:
    """Key parts joined by ``sep``; null when any part is null.

    ``concat`` (not ``concat_ws``) is used on purpose: a null part must not
    silently shorten a key.
    """
    cols = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


def stable_row_key(*parts: str | Column) -> Column:
    """A key that is the same on every run and differs between part tuples.

    The parts are encoded as a JSON array (which escapes any separator a
    part might hold) and hashed with SHA-256, so keys neither collide in
    practice nor depend on the clock.
    """
    return F.sha2(F.to_json(F.array(*[_col(p).cast("string") for p in parts])), 256)


def period_key(account: str | Column, month: str | Column, year: str | Column) -> Column:
    """Account, month label and year joined with no separator; null if any part is."""
    return F.concat(_col(account), _col(month), _col(year))


def split_period_key(key: str | Column) -> tuple[Column, Column, Column]:
    """Account, month label and year cut from a period key by its last 7 characters.

    The inverse of :func:`period_key` for a three-character month and a
    four-character year.
    """
    k = _col(key)
    n = F.length(k)
    return (F.substring(k, F.lit(1), n - 7), F.substring(k, n - 6, F.lit(3)),
            F.substring(k, n - 3, F.lit(4)))
