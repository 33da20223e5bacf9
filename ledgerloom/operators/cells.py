"""Records reshaped into keyed cells ``(row_key, family, qualifier, value)``.

A record becomes several cells that share a row key (wide layout), or one
row key per field (tall layout).  A null field writes no cell, so a later
load never blanks an older value.  Values stay text exactly as given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.keys import joined_key

POSITION_FAMILY = "position"
# Wide layout: qualifier and the position field it holds; the account is
# only part of the row key.
WIDE_FIELDS = (("pp_code", "pp_code"), ("position", "posn"), ("amount", "amount"))
# Tall layout: index, qualifier and field, each cell under its own row key.
TALL_FIELDS = ((0, "account_number", "acct_key"), (1, "amount", "amount"),
               (2, "position", "posn"), (3, "pp_code", "pp_code"))
# Generic layout: one cell per field, qualified by the field's name.
GENERIC_FIELDS = (("ACCT_KEY", "acct_key"), ("PP_CODE", "pp_code"),
                  ("POSN", "posn"), ("AMOUNT", "amount"))


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cells(df: DataFrame, row_key: Column, family: str,
             fields: Sequence[tuple[str, str | Column]], carry: Sequence[str] = ()) -> DataFrame:
    """One cell per non-null field, all sharing ``row_key``."""
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), _c(v).cast("string").alias("value"))
                        for q, v in fields])
    return (df.select(*carry, row_key.alias("row_key"), F.lit(family).alias("family"),
                      F.inline(entries))
              .where(F.col("value").isNotNull())
              .select(*carry, "row_key", "family", "qualifier", "value"))


def wide_cells(df: DataFrame, carry: Sequence[str] = ("batch_id", "seq", "acct_key")) -> DataFrame:
    """Cells of the wide layout under row key ``{acct_key}_{posn}``."""
    return to_cells(df, joined_key("acct_key", "posn"), POSITION_FAMILY, WIDE_FIELDS, carry)


def tall_cells(df: DataFrame, carry: Sequence[str] = ("batch_id", "seq", "acct_key")) -> DataFrame:
    """Cells of the tall layout: row key ``{acct_key}_{posn}_{i}_{qualifier}`` per field."""
    entries = F.array(*[F.struct(joined_key("acct_key", "posn", F.lit(str(i)), F.lit(q)).alias("row_key"),
                                 F.lit(q).alias("qualifier"), F.col(v).cast("string").alias("value"))
                        for i, q, v in TALL_FIELDS])
    return (df.select(*carry, F.inline(entries))
              .where(F.col("value").isNotNull())
              .withColumn("family", F.lit(POSITION_FAMILY))
              .select(*carry, "row_key", "family", "qualifier", "value"))


def generic_cells(df: DataFrame, key_parts: Sequence[str] = ("acct_key", "posn"), sep: str = "_",
                  carry: Sequence[str] = ("batch_id", "seq", "acct_key")) -> DataFrame:
    """Cells of the generic layout: one per field, key parts joined by ``sep``."""
    return to_cells(df, joined_key(*key_parts, sep=sep), POSITION_FAMILY, GENERIC_FIELDS, carry)


def cell_bytes(cells: DataFrame) -> DataFrame:
    """The stored value as upper-case UTF-8 hex and its length in bytes."""
    raw = F.encode(F.col("value"), "UTF-8")
    return cells.withColumn("value_hex", F.upper(F.hex(raw))).withColumn("byte_length", F.octet_length(raw))
