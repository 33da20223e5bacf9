"""Readers for the ledger inputs: Parquet tables, CSV files and text lines."""

from ledgerloom.sources.tables import read_table, table_columns

__all__ = ["read_table", "table_columns"]
