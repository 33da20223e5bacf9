"""Runnable queries and jobs: each takes a session and a data folder.

A data folder holds one Parquet file per table (``txn_records.parquet``,
``positions.parquet`` and so on).  Jobs that write take their output folder
as an argument, or make a fresh one under the session's checkpoint folder.
"""
