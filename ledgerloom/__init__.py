"""ledgerloom: account ledger analytics and keyed position loading on Spark.

The library reads transaction and position records, computes balances,
counts and statements per account and month, reshapes records into keyed
cells, and loads them into Parquet tables by upsert, sorted bulk load or a
column-mapping catalog, with per-account completion markers that make every
load safe to resume.  Every job is a DataFrame plan that Spark optimises and
distributes; nothing is gathered on the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
