"""DataFrame-to-DataFrame building blocks of the ledger and loading jobs."""
