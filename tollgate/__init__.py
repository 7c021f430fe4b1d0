"""tollgate: a write-audit-publish engine for transactional data on Spark.

A daily batch of transactions is landed in a staging table (write), checked
against blocking and advisory data-quality suites (audit), and only then are
its eligible rows masked, deduplicated and appended to a published table
(publish).  The published table feeds per-user history, fact and dimension
models, and every run leaves validation, freshness and lineage log rows.

Everything is a function from DataFrames to DataFrames; only the modules in
``tollgate.sources`` and ``tollgate.plans`` read or write storage.
"""

__version__ = "0.1.0"
