"""walletlake: Spark jobs for the analytics of a multi-currency consumer wallet.

The package turns raw wallet feeds (transfers, ledger postings, product operations, card
transactions, app events, identity links, provider records and exchange rates) into a
USD-valued ledger and the reports built on it: revenue and margin, balances and statements,
reconciliation, transaction-monitoring alerts, identity and fraud signals, user features,
retention and campaign audiences.

Layout:

- ``sources``: declared input schemas, table readers, live-row rules and table sinks.
- ``functions``: column expressions shared by the jobs (money rounding, JSON paths, dates, text).
- ``operators``: reusable DataFrame operators (as-of rate lookup, latest row per key, checks).
- ``plans``: the jobs themselves, one function per report, each taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the jobs that run continuously.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
