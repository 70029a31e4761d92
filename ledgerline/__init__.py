"""ledgerline: cash-flow analytics on Spark.

Loads company, exchange-rate and SEPA/SWIFT payment feeds, normalises them into
partitioned Parquet tables that can be reloaded month by month, and reports
EUR balances, counterparty countries and data-quality findings per account and
company. Every job is a DataFrame-to-DataFrame function; storage and streaming
sit at the edges (``warehouse``, ``streaming``).

Sub-packages:

* ``functions``  column expressions (timestamps, account lists, money)
* ``sources``    readers for landed feed tables and raw API pages
* ``operators``  normalisation, pricing, deduplication, keys, quality checks
* ``plans``      the reports built from those operators
* ``warehouse``  stored tables: refresh, monthly loads, backfill, views
* ``streaming``  Structured Streaming versions of ingest and live reports
* ``sql``        DuckDB statements of what the reports return, used by tests
* ``jobs``       one function per named job, taking (spark, folder);
                 ``python -m ledgerline <job> <folder>`` runs one
"""

__version__ = "0.1.0"
