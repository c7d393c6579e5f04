"""shelfstat: retail store analytics as Spark DataFrame jobs.

The library works over the nine tables of a supermarket's store database
(departments, workers, manufacturers, goods, discount_cards, invoice,
supplies, receipts, selling). Stock is never stored: it is always units
received minus units sold, so most reports are built from one shared
per-product ledger.

Layout:
    sources/    declared schemas, typed loading, immutable snapshots
    functions/  column expressions shared by the jobs (money, ratios, dates)
    plans/      shared frames: the ledger, joined sale and supply lines,
                latest lots, running totals and stock admission
    operators/  the reports, audits, ingest validations, table updates
                and estimates
    streaming/  Structured Streaming jobs over arriving table files
    jobs        one entry point per job, taking (spark, source folder)
    refresh     the nightly load, validate, rebuild and publish run
"""

from shelfstat.sources.tables import StoreTables, read_tables

__all__ = ["StoreTables", "read_tables"]
