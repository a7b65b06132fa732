"""souk: marketplace analytics and settlement on Apache Spark.

Whole-table DataFrame jobs for a multi-seller shop: dashboards and catalog
documents, cart pricing, payment settlement, escrow, wallets and payouts,
bulk catalog and account changes replayed from an API call log, data-quality
audits, and Structured Streaming forms of the event-driven parts.
"""

__version__ = "0.1.0"
