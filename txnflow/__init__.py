"""txnflow: a Spark pipeline for payment transaction messages.

Bronze (landed messages) -> silver (parsed, validated, deduplicated, enriched
transactions) -> gold (hourly risk metrics and hourly merchant metrics), with a
quarantine for unusable messages, dashboard reports and data-quality audits.
Batch passes live in :mod:`txnflow.plans`, streams in :mod:`txnflow.streaming`,
one entry point per job in :mod:`txnflow.jobs` and :mod:`txnflow.streaming.jobs`.
"""

__version__ = "0.1.0"
