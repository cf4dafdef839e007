"""civicfeed: public-record feed ingestion and clean-up as Spark DataFrame jobs.

Landed JSON, HTML and binary payloads become typed tables with a stable identity,
are loaded idempotently (insert-if-absent, upsert, child replacement, snapshot
release), enriched with parsed event times and coordinates, de-duplicated and
reconciled -- in batch or under Structured Streaming.
"""

__all__ = ["session"]
