"""Structured Streaming jobs: row-local checks at ingestion, running counts
per load day, and deduplication of re-sent orders; plus an incremental,
restartable merge into the audit's clean table."""
