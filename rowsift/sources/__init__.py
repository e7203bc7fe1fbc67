"""Readers and writers: Parquet tables, landed CSV text, idempotent sinks."""
