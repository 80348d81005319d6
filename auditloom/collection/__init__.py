"""Ingestion of raw trace events into the audit table and the incremental hourly summary."""
