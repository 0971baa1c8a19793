"""Batch jobs that write tables: the weekly refresh, upload ingestion and incremental merges."""
