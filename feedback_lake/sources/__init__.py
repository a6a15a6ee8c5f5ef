"""Readers and writers: JSONL, Parquet, CSV, reports, catalog tables and versioned directories."""
