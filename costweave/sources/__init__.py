"""Readers and writers: Parquet tables, headed CSV, zipped bill archives and inventory JSON."""
