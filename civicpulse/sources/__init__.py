"""Readers and writers: raw dumps, Parquet snapshots and CSV report folders."""
