"""Structured Streaming versions of the ingest, scoring and report jobs."""
