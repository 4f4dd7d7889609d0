"""Sentiment measurement over discussion-forum comments, built on Spark.

The package turns raw comment and story dumps plus a small hand-labelled set into
per-comment positive/negative flags and aggregate sentiment-rate reports.

Layout:
  functions/  column expressions (text normalisation, ids, days, labels) and SQL functions
  sources/    readers and writers for dumps, snapshots and report files
  operators/  DataFrame -> DataFrame building blocks (joins, filters, features, models, reports)
  plans/      jobs that read a folder of tables and compose operators into results
  streaming/  Structured Streaming versions of the ingest, scoring and report jobs
"""

__all__ = ["schemas", "storage", "tables"]
