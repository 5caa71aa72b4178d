"""Structured Streaming forms of the jobs: ingest, running counts, stateful metrics."""
