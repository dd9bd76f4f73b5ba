"""Structured Streaming jobs: incremental file ingest, row-local rules, running loss."""
