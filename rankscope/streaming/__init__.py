"""Structured Streaming jobs: incremental ingest and a live hourly trend."""
