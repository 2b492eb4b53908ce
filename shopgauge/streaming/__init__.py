"""Structured Streaming jobs: durable order ingest and continuously updated reports."""
