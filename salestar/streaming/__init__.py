"""Structured Streaming ingest and running aggregates over arriving sale records."""
