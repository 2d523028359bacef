"""Structured Streaming ingest and live summaries."""
