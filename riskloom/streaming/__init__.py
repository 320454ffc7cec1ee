"""Structured Streaming forms of payment ingest and live scoring."""
