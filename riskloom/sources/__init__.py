"""Readers and ingest jobs for the raw transaction-risk tables."""
