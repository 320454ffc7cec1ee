"""Preparation of training text and vectors: deduplication, filtering, extraction, packing."""
