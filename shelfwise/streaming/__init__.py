"""Incremental enrichment of catalogue files as they arrive (Structured Streaming)."""
