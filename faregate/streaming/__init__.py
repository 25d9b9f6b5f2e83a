"""Structured Streaming versions of ingest, deduplication and live counts."""
