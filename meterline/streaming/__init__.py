"""Structured Streaming versions of ingest and load."""
