"""Structured Streaming versions of the ingestion jobs."""
