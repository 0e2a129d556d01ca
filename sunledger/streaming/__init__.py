"""Structured Streaming forms of ingestion, roll-ups and monitoring."""
