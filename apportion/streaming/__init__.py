"""Structured Streaming versions of ingestion, allocation and reports."""
