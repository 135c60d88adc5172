"""Structured Streaming ingestion of uploaded files."""
