"""Incremental landing of feed files with Structured Streaming."""
