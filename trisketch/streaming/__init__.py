"""Structured Streaming: running statistics, idempotent sinks and threshold ingestion."""
