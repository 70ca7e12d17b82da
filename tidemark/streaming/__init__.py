"""Structured Streaming pipelines: replicate, total, count, archive, sync."""
