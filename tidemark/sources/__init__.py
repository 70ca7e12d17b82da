"""Readers: stored tables, topics (batch and stream) and database snapshots."""

from tidemark.sources.tables import load_table, table_path
from tidemark.sources.topics import (
    RECORD_SCHEMA,
    read_records,
    read_topic,
    read_topic_pattern,
    read_records_stream,
    read_topic_stream,
    read_topic_pattern_stream,
    topic_matches,
)

__all__ = [
    "RECORD_SCHEMA",
    "load_table",
    "table_path",
    "read_records",
    "read_topic",
    "read_records_stream",
    "read_topic_stream",
    "read_topic_pattern_stream",
    "topic_matches",
]
