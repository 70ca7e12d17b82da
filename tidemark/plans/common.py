"""Inputs shared by the jobs: topic names, parsed change streams, instants."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.envelope import (
    SALES_IMAGE,
    USERS_IMAGE,
    changes_only,
    distinct_changes,
    parse_changes,
)
from tidemark.sources.topics import read_records, read_topic

USERS_TOPIC = "postgres.public.users"
SALES_TOPIC = "postgres.public.sales"
SHIPMENTS_TOPIC = "warehouse.public.shipments"
LEGACY_USERS_TOPIC = "appdb_legacy.public.users"
HEARTBEAT_TOPIC = "__debezium-heartbeat.postgres"
HISTORY_TOPIC = "schema-history.appdb"
CHANGE_TOPICS = (USERS_TOPIC, SALES_TOPIC)

POSITION = ["topic", "partition", "offset"]


def epoch_ms(text: str) -> int:
    """Milliseconds since the epoch of an ISO instant read as UTC."""
    dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


def utc_timestamp(text: str):
    return F.timestamp_millis(F.lit(epoch_ms(text)))


def positions(df: DataFrame) -> DataFrame:
    """One row per stored position: repeated copies of a record collapse.

    Copies at one position are identical, so jobs apply this after parsing
    and projecting, and only the small derived columns are shuffled.
    """
    return df.dropDuplicates(POSITION)


def topic_records(spark: SparkSession, base_dir: str,
                  topics: tuple[str, ...] | str | None = None) -> DataFrame:
    """Stored records of the given topics (all when None)."""
    if topics is None:
        df = read_records(spark, base_dir)
    elif isinstance(topics, str):
        df = read_topic(spark, base_dir, topics)
    else:
        df = read_records(spark, base_dir).where(F.col("topic").isin(*topics))
    return df


def topic_changes(spark: SparkSession, base_dir: str, topics, image: T.DataType,
                  key: str = "id", keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """Changes with a non-null key from the given topics."""
    recs = topic_records(spark, base_dir, topics)
    return changes_only(parse_changes(recs, image, key=key, keep=keep))


def users_changes(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    ch = topic_changes(spark, base_dir, USERS_TOPIC, USERS_IMAGE)
    return distinct_changes(ch) if distinct else ch


def sales_changes(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    ch = topic_changes(spark, base_dir, SALES_TOPIC, SALES_IMAGE)
    return distinct_changes(ch) if distinct else ch
