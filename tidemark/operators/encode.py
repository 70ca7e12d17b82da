"""Encoding change rows as keyed log records in envelope form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import Scan, ordered_scan

# to_json drops null members unless told otherwise; an envelope must keep
# them so a consumer can tell an explicit null from an absent field.
KEEP_NULLS = {"ignoreNullFields": "false"}


def encode_changes(changes: DataFrame, topic: str, key: str, row: list[Column],
                   source: Column, partitions: int, ts_ms: Column,
                   op: str = "_op") -> DataFrame:
    """Records with ``topic, partition, offset, key_text, value_text``.

    The partition is ``pmod(xxhash64(key), partitions)``, so one key always
    lands in one partition and its changes stay in order.  Offsets count
    0, 1, 2... per partition in (key, value) order, numbered by a balanced
    ordered scan rather than one task per partition.
    """
    after = F.struct(*row)
    value = F.struct(F.lit(None).cast("string").alias("before"), after.alias("after"),
                     source.alias("source"), F.col(op).alias("op"), ts_ms.alias("ts_ms"))
    rec = changes.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int").alias("partition"),
        F.col(key).alias("_k"),
        F.to_json(F.struct(F.col(key).alias(key)), KEEP_NULLS).alias("key_text"),
        F.to_json(value, KEEP_NULLS).alias("value_text"))
    numbered = ordered_scan(rec, ["topic", "partition"], ["_k", "value_text"], Scan(position=True))
    return numbered.select("topic", "partition", (F.col("_pos") - 1).cast("bigint").alias("offset"),
                           "key_text", "value_text")
