"""Database tables as change streams: the snapshot phase of capture.

Needs the database's JDBC driver on the classpath.  Credentials are passed
through to the reader and never logged or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_partitioned(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                     lower: int, upper: int, properties: dict[str, str] | None = None,
                     fetch_size: int = 10_000) -> DataFrame:
    """A table read by ``partitions`` tasks, each a range of the numeric ``key``.

    Parallel range reads are not one transaction: start the change stream
    first and let the replica's ordering by source position absorb the
    overlap.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def snapshot_table(rows: DataFrame, table: str, at: str | None = None) -> DataFrame:
    """Every existing row as a snapshot change: ``_op = 'r'``, ``_seq = 0``
    (below every log position), ``_table`` and ``_ts`` (the snapshot time,
    or now)."""
    ts = F.to_timestamp(F.lit(at)) if at else F.current_timestamp()
    return rows.select("*", F.lit("r").alias("_op"), F.lit(0).cast("bigint").alias("_seq"),
                       F.lit(table).alias("_table"), ts.alias("_ts"))


def snapshot_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                  lower: int, upper: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Partitioned read of ``table`` turned into snapshot changes."""
    return snapshot_table(read_partitioned(spark, url, table, key, partitions, lower, upper, properties),
                          table)
