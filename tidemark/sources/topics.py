"""Topic readers over a message log.

A log is either a Kafka cluster (``format("kafka")``) or stored records with
the Kafka source schema: ``key, value, topic, partition, offset, timestamp,
timestampType``.  Both give the same DataFrame, so every operator downstream
works on either.  For stored records the topic filter reaches the Parquet
scan as a pushed predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import table_path

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def topic_matches(pattern: str, column: str = "topic") -> Column:
    """Whole-name regex match, as a Kafka ``subscribePattern`` subscription.

    The pattern is used as written: its dots are regex wildcards.
    """
    return F.col(column).rlike(f"^(?:{pattern})$")


def read_records(spark: SparkSession, base_dir: str, table: str = "topic_records") -> DataFrame:
    """All stored records of a log, with the record schema."""
    return spark.read.parquet(table_path(base_dir, table)).select(*RECORD_COLUMNS)


def read_topic(spark: SparkSession, base_dir: str, topic: str,
               table: str = "topic_records") -> DataFrame:
    """Every record of one topic from its first offset (case-sensitive name)."""
    return read_records(spark, base_dir, table).where(F.col("topic") == F.lit(topic))


def read_topic_pattern(spark: SparkSession, base_dir: str, pattern: str,
                       table: str = "topic_records") -> DataFrame:
    """Records of all topics whose whole name matches ``pattern``."""
    return read_records(spark, base_dir, table).where(topic_matches(pattern))


def read_records_stream(spark: SparkSession, base_dir: str, table: str = "topic_records",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored log as a stream; new files in the table folder become new batches.

    A file source starts at its first file, which is the ``earliest`` start
    of a Kafka subscription.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, table)
    # A single-file table is read through its folder with a glob on its name.
    reader = reader.option("pathGlobFilter", f"{table}.parquet") if not _is_dir(spark, path) else reader
    source = base_dir if not _is_dir(spark, path) else path
    return reader.load(source).select(*RECORD_COLUMNS)


def read_topic_stream(spark: SparkSession, base_dir: str, topic: str,
                      table: str = "topic_records") -> DataFrame:
    return read_records_stream(spark, base_dir, table).where(F.col("topic") == F.lit(topic))


def read_topic_pattern_stream(spark: SparkSession, base_dir: str, pattern: str,
                              table: str = "topic_records") -> DataFrame:
    return read_records_stream(spark, base_dir, table).where(topic_matches(pattern))


def read_kafka_stream(spark: SparkSession, bootstrap: str, *, topic: str | None = None,
                      pattern: str | None = None, starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """A Kafka subscription with the same record schema as the stored log.

    Needs the Kafka connector on the classpath.  ``min_partitions`` splits a
    hot topic partition over several tasks; ``max_offsets_per_trigger`` caps
    the size of one micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("startingOffsets", starting))
    if topic is not None:
        reader = reader.option("subscribe", topic)
    elif pattern is not None:
        reader = reader.option("subscribePattern", pattern)
    else:
        raise ValueError("give topic or pattern")
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(*RECORD_COLUMNS)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
