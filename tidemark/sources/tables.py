"""Stored Parquet tables, one folder or file per table under a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps filters and column pruning at the scan, so callers select
    and filter right after loading and let Catalyst push both down.
    """
    return spark.read.parquet(table_path(base_dir, name))
