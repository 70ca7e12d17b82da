"""Relational checks and lookups between a parent and a child table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_by_key(table: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``table`` whose ``on`` equals any key, each row once (semi join)."""
    k = keys.select(F.col(key_col or on).alias(on)).where(F.col(on).isNotNull())
    return table.join(k, on=on, how="left_semi")


def attach_parent(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id",
                  columns: dict[str, str] | None = None) -> DataFrame:
    """Every child row with chosen parent columns; parentless rows stay."""
    cols = columns or {}
    p = parent.select(F.col(pk).alias("_pk"), *[F.col(src).alias(dst) for src, dst in cols.items()])
    return child.join(p, child[fk] == p["_pk"], "left").drop("_pk")


def find_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Child rows whose non-null foreign key matches no parent."""
    p = parent.select(F.col(pk).alias("_pk"))
    return child.where(F.col(fk).isNotNull()).join(p, F.col(fk) == p["_pk"], "left_anti")


def nest_children(parent: DataFrame, child: DataFrame, fk: str, value: str, pk: str = "id",
                  count_as: str = "children", list_as: str = "values") -> DataFrame:
    """Each parent with the count and sorted list of its children's ``value``."""
    agg = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_pk")).agg(
        F.count(F.lit(1)).alias(count_as), F.sort_array(F.collect_list(value)).alias(list_as))
    j = parent.join(agg, parent[pk] == agg["_pk"], "left").drop("_pk")
    return j.withColumn(count_as, F.coalesce(F.col(count_as), F.lit(0))).withColumn(
        list_as, F.coalesce(F.col(list_as), F.array().cast("array<string>")))


def find_duplicate_keys(df: DataFrame, column: str, id_col: str = "id") -> DataFrame:
    """Values of ``column`` held by two or more rows (nulls never collide)."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("accounts"), F.sort_array(F.collect_list(id_col)).alias("ids")
    ).where(F.col("accounts") >= 2)
