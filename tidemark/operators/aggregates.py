"""Totals per key: plain sums of inserted rows and net sums over changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str, amount: str | Column, alias: str = "total",
               result_type: str = "decimal(18,2)") -> DataFrame:
    """Sum of ``amount`` per ``key``; a null key is one group, null amounts are skipped.

    A hash aggregate with a partial step before the shuffle.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    return df.groupBy(key).agg(F.sum(a).cast(result_type).alias(alias))


def net_sum_by_key(changes: DataFrame, key: str, amount: str, before: str = "before",
                   after: str = "after", alias: str = "total",
                   result_type: str = "decimal(18,2)") -> DataFrame:
    """Net total per key over distinct changes: add each after image, subtract
    each before image.  Groups with no rows left (``rows`` = 0) are dropped.

    Exact only when every change carries its full before image and no change
    is missing from the input; with gaps, rebuild the live rows with
    :func:`tidemark.operators.changes.apply_changes` and sum those instead.
    """
    signed = F.array(
        F.struct(F.lit(1).alias("sign"), F.col(f"{after}.{key}").alias("k"),
                 F.col(f"{after}.{amount}").alias("a"), F.col(after).isNotNull().alias("has")),
        F.struct(F.lit(-1).alias("sign"), F.col(f"{before}.{key}").alias("k"),
                 F.col(f"{before}.{amount}").alias("a"), F.col(before).isNotNull().alias("has")))
    rows = changes.select(F.explode(signed).alias("_i")).where("_i.has")
    totals = rows.groupBy(F.col("_i.k").alias(key)).agg(
        F.sum(F.coalesce(F.col("_i.a"), F.lit(0)) * F.col("_i.sign")).cast(result_type).alias(alias),
        F.sum("_i.sign").cast("bigint").alias("rows"))
    return totals.where(F.col("rows") > 0)
