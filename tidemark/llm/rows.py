"""Stable identity of document rows, and joining per-document findings back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = "__doc long, __text_hash long"


def with_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add __doc and __text_hash, which together name a document.

    Rows with the same id and text are one document that is stored more than
    once.  A null id sorts behind all others.
    """
    return docs.withColumns({
        "__doc": F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)),
        "__text_hash": F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))),
    })


def attach(docs: DataFrame, found: DataFrame, value: str) -> DataFrame:
    """Gather ``value`` of ``found`` per document as an array column of ``docs``.

    ``docs`` carries the columns of :func:`with_keys`; documents without a
    finding get null.  What is gathered is bounded by one document's length.
    """
    each = found.groupBy("__doc", "__text_hash").agg(F.collect_set(value).alias(value))
    return docs.join(each, ["__doc", "__text_hash"], "left").drop("__doc", "__text_hash")
