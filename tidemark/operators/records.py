"""Record-level projections: decode, parse under a fixed schema, flatten,
and keep a chosen set of fields as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.wire import (
    base64_decimal,
    epoch_micros_to_timestamp,
    mark_fractions,
    unmark,
    utf8_text,
)


def decode_value(records: DataFrame, column: str = "value", alias: str = "value_text") -> DataFrame:
    """Record bytes as UTF-8 text (null for null or invalid bytes)."""
    return records.withColumn(alias, utf8_text(column))


def parse_json(df: DataFrame, column: str, schema: T.StructType, alias: str = "data") -> DataFrame:
    """Text as a struct under a fixed schema.

    No reader options are passed, so Catalyst can still prune the schema to
    the fields later steps read.  Field names are case-sensitive; a member
    of the wrong JSON type becomes null without losing the others.
    """
    return df.withColumn(alias, F.from_json(F.col(column), schema))


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """One column per field of a struct column, beside the other columns."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def project_as_text(records: DataFrame, fields: list[str]) -> DataFrame:
    """The listed fields of each record's flat JSON value, all as text.

    Numbers and booleans keep their JSON text, objects and arrays become
    compact JSON, unlisted fields are dropped.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    marked = decode_value(records).withColumn("value_text", mark_fractions("value_text"))
    rows = flatten_struct(parse_json(marked, "value_text", schema, "_row").drop("value_text"), "_row")
    return rows.withColumns({f: unmark(f) for f in fields})


# Wire encodings a change record uses for typed source columns.
WIRE_TYPES = ("boolean", "epoch_days", "epoch_micros", "epoch_millis", "base64_decimal")


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Typed columns from their wire form.

    ``types`` maps a column to ``boolean``, ``epoch_days`` (a date),
    ``epoch_micros`` / ``epoch_millis`` (UTC timestamps) or
    ``base64_decimal(p,s)`` (big-endian two's-complement unscaled value).
    Values that do not convert become null instead of failing the job.
    """
    out = df
    for name, kind in types.items():
        c = F.col(name)
        if kind == "boolean":
            typed: Column = c.try_cast("boolean")
        elif kind == "epoch_days":
            typed = F.date_from_unix_date(c.try_cast("int"))
        elif kind == "epoch_micros":
            typed = epoch_micros_to_timestamp(c.try_cast("bigint"))
        elif kind == "epoch_millis":
            typed = F.timestamp_millis(c.try_cast("bigint"))
        elif kind.startswith("base64_decimal"):
            p, s = (12, 2)
            if "(" in kind:
                p, s = (int(x) for x in kind[kind.index("(") + 1:-1].split(","))
            typed = base64_decimal(c, scale=s, precision=p)
        else:
            raise ValueError(f"unknown wire type {kind!r}; expected one of {WIRE_TYPES}")
        out = out.withColumn(name, typed)
    return out
