"""Schema catalogue of JSON row objects, per topic, with first and last sighting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.wire import MARK, mark_fractions, utf8_text
from tidemark.operators.envelope import envelope_changes, parse_envelopes, pin


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: string, integer, decimal, boolean,
    null, object or array."""
    def named(text: Column) -> Column:
        return (F.when(text.startswith(f'"{MARK}'), F.lit("decimal")).when(text.startswith('"'), F.lit("string"))
                .when(text.isin("true", "false"), F.lit("boolean")).when(text == "null", F.lit("null"))
                .when(text.startswith("{"), F.lit("object")).when(text.startswith("["), F.lit("array"))
                .when(text.contains(".") | text.contains("E"), F.lit("decimal")).otherwise(F.lit("integer")))

    return F.transform(F.array(F.to_json(v)), named)[0]  # written out once


def row_objects(records: DataFrame) -> DataFrame:
    """The row object of each record whose value is a JSON object.

    For a change envelope (bare or under ``payload``) it is the after image,
    or the before image of a delete; otherwise the value object itself.
    """
    text = utf8_text("value")
    # Long numbers lose a fraction of zeros in a variant, so numbers with fractions are marked where one may stand.
    value = F.when(text.contains(".0"), mark_fractions(text).cast("binary")).otherwise(F.col("value"))
    parsed = parse_envelopes(records.withColumn("value", value), T.VariantType(), keep=())
    kept = parsed.withColumns({"text": F.col("_text"), "object": F.col("_j").isNotNull()})
    changes = envelope_changes(kept, T.VariantType(), key=None).where("object")
    # Only what is no envelope is read again, as a whole.
    row = F.when(F.col("_is_change"), F.col("image")).otherwise(F.try_parse_json("text"))
    return pin(changes.select("topic", "partition", "offset", "timestamp", row.alias("row")), "row")


def schema_catalog(records: DataFrame) -> DataFrame:
    """One row per (topic, field, json_type) seen, with first/last time and count.

    Each record is reduced to its (field, type) pairs where it is read;
    repeated copies of a record are dropped on those pairs, not on the raw
    value.
    """
    rows = row_objects(records)
    pairs = F.transform(F.map_entries(F.try_variant_get("row", "$", "map<string,variant>")),
                        lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    once = rows.select("topic", "partition", "offset", "timestamp", pairs.alias("_pairs")) \
        .dropDuplicates(["topic", "partition", "offset"])
    members = once.select("topic", "timestamp", F.inline("_pairs"))
    return members.groupBy("topic", "field", "json_type").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("records"))
