"""Change envelopes: from raw log records to typed change rows.

A change record's value is a JSON envelope ``{"before", "after", "source",
"op", "ts_ms"}``, either bare or wrapped by a schema-carrying converter as
``{"schema": ..., "payload": <envelope>}``.  ``op`` is ``r`` (snapshot
read), ``c``, ``u`` or ``d``; the row image is ``after``, or ``before`` for a
delete; ``source.lsn`` orders all changes of one database.

Parsing uses ``from_json`` with a fixed schema: one streaming JSON pass per
record on the JVM, unknown members (including the large embedded schema) are
skipped, and a member of the wrong JSON type becomes null without losing the
rest of the row.  A value that is cut short, or has anything behind its
object, is no envelope and gives none of its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.wire import (
    enclosed_object,
    epoch_micros_to_timestamp,
    epoch_millis_to_timestamp,
    json_object,
    mark_fractions,
    only_object,
    unmark,
    utf8_text,
    variant_text,
)

CHANGE_OPS = ("r", "c", "u", "d")

SOURCE_SCHEMA = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("txId", T.LongType()),
    T.StructField("snapshot", T.StringType()),
])

USERS_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("admin", T.BooleanType()),
    T.StructField("country", T.StringType()),
    T.StructField("educational_institute", T.StringType()),
    T.StructField("subscribed", T.BooleanType()),
    T.StructField("locale", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

# Members read as variants become text, or null if they hold anything but a string.
SALES_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("productID", T.LongType()),
    T.StructField("amount", T.VariantType()),
    T.StructField("sold_at", T.LongType()),
    T.StructField("currency", T.VariantType()),
])

SHIPMENTS_IMAGE = T.StructType([
    T.StructField("shipment_id", T.LongType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("updated_at", T.LongType()),
])

# The twelve users fields a replica keeps, in table order.
USERS_FIELDS = ["id", "email", "name", "created_at", "updated_at", "provider", "uid",
                "admin", "country", "educational_institute", "subscribed", "locale"]


ENVELOPE_FIELDS = ("op", "before", "after", "source", "ts_ms")


def envelope_schema(image: T.DataType) -> T.StructType:
    """Envelope schema with row images of type ``image``, bare or under ``payload``.

    With ``image = StringType`` the images are kept as JSON text, for tables
    whose columns are not known in advance; with ``VariantType`` as variants.
    """
    inner = [
        T.StructField("op", T.StringType()),
        T.StructField("before", image),
        T.StructField("after", image),
        T.StructField("source", SOURCE_SCHEMA),
        T.StructField("ts_ms", T.LongType()),
    ]
    return T.StructType(inner + [T.StructField("payload", T.StructType(inner))])


def parse_envelopes(records: DataFrame, image: T.DataType,
                    keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """Record position, ``keep`` columns, ``_tombstone``, ``_text`` (the value as
    UTF-8, its fractions marked if images stay text) and ``_j``, the value parsed once under :func:`envelope_schema` (null
    unless it is exactly one JSON object)."""
    text = utf8_text("value")
    if isinstance(image, T.StringType):
        text = mark_fractions(text)
    cols = [c for c in ("topic", "partition", "offset", "timestamp") if c in records.columns]
    kept = [c for c in keep if c in records.columns and c not in cols]
    # The parser takes the text several times, so it is made before.
    read = pin(records.select(*cols, *kept, F.col("value").isNull().alias("_tombstone"), text.alias("_text")), "_text")
    parsed = pin(read.withColumn("_p", enclosed_object("_text", envelope_schema(image))), "_p")
    return parsed.withColumn("_j", only_object("_p")).drop("_p")


def envelope_changes(parsed: DataFrame, image: T.DataType, key: str | None = "id") -> DataFrame:
    """Change columns from the output of :func:`parse_envelopes`."""
    unusable = has_payload("_text")  # then the payload is null or no object, and leaves nothing to read
    bare = F.struct(*(F.col(f"_j.{f}") for f in ENVELOPE_FIELDS))
    envelope = F.when(F.col("_j.payload").isNotNull(), F.col("_j.payload")).when(~unusable, bare)

    def row(field: str) -> Column:
        """A row image with its exact texts."""
        found = F.col(f"_e.{field}")
        if isinstance(image, T.StringType):
            return unmark(found)
        if isinstance(image, T.VariantType):
            return F.when(~F.is_variant_null(found), found)
        if not any(isinstance(f.dataType, T.VariantType) for f in image):
            return found
        return F.when(found.isNotNull(), F.struct(*(
            (variant_text(found[f.name]) if isinstance(f.dataType, T.VariantType) else found[f.name]).alias(f.name)
            for f in image)))

    base = [c for c in parsed.columns if c not in ("_j", "_text")]
    # Every column below is taken from the envelope, so it is chosen once.
    out = pin(parsed.select(*base, envelope.alias("_e")), "_e").select(
        *base, F.col("_e.op").alias("_op"), F.col("_e.source").alias("_source"),
        row("before").alias("before"), row("after").alias("after"))
    is_change = F.col("_op").isin(*CHANGE_OPS)
    image_col = F.when(F.col("_op") == "d", F.col("before")).otherwise(F.col("after"))
    out = out.select(
        "*",
        F.col("_source.lsn").alias("_seq"),
        F.col("_source.ts_ms").alias("_ts_ms"),
        epoch_millis_to_timestamp(F.col("_source.ts_ms")).alias("_ts"),
        F.concat(F.col("_source.schema"), F.lit("."), F.col("_source.table")).alias("_table"),
        F.col("_source.table").alias("_table_name"),
        F.col("_source.db").alias("_db"),
        F.when(is_change, image_col).alias("image"),
        F.coalesce(is_change, F.lit(False)).alias("_is_change"),
    ).drop("_source")
    if key is not None:
        if isinstance(image, T.StructType):
            out = out.withColumn("id", F.col(f"image.{key}"))
        elif isinstance(image, T.VariantType):
            found = F.try_variant_get("image", f"$.{key}", "variant")
            whole = F.schema_of_variant(found).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
            out = out.withColumn("id", F.when(whole, F.try_variant_get("image", f"$.{key}", "bigint")))
        else:
            out = pin(out.withColumn("id", F.from_json(F.col("image"), T.StructType(
                [T.StructField(key, T.LongType())]))[key]), "id")
    return out


def parse_changes(records: DataFrame, image: T.DataType, key: str | None = "id",
                  keep: tuple[str, ...] = ("key",)) -> DataFrame:
    """Unwrap change envelopes into one row per record.

    Output: the record position (``topic, partition, offset, timestamp``),
    the columns in ``keep``, and ``_op, _seq, _ts_ms, _ts, _table, _db,
    before, after, image, _is_change`` plus ``id`` (the image's ``key``
    member, an integer).  ``_is_change`` is true when the value is a JSON
    object (its ``payload`` if present) whose ``op`` is r, c, u or d.
    Tombstones and unreadable values keep their row with ``_is_change``
    false, so quality reports can count them; :func:`changes_only` drops them.
    """
    return envelope_changes(parse_envelopes(records, image, keep), image, key)


def pin(df: DataFrame, column: str) -> DataFrame:
    """Stop later filters from being pushed beneath the projection computing ``column``.

    Catalyst pushes a filter on a derived column below the projection that
    computes it by inlining the expression, which for ``from_json`` means
    parsing every record again once per reference in the condition.  Passing
    only ``column`` through a one-element ``explode`` puts a generator in
    between, which filters cannot cross; other columns pass beside it, so
    columns no one reads are still pruned at the scan.
    """
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(F.array(F.col(column))).alias(column))


def changes_only(changes: DataFrame) -> DataFrame:
    """Rows that are changes with a non-null integer key."""
    return changes.where(F.col("_is_change") & F.col("id").isNotNull())


def distinct_changes(changes: DataFrame, by: tuple[str, ...] = ("topic", "id", "_seq")) -> DataFrame:
    """One row per change: equal (topic, key, lsn) are one change delivered again.

    A hash aggregate with a map-side partial step: replays collapse before
    the shuffle, and the lsn in the key spreads a hot row's changes over
    all tasks.
    """
    return changes.dropDuplicates(list(by))


def users_row(image: str = "image") -> list[Column]:
    """The twelve users columns typed: epoch microseconds as UTC timestamps."""
    out = []
    for f in USERS_FIELDS:
        c = F.col(f"{image}.{f}")
        if f in ("created_at", "updated_at"):
            c = epoch_micros_to_timestamp(c)
        out.append(c.alias(f))
    return out


def has_payload(text: str | Column) -> Column:
    """Whether a JSON object has a member named ``payload``, whatever its value."""
    text = F.col(text) if isinstance(text, str) else text
    return text.contains('"payload"') & F.array_contains(F.json_object_keys(text), "payload")


def message_key_id(key: str = "key") -> Column:
    """The integer ``id`` named by a message key, bare ``{"id": n}`` or under ``payload``."""
    text = utf8_text(key)
    named = [T.StructField("id", T.LongType())]
    found = json_object(text, T.StructType([*named, T.StructField("payload", T.StructType(named))]))
    return F.when(found["payload"].isNotNull(), found["payload"]["id"]).when(~has_payload(text), found["id"])
