"""Conversions from the wire form of change records to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(binary: str | Column) -> Column:
    """True when the bytes are valid UTF-8, null for null bytes."""
    return F.is_valid_utf8(_col(binary).cast("string"))


def utf8_text(binary: str | Column) -> Column:
    """Bytes as UTF-8 text; null for null or invalid bytes (no replacement)."""
    return F.try_validate_utf8(_col(binary).cast("string"))


END = "__end"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def enclosed_object(text: str | Column, kind: T.StructType) -> Column:
    """The text parsed between brackets, for :func:`only_object` to judge.

    Spark's own parser also takes truncated texts and ignores what stands
    behind a value.  So the text becomes the first element of an array whose
    second one carries a hash of the text: the array has these two elements
    if and only if the text is exactly one value.
    """
    text = _col(text)
    whole = F.xxhash64(text)
    array = F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), whole.cast("string"), F.lit("}]"))
    element = T.StructType([T.StructField(END, T.LongType()), *kind.fields])
    return F.struct(whole.alias("whole"), F.from_json(array, T.ArrayType(element), STRICT).alias("items"))


def only_object(enclosed: str | Column) -> Column:
    """The struct parsed from a text that is exactly one JSON object, null for any other text."""
    parsed = _col(enclosed)
    items = parsed["items"]
    return F.when((F.size(items) == 2) & (items[1][END] == parsed["whole"]), items[0])


def json_object(text: str | Column, kind: T.StructType) -> Column:
    """A text as a struct of type ``kind``, null unless it is exactly one JSON object."""
    return F.transform(F.array(enclosed_object(text, kind)), only_object)[0]


def is_json(text: str | Column) -> Column:
    """True when the text is exactly one JSON value, false otherwise and for null.

    The text has to be a member's value and also the only element of an array:
    no text with something behind its value is both.  Values nested more than
    about a thousand levels deep count as unreadable.
    """
    # The parser refuses very long numbers, whose first digits tell whether they are well formed.
    text = F.regexp_replace(_col(text), "([0-9]{2})[0-9]{900,}", "$1")
    whole = F.xxhash64(text)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(f',"{END}":'), whole.cast("string"), F.lit("}")),
                         T.StructType([T.StructField(END, T.LongType())]), STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce((member[END] == whole) & alone, F.lit(False))


def json_is_object(text: str | Column) -> Column:
    """True when the text is exactly one JSON object, false otherwise and for null."""
    return json_object(text, T.StructType([])).isNotNull()


# Stands around marked numbers; Unicode reserves it for use inside programs.
MARK = "\ufdd0"
# Texts, whole numbers and all between them; then a number with a fraction or an exponent.
FRACTIONS = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?(?:0|[1-9][0-9]*+)(?![-+.eE0-9]))*+)'
             r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?![-+.eE0-9])')
# A quick look for such numbers, which takes some texts for them but misses none: a digit before a point or
# exponent, unless up to 20 digits follow a character that can't stand before a number.
MAYBE_FRACTIONS = r'[0-9][.eE][-+0-9](?<![^-:,\[\s0-9][0-9]{1,20}[.eE][-+0-9])'


def mark_fractions(json_text: str | Column) -> Column:
    """JSON text whose numbers with a fraction or exponent are marked strings.

    Spark's parser reads such numbers as doubles, even for a text column, and
    so rewrites them.  As strings they keep every digit; :func:`unmark` gives
    them back as they were written.
    """
    text = _col(json_text)
    return F.when(text.rlike(MAYBE_FRACTIONS), F.regexp_replace(text, FRACTIONS, f'$1"{MARK}$2{MARK}"')).otherwise(text)


def unmark(text: str | Column) -> Column:
    """Text parsed from :func:`mark_fractions`, with its numbers as first written."""
    text = _col(text)
    return F.when(text.contains(MARK), F.regexp_replace(text, f'"?{MARK}"?', "")).otherwise(text)


def variant_text(value: str | Column) -> Column:
    """A variant's text if it is a string, null for any other type."""
    value = _col(value)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def utc_day(instant: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(instant)) / 86400).cast("int"))


def utc_hour(instant: str | Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(instant)) / 3600) * 3600)


def epoch_micros_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_micros(_col(c))


def epoch_millis_to_timestamp(c: str | Column) -> Column:
    return F.timestamp_millis(_col(c))


def base64_decimal(text: str | Column, scale: int = 2, precision: int = 12) -> Column:
    """Base64 of a big-endian two's-complement integer, divided by 10**scale.

    This is how a ``NUMERIC(p, s)`` column travels in a change record.  The
    conversion is exact for all of its up to 38 digits.  Empty or undecodable
    text gives null, as does a value beyond ``DECIMAL(precision, scale)``.
    """
    raw = F.hex(F.try_to_binary(_col(text), F.lit("base64")))
    # Leading bytes that only repeat the sign say nothing.
    digits = F.regexp_replace(raw, "^(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))", "")
    negative = F.substring(digits, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    # The magnitude of a negative number is its complement plus one.
    flipped = F.when(negative, F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210")).otherwise(digits)
    padded = F.lpad(flipped, 32, "0")
    value = F.when(negative, F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,0)")
    for i in range(4):
        part = F.conv(F.substring(padded, 1 + 8 * i, 8), 16, 10).cast("decimal(10,0)")
        value = F.try_add(value, F.try_multiply(part, F.lit(str(2 ** (96 - 32 * i))).cast("decimal(29,0)")).cast("decimal(38,0)")).cast("decimal(38,0)")
    shifted = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), value.cast("string"), F.lit(f"E-{scale}"))
    fits = (F.length(digits) > 0) & (F.length(digits) <= 32)
    return F.when(fits, shifted.try_cast(f"decimal({precision},{scale})"))
