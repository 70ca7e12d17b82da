"""Column functions: JVM-side expressions, no Python in the row path."""

from tidemark.functions.wire import (
    base64_decimal,
    epoch_micros_to_timestamp,
    epoch_millis_to_timestamp,
    utf8_text,
    is_json,
    is_utf8,
    json_is_object,
)
from tidemark.functions.keys import uuid_key

__all__ = [
    "base64_decimal",
    "epoch_micros_to_timestamp",
    "epoch_millis_to_timestamp",
    "utf8_text",
    "is_json",
    "is_utf8",
    "json_is_object",
    "uuid_key",
]
