"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def uuid_key(key: str | Column, namespace: str) -> Column:
    """A UUID-shaped key that is the same for the same source key on every run.

    A key that already is a UUID is lower-cased; any other key becomes the MD5
    of ``namespace:key`` grouped 8-4-4-4-12.  ``uuid()`` would not survive a
    replay, so it is never used.  Null stays null.
    """
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    digest = F.md5(F.concat(F.lit(namespace + ":"), text))
    grouped = F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                          F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                          F.substring(digest, 21, 12))
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(text.rlike(_UUID), F.lower(text))
            .otherwise(grouped))


def simple_lower(text: Column) -> Column:
    """Text in Unicode simple lower case: every character becomes one character, whatever stands beside it."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def same_email(email: str | Column) -> Column:
    """The form in which emails are compared: in simple lower case without spaces around it; null if empty."""
    text = simple_lower(F.trim(F.col(email) if isinstance(email, str) else email))
    return F.when(text != "", text)
