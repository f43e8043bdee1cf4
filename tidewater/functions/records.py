"""Record-level encodings: message keys and document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_key(value: Column) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement; null stays null."""
    return F.unhex(F.lpad(F.hex(value.cast("bigint")), 16, "0"))


def long_from_key(key: Column) -> Column:
    """The inverse of ``long_key`` for an 8-byte key."""
    return F.conv(F.hex(key), 16, -10).cast("bigint")


def document_id(*parts: Column, separator: str = "$", null_text: str = "n/a") -> Column:
    """Key parts joined by ``$``; a null part is written ``n/a``."""
    return F.concat_ws(separator, *[F.coalesce(p.cast("string"), F.lit(null_text)) for p in parts])
