"""Encoding rows back to message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_json(columns: list[str]) -> Column:
    """The named columns as one JSON object; null fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def encode_delimited(columns: list[str], separator: str = "&") -> Column:
    """Columns joined by ``separator``, a null written as '' so the field count never shifts."""
    return F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
