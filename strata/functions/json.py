"""JSON helpers: building objects with explicit nulls and reading header fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**fields: Column) -> Column:
    """A JSON object text with the given keys; NULL values are written as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]),
                     {"ignoreNullFields": "false"})


def json_field(text: Column | str, key: str) -> Column:
    """A top-level scalar of JSON object text; NULL when absent or the text is not valid JSON."""
    text = F.col(text) if isinstance(text, str) else text
    return F.get_json_object(text, f"$['{key}']")
