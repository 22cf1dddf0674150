"""Column functions used across the library."""

from starloom.functions.dates import (
    ISO_TIMESTAMP_PATTERN,
    date_key,
    date_parts,
    date_series,
    parse_timestamp,
)
from starloom.functions.keys import line_amount, namespace_key

__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "date_key",
    "date_parts",
    "date_series",
    "line_amount",
    "namespace_key",
    "parse_timestamp",
]
