"""Column expressions built from Spark's built-in functions."""

from dockwise.functions.columns import (
    clamp,
    day_part,
    decode_labels,
    format_day,
    haversine_m,
    parse_iso_timestamp,
    safe_boolean,
    safe_double,
    safe_integer,
    safe_ratio,
    strip_char,
    timestamp_from_parts,
)

__all__ = [
    "clamp",
    "day_part",
    "decode_labels",
    "format_day",
    "haversine_m",
    "parse_iso_timestamp",
    "safe_boolean",
    "safe_double",
    "safe_integer",
    "safe_ratio",
    "strip_char",
    "timestamp_from_parts",
]
