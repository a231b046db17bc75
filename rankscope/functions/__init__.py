"""Scalar functions: time buckets, labels, rounding, ratios and JSON lookups."""

from rankscope.functions.landed_json import (
    get_array,
    get_double,
    get_string,
    has_key,
    is_json_null,
    is_json_object,
    json_object_text,
    parse_body,
    products_or_empty,
)
from rankscope.functions.scalar import (
    day_label,
    day_of,
    hour_bucket,
    product_label,
    ratio,
    round_mean_to_int,
    round_to_int,
    strip_blanks,
    to_zone,
)

__all__ = [
    "day_label",
    "day_of",
    "get_array",
    "get_double",
    "get_string",
    "has_key",
    "hour_bucket",
    "is_json_null",
    "is_json_object",
    "json_object_text",
    "parse_body",
    "product_label",
    "products_or_empty",
    "ratio",
    "round_mean_to_int",
    "round_to_int",
    "strip_blanks",
    "to_zone",
]
