"""Reusable column expressions: JSON field access, text rules and time helpers."""

from roomflow.functions.json_fields import (
    STRICT_JSON,
    as_counter,
    as_id_text,
    as_int32,
    as_long,
    as_string,
    as_text,
    field,
    is_json_value,
    is_null,
    parse_object,
)
from roomflow.functions.text import hms, is_blank, js_trim
from roomflow.functions.time import KNOWN_TYPES, tumbling, utc_day

__all__ = [
    "KNOWN_TYPES",
    "STRICT_JSON",
    "as_counter",
    "as_id_text",
    "as_int32",
    "as_long",
    "as_string",
    "as_text",
    "field",
    "hms",
    "is_blank",
    "is_json_value",
    "is_null",
    "js_trim",
    "parse_object",
    "tumbling",
    "utc_day",
]
