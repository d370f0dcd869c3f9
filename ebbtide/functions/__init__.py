"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from ebbtide.functions.text import (
    canonical_value,
    decimal_from_text,
    nan_to_null,
    normalize_text,
    null_tokens_to_null,
    whole_number_from_text,
)
from ebbtide.functions.flags import threshold_flag

__all__ = [
    "canonical_value",
    "decimal_from_text",
    "nan_to_null",
    "normalize_text",
    "null_tokens_to_null",
    "threshold_flag",
    "whole_number_from_text",
]
