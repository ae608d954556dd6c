"""Scalar column functions for cleaning extract text."""

from brewline.functions.parsing import (
    array_length,
    days_in_month,
    month_of,
    null_placeholders,
    offset_missing,
    parse_date,
    parse_date_strict,
    parse_eu_decimal,
    parse_number,
    parse_percent,
    parse_timestamp,
    percent_of,
)
from brewline.functions.text import (
    active_flag,
    blank_to_null,
    classify,
    clean_text,
    is_standard_spelling,
    normalize_currency,
    orphan_reason,
    pad_key,
    parse_bool,
    standardize,
)

__all__ = [
    "active_flag", "array_length", "blank_to_null", "classify", "clean_text", "days_in_month", "is_standard_spelling",
    "month_of", "normalize_currency", "null_placeholders", "offset_missing", "orphan_reason", "pad_key",
    "parse_bool", "parse_date", "parse_date_strict", "parse_eu_decimal", "parse_number", "parse_percent", "parse_timestamp",
    "percent_of", "standardize",
]
