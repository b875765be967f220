"""Column expressions shared by the jobs. Every helper returns a Spark ``Column`` built from
built-in functions, so it runs inside whole-stage code generation with no Python evaluation."""

from weft.functions.text import (
    first_word,
    initial_bucket,
    is_blank,
    split_key_value,
    strip_final_cr,
    tokens,
    trim_control,
)
from weft.functions.numbers import decimal_or_null, int32_or_null, int64_or_null, truncated_mean
from weft.functions.dates import calendar_date, parse_date_time, ymd_text

__all__ = [
    "calendar_date",
    "decimal_or_null",
    "first_word",
    "initial_bucket",
    "int32_or_null",
    "int64_or_null",
    "is_blank",
    "parse_date_time",
    "split_key_value",
    "strip_final_cr",
    "tokens",
    "trim_control",
    "truncated_mean",
    "ymd_text",
]
