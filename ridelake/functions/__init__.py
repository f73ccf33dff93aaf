"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from ridelake.functions.casts import truncate_to_int
from ridelake.functions.names import (
    blank_to_null,
    file_name_of,
    file_id_of,
    month_of_file_name,
    parse_month,
    split_key_prefix,
    url_base_name,
)

__all__ = [
    "blank_to_null",
    "file_id_of",
    "file_name_of",
    "month_of_file_name",
    "parse_month",
    "split_key_prefix",
    "truncate_to_int",
    "url_base_name",
]
