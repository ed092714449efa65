"""Scalar Column expressions: null tokens, number and date parsing, flags, file names.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
``pyspark.sql.functions``, so all of them run inside Spark's generated code.
"""

from roadstar.functions.nulls import NULL_TOKENS, PROFILE_NULL_TOKENS, is_missing, is_null_token, null_if_token
from roadstar.functions.numbers import NUMBER_PATTERN, is_number, to_double, to_integer, trim_ws
from roadstar.functions.dates import calendar_parts, parse_date_text
from roadstar.functions.paths import (
    domain_name,
    file_name,
    file_stem,
    parent_folder,
    path_segments,
    reference_date,
)

__all__ = [
    "NULL_TOKENS",
    "PROFILE_NULL_TOKENS",
    "NUMBER_PATTERN",
    "calendar_parts",
    "domain_name",
    "file_name",
    "file_stem",
    "is_missing",
    "is_null_token",
    "is_number",
    "null_if_token",
    "parent_folder",
    "parse_date_text",
    "path_segments",
    "reference_date",
    "to_double",
    "to_integer",
    "trim_ws",
]
