"""Null tokens of the landed exports.

The registry's CSV exports carry missing values as text. A raw value equal to
one of these tokens (whole value, exact case) is read as null, the same list a
pandas ``read_csv`` uses by default, so that results agree with files read
that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 texts read as a missing value (pandas' default na_values, including the empty string).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Profiling also treats a single space as missing.
PROFILE_NULL_TOKENS: tuple[str, ...] = NULL_TOKENS + (" ",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the value is one of ``tokens``; null stays null."""
    return _col(c).isin(*tokens)


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or null when it is null or a null token."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_missing(c: Column | str, tokens: tuple[str, ...] = PROFILE_NULL_TOKENS) -> Column:
    """Never-null boolean: the value is null or a null token (profiling rules by default)."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)
