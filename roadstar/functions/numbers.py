"""Number parsing of text values.

A number is text that, after trimming white space, is an optional sign,
digits with an optional fraction, and an optional exponent. ``nan``, ``inf``,
``1d`` and the decimal comma ``1,5`` are not numbers: Spark's own cast accepts
some of them, so the cast only runs behind this pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ASCII white space removed by trim_ws.
_WHITESPACE = " \t\n\r\x0b\x0c"

_INTEGER_TYPES = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove ASCII white space (not only spaces) at both ends."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def is_number(c: Column | str) -> Column:
    """Never-null boolean: the trimmed text is a number."""
    return F.coalesce(trim_ws(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_double(c: Column | str) -> Column:
    """The number as a double, or null when the text is not a number."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def _is_whole(t: Column) -> Column:
    """Whether number text has a whole value: its last digit other than 0 doesn't stand behind the point."""
    part = lambda i: F.regexp_extract(t, r"^[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", i)
    digits = F.concat(part(1), part(2))
    kept = F.rtrim(digits, F.lit("0"))
    behind = F.length(part(2)) - (F.length(digits) - F.length(kept))
    exponent = F.coalesce(part(3).try_cast("int"), F.lit(0))
    return F.when(t.rlike("^[+-]?[0-9]+$"), True).otherwise((kept == "") | (exponent >= behind))


def to_integer(c: Column | str, bits: int = 64) -> Column:
    """Integer text to an integer of ``bits`` bits, else null.

    ``2``, `` 2 ``, ``2.0``, ``1e3`` and ``+4`` are integers; ``2.5`` (a
    fraction), values out of range and non-numbers give null. The value goes
    through an exact decimal so that no digit is lost on the way. Most values
    are plain digits, which are cast at once.
    """
    t = trim_ws(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    return (F.when(t.isNull(), None).when(t.rlike("^[+-]?[0-9]{1,18}$"), t.try_cast(_INTEGER_TYPES[bits]))
            .when(_is_whole(t), d.try_cast(_INTEGER_TYPES[bits])))
