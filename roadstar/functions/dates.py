"""Date parsing and calendar parts.

Accepted date text, after trimming: ``YYYY-MM-DD``, optionally followed by a
time of day that is dropped, or ``DD/MM/YYYY``. The text must name a real
calendar date (``2023-02-30`` and ``0000-00-00`` give null). The format list
is fixed and explicit; it is never guessed per file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.numbers import trim_ws

ISO_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?$"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str) -> Column:
    """Date text to a ``date``, or null when it is not a valid date."""
    t = trim_ws(c)
    day_first = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.substring(t, 1, 10)).when(t.rlike(DAY_FIRST_PATTERN), day_first).try_cast("date")


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Year, month, ``year * 100 + month`` and the full English weekday name."""
    d = _col(d)
    ano = F.year(d).cast("int")
    mes = F.month(d).cast("int")
    return {
        "ano": ano,
        "mes": mes,
        "mes_ano": (ano * 100 + mes).cast("int"),
        "dia_semana": F.date_format(d, "EEEE"),
    }
