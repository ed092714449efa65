"""Column-name standardisation to snake case.

trim, drop a leading byte-order mark, lower-case, strip accents (Unicode
decomposition without combining marks), turn each run of characters outside
``a-z0-9`` into ``_`` and strip ``_`` at both ends. Spark has no Unicode
normalisation function, so the accent step is a vectorised pandas UDF; it
only ever sees header names, never data values.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def snake_case_text(name: str) -> str:
    """The rule above, for one name (used by the UDF and by callers outside Spark)."""
    s = name.strip().lstrip("﻿").strip().lower()
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    out, gap = [], False
    for ch in s:
        if "a" <= ch <= "z" or "0" <= ch <= "9":
            if gap and out:
                out.append("_")
            out.append(ch)
            gap = False
        else:
            gap = True
    return "".join(out)


@F.pandas_udf(StringType())
def _snake_case_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda v: None if v is None else snake_case_text(v))


def snake_case(c: Column | str) -> Column:
    """Snake-case form of a column name."""
    return _snake_case_udf(F.col(c) if isinstance(c, str) else c)
