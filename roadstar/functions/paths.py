"""Parts of a landed file's relative path.

File names follow ``<Domain>_DadosAbertos_<YYYYMMDD>.csv``. The stem (name
without its final extension) splits at its last underscore into the domain
and the snapshot date text; a stem without underscore has the empty domain
and the whole stem as its date text. The date is not validated here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Last ``/`` segment."""
    return F.substring_index(_col(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """The segment before the file name, ``''`` when there is none."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(F.substring_index(p, "/", -2), "/", 1)).otherwise(F.lit(""))


def file_stem(path: Column | str) -> Column:
    """File name without its final extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def domain_name(path: Column | str) -> Column:
    """Stem before its last underscore, ``''`` when the stem has none."""
    stem = file_stem(path)
    return F.when(F.instr(stem, "_") > 0, F.regexp_extract(stem, r"^(.*)_[^_]*$", 1)).otherwise(F.lit(""))


def reference_date(path: Column | str) -> Column:
    """Stem text after its last underscore (the whole stem when it has none)."""
    return F.substring_index(file_stem(path), "_", -1)


def path_segments(path: Column | str) -> Column:
    """``array<string>`` of the path's segments.

    Ordering by it compares paths segment by segment, in code points, which is
    the source order of landed files (``a/b`` sorts before ``a-x/b``).
    """
    return F.split(_col(path), "/")
