"""First and last rows of a group in a total order, as partial aggregates.

``min_by``/``max_by`` over a struct order key combine on the map side, so a
group that holds a large share of all rows never has to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_in_order(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    take: Sequence[str],
    last: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group: the ``take`` columns of its first (or last) row in ``order_by``.

    ``extra`` adds more aggregate columns (counts and the like) in the same pass.
    """
    order = F.struct(*[_c(c).alias(f"o{i}") for i, c in enumerate(order_by)])
    payload = F.struct(*[F.col(c) for c in take])
    pick = (F.max_by if last else F.min_by)(payload, order).alias("__pick")
    agg = df.groupBy(*group_by).agg(pick, *extra)
    extra_names = [c for c in agg.columns if c != "__pick"]
    return agg.select(*[F.col(c) for c in extra_names], *[F.col(f"__pick.{c}").alias(c) for c in take])
