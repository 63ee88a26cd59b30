"""Sort orders with the warehouse's NULL convention.

A NULL sorts as the largest value: last when ascending, first when
descending. ``"-name"`` means descending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(spec) -> Column:
    if isinstance(spec, Column):
        return spec
    if spec.startswith("-"):
        return F.col(spec[1:]).desc_nulls_first()
    return F.col(spec).asc_nulls_last()


def ordered(df: DataFrame, *specs) -> DataFrame:
    return df.orderBy(*[sort_key(s) for s in specs])


def top(df: DataFrame, n: int | None, *specs) -> DataFrame:
    """The first ``n`` rows of ``df`` in the given order (all rows if ``n`` is None).

    With a limit Spark plans a per-partition top-k and merges only the
    partition winners, so no full sort of the input takes place.
    """
    out = ordered(df, *specs)
    return out.limit(n) if n is not None else out
