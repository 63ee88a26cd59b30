"""Subtotals over a key hierarchy, with levels and ranks within the parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rollup_sums(df: DataFrame, keys: list[str], sums: dict[str, str | Column], keep_type: bool = False) -> DataFrame:
    """ROLLUP of sums over ``keys``, computed from a finest-grain pre-aggregate.

    The rollup operator copies every input row once per level; summing at the
    finest grain first means it copies one row per group instead of one row
    per fact line. Adds ``__level`` = the number of rolled-up keys (0 for the
    finest rows) and one ``__grouped_<key>`` flag per key.

    With ``keep_type`` the subtotals keep the type of a single sum of the
    input (as a direct rollup would give) instead of the wider type of a sum
    of sums.
    """
    finest = df.groupBy(*keys).agg(*[F.sum(v).alias(n) for n, v in sums.items()])
    types = {f.name: f.dataType for f in finest.schema.fields}
    rolled = finest.rollup(*keys).agg(
        *[(F.sum(n).cast(types[n]) if keep_type else F.sum(n)).alias(n) for n in sums],
        *[F.grouping(k).cast("int").alias(f"__grouped_{k}") for k in keys],
    )
    level = sum((F.col(f"__grouped_{k}") for k in keys), F.lit(0))
    return rolled.withColumn("__level", level.cast("int"))


def rank_within_parent(parent: str, child: str, measure: str, descending: bool) -> Column:
    """Rank of ``measure`` among rows of the same level and, for child rows, the same parent.

    Expects the columns of :func:`rollup_sums` for a two-key hierarchy.
    """
    parent_of_child = F.when(F.col(f"__grouped_{child}") == 0, F.col(parent))
    order = F.col(measure).desc_nulls_first() if descending else F.col(measure).asc_nulls_last()
    window = Window.partitionBy(F.col("__level"), parent_of_child).orderBy(order)
    return F.rank().over(window)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])
