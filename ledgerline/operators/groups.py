"""A row beside an aggregate of its own group.

Analyses often compare a row with the mean or total of its group. Writing
that as a window puts each whole group into one task, which breaks down when
one key (a popular store, the house-account customer) holds a large share of
the rows. These helpers aggregate the group instead (partial aggregation runs
map-side, so each task sends one row per group) and join the small result
back; adaptive execution broadcasts it when it is small and splits skewed
partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _join_back(df: DataFrame, stats: DataFrame, keys: list[str], null_safe: bool) -> DataFrame:
    renamed = stats.select(*[F.col(k).alias(f"__grp_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__grp_{k}")) if null_safe else F.col(k) == F.col(f"__grp_{k}")
        cond = part if cond is None else cond & part
    return df.join(renamed, cond).drop(*[f"__grp_{k}" for k in keys])


def with_group_aggregates(
    df: DataFrame, keys: list[str], aggregates: dict[str, Column], null_safe: bool = True
) -> DataFrame:
    """Add one column per named aggregate of the row's group (``keys``).

    With ``null_safe`` a NULL key value forms its own group, as in a window's
    PARTITION BY; otherwise rows with a NULL key are dropped.
    """
    stats = df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggregates.items()])
    return _join_back(df, stats, keys, null_safe)


def with_group_mean(df: DataFrame, keys: list[str], value: str, name: str, null_safe: bool = True) -> DataFrame:
    """Add ``name``: the mean of ``value`` over the row's group (NULL values ignored)."""
    return with_group_aggregates(df, keys, {name: F.avg(value)}, null_safe)


def against_group_mean(df: DataFrame, keys: list[str], value: str, tenths: int, above: bool = True) -> DataFrame:
    """Keep rows whose ``value`` is above ``tenths`` tenths of its mean over the row's group, or else at most that.

    Both sides are multiplied out to exact decimals, so a value exactly at the threshold is judged right.
    Rows with a NULL key are dropped.
    """
    sizes = {"__n": F.count(value), "__total": F.sum(value)}
    judged = with_group_aggregates(df, keys, sizes, null_safe=False)
    own, threshold = F.col(value) * F.col("__n") * 10, F.col("__total") * tenths
    return judged.filter(own > threshold if above else own <= threshold).drop("__n", "__total")


def with_group_total(df: DataFrame, keys: list[str], value: str, name: str, null_safe: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row's group."""
    return with_group_aggregates(df, keys, {name: F.sum(value)}, null_safe)


def with_global_aggregate(df: DataFrame, name: str, aggregate: Column, source: DataFrame | None = None) -> DataFrame:
    """Add the one-row aggregate of ``source`` (default ``df``) to every row.

    The aggregate has exactly one row, so the cross join is a broadcast of a
    single row.
    """
    one_row = (source if source is not None else df).agg(aggregate.alias(name))
    return df.crossJoin(F.broadcast(one_row))
