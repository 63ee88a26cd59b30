"""Running totals and positions over all rows, without sorting them in one task.

Rows are dealt to ranges of the sort key. Each range is summed up by its own task, and what
all earlier ranges add up to is its offset: one small row for each range and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranges(rows: DataFrame, key: str, name: str = "__range") -> DataFrame:
    """Add the number of the range in which the numeric column ``key`` lies; later ranges hold larger keys.

    Ranges have about equal numbers of rows, and rows with equal keys share one. Nulls come last. Only
    the bounds, one for each shuffle partition, reach the driver.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [at / parts for at in range(1, parts)]
    number = rows.withColumn("__number", F.col(key).cast("double"))
    bounds = sorted(set(number.approxQuantile("__number", shares, 0.2 / parts))) if shares else []
    splits = [float("-inf"), *(bounds or [0.0]), float("inf")]
    cut = Bucketizer(splits=splits, inputCol="__number", outputCol=name, handleInvalid="keep").transform(number)
    return cut.withColumn(name, F.coalesce(F.col(name).cast("int"), F.lit(len(splits)))).drop("__number")


def with_running_totals(
    rows: DataFrame, key: str, totals: dict[str, Column], groups: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Add, under each name, the total of an expression over the row and all before it in its group.

    Rows are ordered by the numeric column ``key`` and then by ``ties``, with nulls last and first. Expressions must not be
    null. ``rows`` is read three times, so it should be stored if it is costly to compute.
    """
    ranged = with_ranges(rows, key)
    before = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("__range", *groups).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    offsets = sizes.select(
        F.col("__range").alias("__of_range"),
        *[F.col(group).alias(f"__of_{group}") for group in groups],
        *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"__before_{name}") for name in totals],
    )
    inside = Window.partitionBy("__range", *groups).orderBy(F.col(key).asc_nulls_last(), *ties)
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({f"__in_{name}": F.sum(value).over(inside) for name, value in totals.items()})
    same = F.col("__range") == F.col("__of_range")
    for group in groups:
        same = same & F.col(group).eqNullSafe(F.col(f"__of_{group}"))
    joined = summed.join(offsets if groups else F.broadcast(offsets), same)
    return joined.select(
        *rows.columns, *[(F.col(f"__in_{name}") + F.col(f"__before_{name}")).alias(name) for name in totals]
    )
