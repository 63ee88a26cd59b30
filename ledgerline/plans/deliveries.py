"""Sales held by day, each line once, and kept current as deliveries arrive.

Deliveries repeat lines and bring late ones. A merge reads and rewrites only the days that a delivery has lines
of. Their new contents are first written beside the table and then put in place, so that a merge that
was stopped half-way is finished by the next one, and none of the held lines are lost.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.channels import CHANNELS
from ledgerline.schema import PARTITION_KEYS, PRIMARY_KEYS, schema_of
from ledgerline.sources.files import exists, mark

# A task holds its lines in memory to find copies and to order them by day, at about 1 KB each.
ROWS_PER_FILE = 250_000
APPLIED = "_APPLIED"


def day_last(table: str) -> StructType:
    """The table's schema with its date key at the end, where a partitioned table has it."""
    schema, day = schema_of(table), PARTITION_KEYS[table]
    return StructType([field for field in schema.fields if field.name != day] + [schema[day]])


def held_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The lines of a table held by day below ``folder``."""
    return spark.read.schema(day_last(table)).parquet(f"{folder}/{table}")


def once_by_day(lines: DataFrame, table: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """One line of each key, dealt so that a day is written by as many tasks as it fills files.

    Lines with equal keys are copies and have the same day. Days are counted first: those without a date hold a
    few hundredths of all lines and would otherwise end up in one task. There are as many tasks as all lines fill
    files, so that each needs the same memory however many lines there are.
    """
    day = PARTITION_KEYS[table]
    tasks = max(math.ceil(lines.count() / rows_per_file), lines.sparkSession.sparkContext.defaultParallelism)
    files = lines.groupBy(F.col(day).alias("__day")).agg(F.ceil(F.count("*") / rows_per_file).alias("__files"))
    slot = F.pmod(F.xxhash64(*PRIMARY_KEYS[table]), F.col("__files"))
    # At most one row for each day of the calendar.
    sized = lines.join(F.broadcast(files), F.col(day).eqNullSafe(F.col("__day"))).withColumn("__slot", slot)
    once = sized.repartition(tasks, day, "__slot").dropDuplicates([day, "__slot", *PRIMARY_KEYS[table]])
    return once.select(day_last(table).names)


def hold_by_day(lines: DataFrame, folder: str, table: str) -> None:
    """Write ``<folder>/<table>`` anew, partitioned by day, with each line once."""
    once_by_day(lines, table).write.mode("overwrite").partitionBy(PARTITION_KEYS[table]).parquet(f"{folder}/{table}")


def among(day: str, days: list[int | None]) -> Column:
    """Whether the day is in a list, in which null is a day of its own."""
    dated = F.col(day).isin([key for key in days if key is not None])
    return F.coalesce(dated, F.lit(False)) | F.col(day).isNull() if None in days else dated


def _put_in_place(spark: SparkSession, folder: str, table: str) -> None:
    """Replace days by what the last merge wrote for them, unless that is done."""
    written = f"{folder}/{table}_merged"
    if exists(spark, f"{written}/_SUCCESS") and not exists(spark, f"{written}/{APPLIED}"):
        merged = spark.read.schema(day_last(table)).parquet(written)
        days = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_KEYS[table])
        days.parquet(f"{folder}/{table}")
        mark(spark, f"{written}/{APPLIED}")


def merge_delivery(delivery: DataFrame, folder: str, table: str) -> list[int | None]:
    """Merge lines into ``<folder>/<table>`` and return the days that they touch; other days' files stay as they are.

    Merging a delivery again changes nothing. ``<folder>/<table>_merged`` keeps the days that the last merge wrote.
    An empty delivery touches no day.
    """
    spark, day = delivery.sparkSession, PARTITION_KEYS[table]
    _put_in_place(spark, folder, table)
    days = [row[0] for row in delivery.select(day).distinct().collect()]  # bounded by the calendar
    if days:
        columns = day_last(table).names
        lines = held_lines(spark, folder, table).where(among(day, days)).union(delivery.select(columns))
        once_by_day(lines, table).write.mode("overwrite").partitionBy(day).parquet(f"{folder}/{table}_merged")
        _put_in_place(spark, folder, table)
    return days


def merge_sales_delivery(spark: SparkSession, deliveries: dict[str, DataFrame], folder: str) -> DataFrame:
    """Merge a delivery of each channel's sales table into the tables held by day below ``folder``.

    Returns a row for each channel and day held, null being a day of its own: ``line_count``, ``net_paid`` and
    ``rewritten``, which tells whether the delivery had a line of that day.
    """
    reports = []
    for channel in CHANNELS:
        table, day = channel.sales_table, PARTITION_KEYS[channel.sales_table]
        touched = merge_delivery(deliveries[table], folder, table) if table in deliveries else []
        reports.append(
            held_lines(spark, folder, table)
            .groupBy(F.col(day).alias("sold_date_sk"))
            .agg(F.count("*").alias("line_count"), F.sum(channel.sc("net_paid")).alias("net_paid"))
            .select(F.lit(channel.name).alias("channel"), "*", among("sold_date_sk", touched).alias("rewritten"))
        )
    return reduce(DataFrame.unionByName, reports).withColumn("rewritten", F.coalesce("rewritten", F.lit(False)))
