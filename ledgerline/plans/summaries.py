"""Stored summaries of the facts that deliveries add to: column statistics by day, and sales totals by day, item and outlet.

What a delivery adds is written to a folder of its own, named by the delivery. Earlier lines are never read again, earlier
folders stay as they are, and a delivery that is run again replaces what it wrote before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.channels import CHANNELS, Channel
from ledgerline.schema import PARTITION_KEYS
from ledgerline.sources import Warehouse

#: Registers of a distinct count's sketch, as a power of two; its standard error is 0.8 percent.
SKETCH = 14
NUMBER = "decimal(21,2)"
STATISTICS = f"""table_name string, day bigint, column_name string, decimals boolean, row_count bigint, null_count bigint,
    sketch binary, least {NUMBER}, most {NUMBER}, delivery int"""
SUMS = ("quantity", "ext_sales_price", "net_paid", "net_profit")
TOTALS = """channel string, sold_date_sk bigint, item_sk bigint, outlet_sk bigint, line_count bigint, quantity bigint,
    ext_sales_price decimal(17,2), net_paid decimal(17,2), net_profit decimal(17,2), delivery int"""
OUTLETS = {"store": "store_sk", "catalog": "call_center_sk", "web": "web_site_sk"}


def day_statistics(lines: DataFrame, table: str) -> DataFrame:
    """Statistics of every numeric column for each day, in one pass over the lines.

    Distinct counts are kept as sketches, which can be merged.
    """
    numbers = {field.name: isinstance(field.dataType, DecimalType) for field in lines.schema.fields}
    found = []
    for name, decimals in numbers.items():
        value = F.col(name)
        whole = (value * 100).cast("bigint") if decimals else value.cast("bigint")
        found += [
            F.count(value).alias(f"{name}_n"), F.hll_sketch_agg(whole, F.lit(SKETCH)).alias(f"{name}_sketch"),
            F.min(value).cast(NUMBER).alias(f"{name}_least"), F.max(value).cast(NUMBER).alias(f"{name}_most"),
        ]
    days = lines.groupBy(F.col(PARTITION_KEYS[table]).cast("bigint").alias("day")).agg(F.count("*").alias("row_count"), *found)
    columns = [
        F.struct(
            F.lit(name).alias("column_name"), F.lit(decimals).alias("decimals"), "row_count",
            (F.col("row_count") - F.col(f"{name}_n")).alias("null_count"),
            *[F.col(f"{name}_{part}").alias(part) for part in ("sketch", "least", "most")],
        )
        for name, decimals in numbers.items()
    ]
    return days.select(F.lit(table).alias("table_name"), "day", F.inline(F.array(*columns)))


def refresh_column_statistics(spark: SparkSession, arrived: dict[str, DataFrame], folder: str, delivery: int) -> DataFrame:
    """Add the statistics of arrived days to those in ``folder`` and return each column's over all days.

    ``arrived`` has whole days of the sales and returns tables. A day that arrives again replaces what an earlier
    delivery said of it. Returns ``table_name, column_name, row_count, null_count, approx_distinct, min_value, max_value``;
    all but the estimate are exact.
    """
    added = reduce(DataFrame.union, [day_statistics(lines, table) for table, lines in arrived.items()])
    added.write.mode("overwrite").parquet(f"{folder}/delivery={delivery}")
    stored = spark.read.schema(STATISTICS).parquet(folder)
    latest = stored.groupBy(F.col("table_name").alias("of"), F.col("day").alias("on")).agg(F.max("delivery").alias("last"))
    current = stored.join(latest, F.expr("table_name = of and day <=> on and delivery = last"), "left_semi")
    shown = lambda number: F.when(F.col("decimals"), number.cast("string")).otherwise(number.cast("bigint").cast("string"))
    return current.groupBy("table_name", "column_name", "decimals").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_distinct"),
        F.min("least").alias("least"), F.max("most").alias("most"),
    ).select(
        "table_name", "column_name", "row_count", "null_count", "approx_distinct",
        shown(F.col("least")).alias("min_value"), shown(F.col("most")).alias("max_value"),
    )


def line_totals(lines: DataFrame, channel: Channel) -> DataFrame:
    """Number of lines and sums by day, item and outlet; a sum without any value is null."""
    keys = [channel.sc(role).alias(name) for role, name in (("sold_date_sk", "sold_date_sk"), ("item_sk", "item_sk"), (OUTLETS[channel.name], "outlet_sk"))]
    sums = [F.sum(channel.sc(name)).alias(name) for name in SUMS]
    return lines.groupBy(F.lit(channel.name).alias("channel"), *keys).agg(F.count("*").alias("line_count"), *sums)


def add_to_daily_totals(spark: SparkSession, delivered: dict[str, DataFrame], folder: str, delivery: int) -> DataFrame:
    """Add a delivery of sales lines to the totals in ``folder`` and return them all; see :func:`daily_totals`."""
    frames = [line_totals(delivered[channel.sales_table], channel) for channel in CHANNELS if channel.sales_table in delivered]
    reduce(DataFrame.union, frames).write.mode("overwrite").parquet(f"{folder}/delivery={delivery}")
    return daily_totals(spark, folder)


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of all deliveries: a row for each channel, day, item and outlet, null being a value of its own."""
    stored = spark.read.schema(TOTALS).parquet(folder)
    sums = [F.sum(name).cast(stored.schema[name].dataType).alias(name) for name in ("line_count", *SUMS)]
    return stored.groupBy("channel", "sold_date_sk", "item_sk", "outlet_sk").agg(*sums)


def with_totals_as_sales(wh: Warehouse, folder: str) -> Warehouse:
    """The data set with stored totals in place of sales lines, for analyses that only sum by day, item and outlet."""
    stored = wh.spark.read.schema(TOTALS).parquet(folder)
    tables = {}
    for channel in CHANNELS:
        names = {"sold_date_sk": "sold_date_sk", "item_sk": "item_sk", "outlet_sk": OUTLETS[channel.name]} | {name: name for name in SUMS}
        columns = [F.col(name).alias(channel.s(role)) for name, role in names.items()]
        tables[channel.sales_table] = stored.where(F.col("channel") == channel.name).select(*columns)
    return wh.with_tables(**tables)
