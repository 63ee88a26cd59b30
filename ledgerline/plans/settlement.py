"""Returns set off against their sales, from tables in which both lie together by item and order number."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CHANNELS, Channel
from ledgerline.session import work_root
from ledgerline.sources import Warehouse
from ledgerline.sources.writers import replace_table

KEY = ("item_sk", "order_number")


def hold_in_buckets(rows: DataFrame, name: str, buckets: int) -> None:
    """Replace a table by one row of each item and order number, dealt to ``buckets`` files by both.

    Rows are dealt once, and repeated ones are dropped where they arrive. Joins of such tables by item and number move no rows.
    """
    dealt = rows.repartition(buckets, *KEY).dropDuplicates(list(KEY))
    replace_table(rows.sparkSession, dealt.write.format("parquet").bucketBy(buckets, *KEY).sortBy(*KEY), name)


def match_returns(spark: SparkSession, database: str, channel: Channel) -> DataFrame:
    """The channel's stored sales with the return of each, null where there is none."""
    sales, returns = (spark.table(f"{database}.{channel.name}_{kind}") for kind in ("sold", "returned"))
    return sales.join(returns, list(KEY), "left")


def settle_returns(
    spark: SparkSession, source: str, database: str = "retail_settled", location: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Write ``<database>.net_sales``, one row for each sales line of any channel less its return, and give it back.

    Returns without a sale go to ``unsettled_returns``, and ``returns_account`` tells for each channel how many return rows were
    settled, repeated or without a sale. ``buckets`` is the number of files of each held table, by default that of shuffle
    partitions. What a stopped run left is replaced.
    """
    wh = Warehouse(spark, source)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = location or f"{work_root(spark).rstrip('/')}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    net, unsettled, account = [], [], []
    for channel in CHANNELS:
        name = F.lit(channel.name).alias("channel")
        sold = [channel.sc(role).alias(role) for role in (*KEY, "sold_date_sk", "customer_sk", "quantity", "ext_sales_price")]
        back = [channel.rc(role).alias(role) for role in (*KEY, "returned_date_sk", "return_quantity", "return_amt")]
        hold_in_buckets(wh[channel.sales_table].select(*sold), f"{database}.{channel.name}_sold", buckets)
        returned = wh[channel.returns_table].select(*back, F.lit(True).alias("returned"))
        hold_in_buckets(returned, f"{database}.{channel.name}_returned", buckets)
        net.append(
            match_returns(spark, database, channel).select(
                name, *KEY, "sold_date_sk", "customer_sk", F.coalesce("returned", F.lit(False)).alias("returned"),
                (F.col("quantity") - F.coalesce("return_quantity", F.lit(0))).cast("int").alias("net_quantity"),
                (F.col("ext_sales_price") - F.coalesce("return_amt", F.lit(0))).cast("decimal(8,2)").alias("net_amount"),
            )
        )
        once = spark.table(f"{database}.{channel.name}_returned")
        lost = once.join(spark.table(f"{database}.{channel.name}_sold"), list(KEY), "left_anti")
        unsettled.append(lost.select(name, *once.columns).drop("returned"))
        account.append((channel.name, returned.count(), once.count(), lost.count()))
    replace_table(spark, reduce(DataFrame.union, net).write.format("parquet"), f"{database}.net_sales")
    replace_table(spark, reduce(DataFrame.union, unsettled).write.format("parquet"), f"{database}.unsettled_returns")
    rows = [(name, rows, once - lost, rows - once, lost) for name, rows, once, lost in account]
    counted = spark.createDataFrame(rows, "channel string, return_rows bigint, settled bigint, repeated bigint, without_sale bigint")
    replace_table(spark, counted.write.format("parquet"), f"{database}.returns_account")
    return spark.table(f"{database}.net_sales")
