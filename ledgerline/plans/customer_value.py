"""All customers ranked by what they paid, and exact counts of buyers over days, months, quarters and years."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import safe_ratio
from ledgerline.operators.channel_union import union_channels
from ledgerline.operators.running import with_running_totals
from ledgerline.session import work_root
from ledgerline.sources import Warehouse

LEVELS = ("day", "month", "quarter", "year")


def rank_by_amount(rows: DataFrame, amount: str) -> DataFrame:
    """Add ``value_rank``, ``running`` and ``running_share`` by a decimal column, largest first, without one task for all rows.

    Equal amounts share a rank, 1 plus the number of rows with a larger one. ``running`` is the total over the rows
    of this rank and all better ones, and the share is null if all rows add up to 0.

    Only distinct amounts are sorted, in ranges, so a value that most rows share is one row there.
    ``rows`` is read several times, so it should be stored if it is costly to compute.
    """
    amounts = rows.groupBy(F.col(amount).alias("__amount")).agg(F.count("*").alias("__rows")).checkpoint()
    money = (F.col("__amount") * F.col("__rows")).cast("decimal(27,2)")
    falling = amounts.withColumns({"__order": -F.col("__amount"), "__money": money})
    placed = with_running_totals(falling, "__order", {"__so_far": F.col("__rows"), "running": F.col("__money")})
    total = falling.agg(F.sum("__money").alias("__total"))
    ranks = placed.crossJoin(F.broadcast(total)).select(  # one row
        "__amount",
        (F.col("__so_far") - F.col("__rows") + 1).alias("value_rank"),
        F.col("running").cast("decimal(27,2)").alias("running"),
        safe_ratio("running", "__total").alias("running_share"),
    )
    return rows.join(ranks, F.col(amount) == F.col("__amount")).drop("__amount")


def rank_customers_by_value(spark: SparkSession, source: str) -> DataFrame:
    """Rank all customers by what they paid over all channels, with the share of revenue down to their rank.

    Repeated lines count each time. Lines without a customer are left out, missing amounts add nothing, and
    customers that the customer table lacks count too.
    """
    lines = union_channels(Warehouse(spark, source), ["customer_sk", "net_paid"], tag=False).where("customer_sk is not null")
    paid = F.coalesce(F.sum("net_paid"), F.lit(0)).cast("decimal(17,2)")
    customers = lines.groupBy("customer_sk").agg(paid.alias("paid")).checkpoint()
    return rank_by_amount(customers, "paid").withColumnRenamed("running", "running_paid")


def daily_buyers(wh: Warehouse) -> DataFrame:
    """The customers who bought on each day and in each channel, as bitmaps of their keys.

    A bitmap holds up to 32,768 keys of one ``bucket``. Lines without a customer or a day of the calendar are left out.
    """
    lines = union_channels(wh, ["sold_date_sk", "customer_sk"]).where("customer_sk is not null")
    dated = lines.join(wh["date_dim"].select("d_date_sk", F.col("d_date").alias("day")), F.col("sold_date_sk") == F.col("d_date_sk"))
    bought = dated.groupBy("channel", "day", F.bitmap_bucket_number("customer_sk").alias("bucket"))
    return bought.agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_sk")).alias("buyers"))


def count_stored_buyers(sets: DataFrame) -> DataFrame:
    """Numbers of different buyers by channel and period, from the rows of :func:`daily_buyers`.

    Each period's sets are the union of those one level below, so sales aren't read, and no set is read twice.
    """

    def joined(rows: DataFrame, channel, period) -> DataFrame:
        return rows.groupBy(channel.alias("channel"), period.alias("day"), "bucket").agg(F.bitmap_or_agg("buyers").alias("buyers"))

    rows = sets.union(joined(sets, F.lit("all"), F.col("day")).select(sets.columns))
    counts = []
    for level in (*LEVELS, "total"):
        if level != "day":
            period = F.lit(None).cast("date") if level == "total" else F.trunc("day", level)
            rows = joined(rows, F.col("channel"), period)
        of_period = rows.groupBy("channel", F.lit(level).alias("level"), F.col("day").alias("period_start"))
        counts.append(of_period.agg(F.sum(F.bitmap_count("buyers")).alias("buyers")))
    return reduce(DataFrame.union, counts)


def count_buyers_by_period(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Store the buyers of every day in ``folder`` and count those of every day, month, quarter, year and of all time.

    Returns ``channel, level, period_start, buyers``; the channel ``all`` counts a customer of several channels once.
    """
    folder = folder or f"{work_root(spark).rstrip('/')}/daily-buyers-{uuid.uuid4().hex}"
    sets = daily_buyers(Warehouse(spark, source))
    sets.write.mode("overwrite").parquet(folder)
    return count_stored_buyers(spark.read.schema(sets.schema).parquet(folder))
