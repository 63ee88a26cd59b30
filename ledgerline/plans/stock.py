"""Stock: inventory level, volatility and shortfall."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, STORE, Channel
from ledgerline.functions.columns import as_double
from ledgerline.functions.ordering import top
from ledgerline.sources import Warehouse


def stocked_items_sold(
    spark: SparkSession, source: str, channel: Channel, price: float, start: str, manufacturers, days: int = 60
) -> DataFrame:
    """Items in a 30-wide price band from listed manufacturers with stock between 100 and 500 in a window,
    that were ever sold in ``channel``."""
    wh = Warehouse(spark, source)
    first = datetime.date.fromisoformat(start)
    candidates = wh["item"].filter(
        F.col("i_current_price").between(F.lit(price), F.lit(price + 30))
        & F.col("i_manufact_id").isin(list(manufacturers))
    ).select("i_item_sk", "i_item_id", "i_item_desc", "i_current_price")
    window = wh["date_dim"].filter(
        F.col("d_date").between(F.lit(first), F.lit(first + datetime.timedelta(days=days)))
    ).select("d_date_sk")
    stocked = (
        wh["inventory"].filter(F.col("inv_quantity_on_hand").between(100, 500))
        .join(window, F.col("inv_date_sk") == F.col("d_date_sk"), "left_semi")
        .select("inv_item_sk")
    )
    # The candidate items are the small side: the fact is streamed past them
    # and only the distinct matching item keys leave each task.
    sold = (
        wh[channel.sales_table].select(channel.sc("item_sk").alias("sold_item"))
        .join(candidates.select("i_item_sk"), F.col("sold_item") == F.col("i_item_sk"), "left_semi")
        .distinct()
    )
    out = (
        candidates.join(stocked, F.col("i_item_sk") == F.col("inv_item_sk"), "left_semi")
        .join(sold, F.col("i_item_sk") == F.col("sold_item"), "left_semi")
        .select("i_item_id", "i_item_desc", "i_current_price")
        .distinct()
    )
    return top(out, 100, "i_item_id", "i_item_desc", "i_current_price")


def catalog_stocked_items(
    spark: SparkSession, source: str, price: float = 35, start: str = "2001-06-26", manufacturers=(741, 967, 699, 791)
) -> DataFrame:
    """Items in a price band with stock between 100 and 500 in a 61-day window that were ever sold by catalog."""
    return stocked_items_sold(spark, source, CATALOG, price, start, manufacturers)


def store_stocked_items(
    spark: SparkSession, source: str, price: float = 26, start: str = "2001-05-21", manufacturers=(8, 250, 872, 624)
) -> DataFrame:
    """Items in a price band with stock between 100 and 500 in a 61-day window that were ever sold in store."""
    return stocked_items_sold(spark, source, STORE, price, start, manufacturers)


def _monthly_variation(wh: Warehouse, year: int, months) -> DataFrame:
    dates = wh["date_dim"].filter((F.col("d_year") == year) & F.col("d_moy").isin(list(months))).select("d_date_sk", "d_moy")
    items = wh["item"].select("i_item_sk")
    stats = (
        wh["inventory"]
        .join(dates, F.col("inv_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("inv_item_sk") == F.col("i_item_sk"))
        .groupBy("inv_warehouse_sk", "i_item_sk", "d_moy")
        .agg(F.stddev_samp("inv_quantity_on_hand").alias("stdev"), F.avg("inv_quantity_on_hand").alias("mean"))
    )
    cov = F.when(F.col("mean") != 0, F.col("stdev") / F.col("mean"))
    return stats.withColumn("cov", cov).filter(F.coalesce(cov, F.when(F.col("mean") == 0, F.lit(0.0))) > 1)


def volatile_inventory(
    spark: SparkSession, source: str, year: int = 1999, month: int = 1, first_month_cov: float | None = None
) -> DataFrame:
    """Warehouse and item pairs whose stock coefficient of variation exceeds 1 in two consecutive months
    (and, with ``first_month_cov``, exceeds that in the first month). Warehouses are identified by key."""
    wh = Warehouse(spark, source)
    stats = _monthly_variation(wh, year, (month, month + 1))
    cols = ["inv_warehouse_sk", "i_item_sk", "d_moy", "mean", "cov"]
    first = stats.filter(F.col("d_moy") == month).select(*[F.col(c).alias(f"{c}_1") for c in cols])
    second = stats.filter(F.col("d_moy") == month + 1).select(*[F.col(c).alias(f"{c}_2") for c in cols])
    pairs = first.join(
        second, (F.col("inv_warehouse_sk_1") == F.col("inv_warehouse_sk_2")) & (F.col("i_item_sk_1") == F.col("i_item_sk_2"))
    )
    if first_month_cov is not None:
        pairs = pairs.filter(F.col("cov_1") > first_month_cov)
    out = pairs.select(
        F.col("inv_warehouse_sk_1").alias("w_warehouse_sk"),
        F.col("i_item_sk_1").alias("i_item_sk"),
        F.col("d_moy_1").alias("d_moy"),
        F.col("mean_1").alias("mean"),
        F.col("cov_1").alias("cov"),
        F.col("inv_warehouse_sk_2").alias("w_warehouse_sk_2"),
        F.col("i_item_sk_2").alias("i_item_sk_2"),
        F.col("d_moy_2").alias("d_moy_2"),
        F.col("mean_2").alias("mean_2"),
        F.col("cov_2").alias("cov_2"),
    )
    return top(out, None, "w_warehouse_sk", "i_item_sk", "d_moy", "mean", "cov", "d_moy_2", "mean_2", "cov_2")


def volatile_inventory_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Warehouse and item pairs whose stock varies more than its mean in January and February 1999."""
    return volatile_inventory(spark, source)


def very_volatile_inventory_pairs(spark: SparkSession, source: str) -> DataFrame:
    """The volatile pairs whose January coefficient of variation also exceeds 1.5."""
    return volatile_inventory(spark, source, first_month_cov=1.5)


def inventory_shift(spark: SparkSession, source: str, date: str = "1999-05-31", low: float = 0.99, high: float = 1.49) -> DataFrame:
    """Stock per warehouse name and item id in the 30 days before and after a date, for items priced in a band;
    keeps after/before ratios from 2/3 to 3/2."""
    wh = Warehouse(spark, source)
    pivot = datetime.date.fromisoformat(date)
    dates = wh["date_dim"].filter(
        F.col("d_date").between(F.lit(pivot - datetime.timedelta(days=30)), F.lit(pivot + datetime.timedelta(days=30)))
    ).select("d_date_sk", "d_date")
    items = wh["item"].filter(F.col("i_current_price").between(F.lit(low), F.lit(high))).select("i_item_sk", "i_item_id")
    lines = (
        wh["inventory"]
        .join(dates, F.col("inv_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("inv_item_sk") == F.col("i_item_sk"))
        .join(wh["warehouse"].select("w_warehouse_sk", "w_warehouse_name"), F.col("inv_warehouse_sk") == F.col("w_warehouse_sk"))
    )
    before = F.col("d_date") < F.lit(pivot)
    grouped = lines.groupBy("w_warehouse_name", "i_item_id").agg(
        F.sum(F.when(before, F.col("inv_quantity_on_hand")).otherwise(0)).alias("inv_before"),
        F.sum(F.when(~before, F.col("inv_quantity_on_hand")).otherwise(0)).alias("inv_after"),
    )
    ratio = F.when(F.col("inv_before") > 0, as_double("inv_after") / as_double("inv_before"))
    out = grouped.filter(ratio.between(2.0 / 3.0, 3.0 / 2.0)).select(
        "w_warehouse_name", "i_item_id", "inv_before", "inv_after"
    )
    return top(out, 100, "w_warehouse_name", "i_item_id")
