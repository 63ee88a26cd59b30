"""Channel totals: one measure summed over the store, catalog and web channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.channels import CATALOG, STORE, WEB
from ledgerline.functions.ordering import top
from ledgerline.operators.channel_union import union_channels
from ledgerline.sources import Warehouse

UNIFIED_ROLES = [
    "sold_date_sk",
    "item_sk",
    "customer_sk",
    "addr_sk",
    "order_number",
    "quantity",
    "list_price",
    "sales_price",
    "ext_sales_price",
    "net_paid",
    "net_profit",
]


def unified_channel_sales(spark: SparkSession, source: str) -> DataFrame:
    """One sales view over store, catalog and web lines under common column names.

    Store lines use the ticket customer and address; catalog and web lines
    the billed customer and address. Every row is kept as it is.
    """
    return union_channels(Warehouse(spark, source), UNIFIED_ROLES)


def _month_zone_revenue(
    wh: Warehouse, year: int, month: int, gmt_offset: float, items: DataFrame, key: str
) -> DataFrame:
    """Per channel and ``key``: the month's ext_sales_price of lines whose item is in ``items``
    (i_item_sk, key) and whose address lies in the time zone; then summed over channels."""
    dates = wh["date_dim"].filter((F.col("d_year") == year) & (F.col("d_moy") == month)).select("d_date_sk")
    zone = wh["customer_address"].filter(F.col("ca_gmt_offset") == F.lit(gmt_offset)).select("ca_address_sk")
    lines = union_channels(wh, ["sold_date_sk", "item_sk", "addr_sk", "ext_sales_price"])
    matched = (
        lines.join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(zone, F.col("addr_sk") == F.col("ca_address_sk"))
        .join(items, F.col("item_sk") == F.col("i_item_sk"))
    )
    per_channel = matched.groupBy("channel", key).agg(F.sum("ext_sales_price").alias("channel_sales"))
    return per_channel.groupBy(key).agg(F.sum("channel_sales").alias("total_sales"))


def manufacturer_revenue(
    spark: SparkSession, source: str, category: str = "Home", year: int = 1998, month: int = 1, gmt_offset: float = -5
) -> DataFrame:
    """One month's revenue over all channels in one time zone for manufacturers that make any item of a category."""
    wh = Warehouse(spark, source)
    makers = wh["item"].filter(F.col("i_category") == category).select("i_manufact_id").distinct()
    items = wh["item"].select("i_item_sk", "i_manufact_id").join(makers, "i_manufact_id", "left_semi")
    out = _month_zone_revenue(wh, year, month, gmt_offset, items, "i_manufact_id")
    return top(out, 100, "total_sales", "i_manufact_id")


def _items_sharing_id(wh: Warehouse, condition: Column) -> DataFrame:
    ids = wh["item"].filter(condition).select("i_item_id").distinct()
    return wh["item"].select("i_item_sk", "i_item_id").join(ids, "i_item_id", "left_semi")


def colour_revenue(
    spark: SparkSession,
    source: str,
    colours=("lace", "forest", "blanched"),
    year: int = 2002,
    month: int = 4,
    gmt_offset: float = -5,
) -> DataFrame:
    """One month's revenue over all channels in one time zone per item id that has a listed colour."""
    wh = Warehouse(spark, source)
    items = _items_sharing_id(wh, F.col("i_color").isin(list(colours)))
    out = _month_zone_revenue(wh, year, month, gmt_offset, items, "i_item_id")
    return top(out, 100, "total_sales", "i_item_id")


def category_item_revenue(
    spark: SparkSession, source: str, category: str = "Jewelry", year: int = 1999, month: int = 8, gmt_offset: float = -5
) -> DataFrame:
    """One month's revenue over all channels in one time zone per item id in a category."""
    wh = Warehouse(spark, source)
    items = _items_sharing_id(wh, F.col("i_category") == category)
    out = _month_zone_revenue(wh, year, month, gmt_offset, items, "i_item_id")
    return top(out, 100, "i_item_id", "total_sales")


def null_key_sales(
    spark: SparkSession,
    source: str,
    store_column: str = "ss_promo_sk",
    web_column: str = "ws_promo_sk",
    catalog_column: str = "cs_ship_customer_sk",
) -> DataFrame:
    """Count and revenue of lines with a NULL in a chosen key, by channel, year, quarter and category."""
    wh = Warehouse(spark, source)
    frames = []
    for channel, column in ((STORE, store_column), (WEB, web_column), (CATALOG, catalog_column)):
        frames.append(
            wh[channel.sales_table]
            .filter(F.col(column).isNull())
            .select(
                F.lit(channel.name).alias("channel"),
                F.lit(column).alias("col_name"),
                channel.sc("sold_date_sk").alias("sold_date_sk"),
                channel.sc("item_sk").alias("item_sk"),
                channel.sc("ext_sales_price").alias("ext_sales_price"),
            )
        )
    lines = frames[0].unionByName(frames[1]).unionByName(frames[2])
    dates = wh["date_dim"].select("d_date_sk", "d_year", "d_qoy")
    items = wh["item"].select("i_item_sk", "i_category")
    out = (
        lines.join(dates, F.col("sold_date_sk") == F.col("d_date_sk"))
        .join(items, F.col("item_sk") == F.col("i_item_sk"))
        .groupBy("channel", "col_name", "d_year", "d_qoy", "i_category")
        .agg(F.count(F.lit(1)).alias("sales_cnt"), F.sum("ext_sales_price").alias("sales_amt"))
    )
    return top(out, 100, "channel", "col_name", "d_year", "d_qoy", "i_category")

